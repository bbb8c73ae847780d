-- Every raw session row, repeats included, with its time parsed and its channel in lower case.
SELECT
    row_no,
    session_id,
    user_id,
    device_id,
    CASE WHEN strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = session_ts AND year(lenient_ts) > 0 THEN lenient_ts END
        AS session_ts,
    lower(channel) AS channel
FROM (SELECT *, try_strptime(session_ts, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM shop_sessions)
