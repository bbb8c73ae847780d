-- Failure rates per method over hours that start every 30 minutes.
-- uses: clean_payments
SELECT
    window_start,
    payment_method,
    count(*) AS attempts,
    count(*) FILTER (payment_status = 'failed') AS failed_attempts,
    failed_attempts / attempts AS failure_rate
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTES, payment_ts) - unnest([INTERVAL 0 MINUTES, INTERVAL 30 MINUTES]) AS window_start
    FROM clean_payments
    WHERE payment_ts IS NOT NULL
)
GROUP BY window_start, payment_method
