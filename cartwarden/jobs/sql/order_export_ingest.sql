-- The status and typed values of every export line.
WITH split AS (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
        CASE WHEN array_to_string(pieces, ',') = line_text
            THEN [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces]
        END AS fields
    FROM order_export_lines
),
texts AS (
    SELECT
        l.row_no,
        l.file_name,
        l.fields,
        h.fields AS header,
        l.fields[list_position(header, 'order_id')] AS id_text,
        l.fields[list_position(header, 'user_id')] AS user_text,
        l.fields[list_position(header, 'session_id')] AS session_text,
        l.fields[list_position(header, 'order_ts')] AS time_text,
        l.fields[list_position(header, 'coupon_id')] AS coupon_text,
        l.fields[coalesce(list_position(header, 'gross_amount'), list_position(header, 'order_amount'))] AS gross_text,
        l.fields[list_position(header, 'discount_amount')] AS discount_text,
        l.fields[list_position(header, 'shipping_pincode')] AS pincode_text,
        try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS lenient_ts
    FROM split AS l
    JOIN (FROM split QUALIFY row_no = min(row_no) OVER (PARTITION BY file_name)) AS h ON h.file_name = l.file_name
    WHERE l.line_text <> '' AND l.line_text <> h.line_text
)
SELECT
    row_no,
    file_name,
    CASE
        WHEN header IS NULL
            OR NOT list_has_any(header, ['gross_amount', 'order_amount'])
            OR NOT list_has_all(header, ['order_id', 'user_id', 'session_id'])
            OR NOT list_has_all(header, ['order_ts', 'coupon_id', 'shipping_pincode'])
            THEN 'missing_column'
        WHEN fields IS NULL OR len(fields) <> len(header) THEN 'malformed'
        WHEN id_text IS NULL
            OR NOT regexp_full_match(id_text, '[0-9]{1,18}')
            OR NOT regexp_full_match(user_text, '[0-9]{1,18}')
            OR NOT regexp_full_match(session_text, '[0-9]{1,18}')
            OR NOT regexp_full_match(gross_text, '-?[0-9]{1,16}([.][0-9][0-9]?)?')
            OR NOT regexp_full_match(discount_text, '-?[0-9]{1,16}([.][0-9][0-9]?)?')
            THEN 'bad_value'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', TRY_CAST(id_text AS BIGINT), NULL) AS order_id,
    if(status = 'accepted', TRY_CAST(user_text AS BIGINT), NULL) AS user_id,
    if(status = 'accepted', TRY_CAST(session_text AS BIGINT), NULL) AS session_id,
    if(status = 'accepted' AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = time_text AND year(lenient_ts) > 0,
        lenient_ts, NULL) AS order_ts,
    if(status = 'accepted', coalesce(coupon_text, 'NO_COUPON'), NULL) AS coupon_id,
    if(status = 'accepted', TRY_CAST(gross_text AS DECIMAL(18, 2)), NULL) AS gross_amount,
    if(status = 'accepted', TRY_CAST(coalesce(discount_text, '0') AS DECIMAL(18, 2)), NULL) AS discount_amount,
    if(status = 'accepted', pincode_text, NULL) AS shipping_pincode
FROM texts
