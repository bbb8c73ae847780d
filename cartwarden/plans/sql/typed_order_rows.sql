-- Every raw order row, repeats included, with its time parsed and its defaults filled.
SELECT
    row_no,
    order_id,
    user_id,
    session_id,
    parsed_ts AS order_ts,
    CAST(date_trunc('week', parsed_ts) AS DATE) AS week_start,
    coalesce(coupon_id, 'NO_COUPON') AS coupon_id,
    gross_amount,
    CAST(coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS discount_amount,
    TRY_CAST(CAST(gross_amount AS DECIMAL(28, 2)) - coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS net_amount,
    shipping_pincode,
    CASE WHEN left(shipping_pincode, 3) IN ('400', '110', '560', '600') THEN 'Tier 1' ELSE 'Tier 2/3' END
        AS shipping_city_tier
FROM (
    SELECT
        *,
        try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') AS lenient_ts,
        CASE WHEN strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_ts AND year(lenient_ts) > 0 THEN lenient_ts END
            AS parsed_ts
    FROM shop_orders
)
