-- The numeric risk features of each order.
-- uses: orders_joined
SELECT
    order_id,
    CASE
        WHEN gross_amount IS NULL OR (gross_amount = 0 AND discount_amount = 0) THEN 0
        WHEN gross_amount = 0 THEN sign(discount_amount) * CAST('inf' AS DOUBLE)
        ELSE CAST(discount_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE)
    END AS coupon_discount_pct,
    CAST(floor((epoch_us(order_ts) - epoch_us(user_created_ts)) / 86400e6) AS BIGINT) AS account_age_days,
    CAST(hour(order_ts) AS INTEGER) AS order_hour,
    CASE WHEN shipping_pincode IS NOT NULL THEN count(DISTINCT user_id) OVER (PARTITION BY shipping_pincode) END
        AS pincode_reuse_count,
    CASE WHEN user_id IS NOT NULL THEN count(DISTINCT coupon_id) OVER (PARTITION BY user_id) END AS coupon_variety,
    CASE
        WHEN top_category IS NULL OR net_amount IS NULL OR count(DISTINCT net_amount) OVER category < 2 THEN 0
        ELSE (CAST(net_amount AS DOUBLE) - avg(net_amount) OVER category) / stddev_samp(net_amount) OVER category
    END AS order_value_zscore_by_category
FROM orders_joined
WINDOW category AS (PARTITION BY top_category)
