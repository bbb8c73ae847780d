-- Actual and expected weekly refunds per segment.
-- uses: orders_joined
WITH memberships AS (
    FROM (
        SELECT week_start, refund_flag, coupon_id, payment_method, shipping_city_tier, top_category
        FROM orders_joined
        WHERE week_start IS NOT NULL
    ) UNPIVOT (segment FOR dimension IN (coupon_id, payment_method, shipping_city_tier, top_category))
)
SELECT
    *,
    orders * coalesce(
        (
            SELECT avg(refund_flag) FROM memberships AS m
            WHERE m.dimension = c.dimension AND m.segment = c.segment AND m.week_start <> c.week_start
        ),
        (SELECT avg(refund_flag) FROM orders_joined AS o WHERE o.week_start <> c.week_start)
    ) AS expected_refunds
FROM (
    SELECT week_start, dimension, segment, count(*) AS orders, count(*) FILTER (refund_flag = 1) AS refunds
    FROM memberships
    GROUP BY ALL
) AS c
