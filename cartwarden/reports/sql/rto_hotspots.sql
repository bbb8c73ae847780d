-- Pincodes with at least twice the usual COD return rate.
-- uses: orders_joined
WITH shipped AS (FROM orders_joined WHERE payment_method = 'cod' AND shipped_flag = 1)
SELECT
    shipping_pincode,
    count(*) AS cod_shipped_orders,
    count(*) FILTER (rto_flag = 1) AS rto_orders,
    avg(rto_flag) AS rto_rate,
    rto_rate / (SELECT avg(rto_flag) FROM shipped) AS lift
FROM shipped
WHERE shipping_pincode IS NOT NULL
GROUP BY shipping_pincode
HAVING count(*) >= 5
    AND sum(rto_flag) > 0
    AND sum(rto_flag) * (SELECT count(*) FROM shipped) >= 2 * count(*) * (SELECT sum(rto_flag) FROM shipped)
