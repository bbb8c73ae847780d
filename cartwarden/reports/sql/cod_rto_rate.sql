-- Weekly return rates of all shipped orders and of COD orders.
-- uses: orders_joined
SELECT
    week_start,
    count(*) AS shipped_orders,
    count(*) FILTER (rto_flag = 1) AS rto_orders,
    avg(rto_flag) AS rto_rate,
    count(*) FILTER (payment_method = 'cod') AS cod_shipped_orders,
    count(*) FILTER (payment_method = 'cod' AND rto_flag = 1) AS cod_rto_orders,
    avg(rto_flag) FILTER (payment_method = 'cod') AS cod_rto_rate
FROM orders_joined
WHERE shipped_flag = 1 AND week_start IS NOT NULL
GROUP BY week_start
