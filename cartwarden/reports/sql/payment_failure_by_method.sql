-- Failures and mean risk per payment method.
-- uses: clean_payments, rescore_saved_fact
SELECT payment_method, attempts, failed_attempts, failed_attempts / attempts AS failure_rate, orders, avg_risk_score
FROM (
    SELECT payment_method, count(*) AS attempts, count(*) FILTER (payment_status = 'failed') AS failed_attempts
    FROM clean_payments
    GROUP BY payment_method
)
JOIN (
    SELECT payment_method, count(risk_score) AS orders, avg(risk_score) AS avg_risk_score
    FROM (SELECT DISTINCT payment_method, order_id FROM clean_payments)
    LEFT JOIN rescore_saved_fact USING (order_id)
    GROUP BY payment_method
) USING (payment_method)
