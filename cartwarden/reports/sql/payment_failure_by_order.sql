-- Payment failures per order.
-- uses: clean_payments, rescore_saved_fact
SELECT
    order_id,
    len(statuses) AS attempts,
    len([status FOR status IN statuses IF status = 'failed']) AS failed_attempts,
    failed_attempts / attempts AS failure_rate,
    list_position(statuses, 'success') IS NOT NULL AS is_paid,
    len([status FOR status IN statuses[1:list_position(statuses, 'success')] IF status = 'failed'])
        AS failures_before_success,
    risk_score
FROM (SELECT order_id, list(payment_status ORDER BY row_no) AS statuses FROM clean_payments GROUP BY order_id)
JOIN rescore_saved_fact USING (order_id)
