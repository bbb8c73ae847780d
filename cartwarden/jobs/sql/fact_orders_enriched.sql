-- The saved fact: second-model scores beside first-model reasons and evidence.
-- uses: orders_joined, order_features, order_risk_signals, rescore_saved_fact, investigation_queue
SELECT
    j.*,
    f.* EXCLUDE (order_id),
    s.* EXCLUDE (order_id),
    r.risk_score,
    r.risk_band,
    q.top_3_risk_reasons,
    r.recommended_action,
    q.evidence_fields,
    r.top_3_drivers
FROM orders_joined AS j
JOIN order_features AS f ON f.order_id = j.order_id
JOIN order_risk_signals AS s ON s.order_id = j.order_id
JOIN rescore_saved_fact AS r ON r.order_id = j.order_id
JOIN investigation_queue AS q ON q.order_id = j.order_id
