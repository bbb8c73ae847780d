-- Orders per band and per value of each signal.
-- uses: order_risk_signals, rescore_saved_fact
SELECT column_name, "value", count(*) AS orders
FROM (
    SELECT COLUMNS('_flag$|^risk_band$')::VARCHAR FROM order_risk_signals JOIN rescore_saved_fact USING (order_id)
) UNPIVOT ("value" FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
