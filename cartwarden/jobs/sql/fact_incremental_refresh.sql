-- What the incrementally kept table must hold after the last load.
-- uses: fact_orders_enriched
SELECT order_id, week_start, pincode_reuse_count, coupon_variety, order_value_zscore_by_category, risk_score, risk_band
FROM fact_orders_enriched
