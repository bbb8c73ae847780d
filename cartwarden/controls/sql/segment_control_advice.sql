-- The worst segments, each with the control that covers most loss per order touched. Both are shrunk by 50 orders.
-- uses: segment_deep_dive, rescore_saved_fact, control_touches
SELECT *
FROM (
    SELECT * REPLACE (CAST(row_number() OVER (
        ORDER BY (avg_risk_score - (SELECT avg(risk_score) FROM rescore_saved_fact)) * orders / (orders + 50) DESC,
            dimension, segment
    ) AS INTEGER) AS risk_rank)
    FROM segment_deep_dive
)
LEFT JOIN (
    SELECT
        dimension,
        segment,
        control,
        count(*) AS orders_affected,
        CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS amount_affected,
        CAST(sum(loss_amount) AS DECIMAL(28, 2)) AS loss_covered,
        count(*) FILTER (loss_flag = 0) AS no_loss_orders
    FROM (SELECT * REPLACE (new_user_flag::VARCHAR AS new_user_flag) FROM control_touches)
        UNPIVOT (segment FOR dimension IN (payment_method, shipping_city_tier, new_user_flag, channel, top_category))
        UNPIVOT (touched FOR control IN (hold_high_risk, cod_otp, coupon_cap, payment_block, device_verification))
    WHERE touched = 1
    GROUP BY dimension, segment, control
    QUALIFY row_number() OVER (
        PARTITION BY dimension, segment ORDER BY sum(loss_amount) / (count(*) + 50) DESC, control
    ) = 1
) USING (dimension, segment)
WHERE loss_rank <= 3 OR risk_rank <= 3
