-- Conversion and gross revenue by the week of the session.
-- uses: clean_sessions, clean_orders
WITH weekly AS (
    SELECT
        CAST(date_trunc('week', session_ts) AS DATE) AS week_start,
        count(DISTINCT s.session_id) AS sessions,
        count(DISTINCT o.session_id) AS converted_sessions,
        converted_sessions / sessions AS conversion_rate,
        count(order_id) AS orders,
        CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(28, 2)) AS gross_revenue
    FROM clean_sessions AS s
    LEFT JOIN clean_orders AS o ON o.session_id = s.session_id
    WHERE session_ts IS NOT NULL
    GROUP BY 1
)
SELECT w.*, CAST(w.gross_revenue - earlier.gross_revenue AS DECIMAL(28, 2)) AS revenue_change
FROM weekly AS w
LEFT JOIN weekly AS earlier ON earlier.week_start = w.week_start - 7
