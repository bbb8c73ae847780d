-- Every spelling of every label.
SELECT
    table_name,
    column_name,
    spelling,
    label,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER same_label AS share,
    row_number() OVER (same_label ORDER BY count(*) DESC, spelling) = 1 AS is_usual
FROM (
    SELECT *, lower(trim(spelling, ' ')) AS label
    FROM (
        SELECT 'shop_sessions' AS table_name, 'channel' AS column_name, channel AS spelling FROM shop_sessions
        UNION ALL SELECT 'shop_payments', 'payment_method', payment_method FROM shop_payments
        UNION ALL SELECT 'shop_payments', 'payment_status', payment_status FROM shop_payments
        UNION ALL SELECT 'shop_shipments', 'shipment_status', shipment_status FROM shop_shipments
        UNION ALL SELECT 'shop_shipments', 'shipping_city', shipping_city FROM shop_shipments
        UNION ALL SELECT 'shop_refunds', 'refund_status', refund_status FROM shop_refunds
    )
)
WHERE spelling IS NOT NULL
GROUP BY table_name, column_name, spelling, label
WINDOW same_label AS (PARTITION BY table_name, column_name, label)
