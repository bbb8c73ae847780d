-- Shape, nulls and text length of every raw column, measured on the tables themselves.
SELECT
    table_name,
    column_name,
    figures.row_count AS row_count,
    CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count,
    figures.null_count AS null_count,
    CAST(if(figures.kind = 'VARCHAR', coalesce(figures.text_length, 0), NULL) AS BIGINT) AS text_length
FROM (
    SELECT
        table_name,
        column_name,
        {
            row_count: count(*),
            null_count: count(*) - count(cell.text),
            kind: any_value(cell.kind),
            text_length: sum(length(cell.text))
        } AS figures
    FROM (
        SELECT 'shop_users' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_users
        UNION ALL BY NAME
        SELECT 'shop_sessions' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_sessions
        UNION ALL BY NAME
        SELECT 'shop_orders' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_orders
        UNION ALL BY NAME
        SELECT 'shop_order_items' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))}
        FROM shop_order_items
        UNION ALL BY NAME
        SELECT 'shop_payments' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_payments
        UNION ALL BY NAME
        SELECT 'shop_shipments' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_shipments
        UNION ALL BY NAME
        SELECT 'shop_refunds' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_refunds
        UNION ALL BY NAME
        SELECT 'shop_coupons' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_coupons
        UNION ALL BY NAME
        SELECT 'shop_products' AS table_name, {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM shop_products
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY table_name, column_name
)
