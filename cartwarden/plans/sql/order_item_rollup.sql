-- Lines, quantity and dominant category of each order.
-- uses: categorized_lines
SELECT order_id, item_count, total_qty, category AS top_category
FROM (
    SELECT order_id, count(product_id) AS item_count, TRY_CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty
    FROM categorized_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
LEFT JOIN (
    SELECT order_id, category
    FROM categorized_lines
    WHERE category IS NOT NULL
    GROUP BY order_id, category
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) = 1
) USING (order_id)
