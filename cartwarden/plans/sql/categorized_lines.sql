-- The distinct order lines with their product's first category.
SELECT lines.*, products.category
FROM (SELECT DISTINCT * FROM shop_order_items) AS lines
LEFT JOIN (SELECT * FROM shop_products QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)) AS products
    ON products.product_id = lines.product_id
