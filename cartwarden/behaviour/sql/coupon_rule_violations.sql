-- Redemptions that break a term of their coupon.
-- uses: orders_joined, order_features, categorized_lines
SELECT
    order_id,
    coupon_id,
    discount_amount,
    coupon_id NOT IN (SELECT coupon_id FROM shop_coupons) AS unknown_coupon,
    coalesce(order_ts::DATE < start_date, false) OR coalesce(order_ts::DATE > end_date, false) AS outside_dates,
    coalesce(gross_amount < min_cart_value, false) AS below_min_cart,
    coalesce(new_user_only = 1 AND account_age_days > 7, false) AS not_new_user,
    coalesce(discount_amount > max_discount, false) AS over_max_discount,
    allowed_category IS NOT NULL AND categories IS NOT NULL AND NOT list_contains(categories, allowed_category)
        AS wrong_category
FROM orders_joined
JOIN order_features USING (order_id)
LEFT JOIN (
    SELECT order_id, list(DISTINCT category) AS categories
    FROM categorized_lines
    WHERE category IS NOT NULL
    GROUP BY order_id
) USING (order_id)
WHERE coupon_id <> 'NO_COUPON'
    AND (unknown_coupon OR outside_dates OR below_min_cart OR not_new_user OR over_max_discount OR wrong_category)
