-- New-user coupons redeemed by several accounts on one device.
-- uses: orders_joined
SELECT
    device_id,
    coupon_id,
    count(DISTINCT user_id) AS users,
    count(*) AS orders,
    CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS discount_total,
    count(DISTINCT shipping_pincode) AS pincodes,
    min(user_created_ts) AS first_signup_ts,
    max(user_created_ts) AS last_signup_ts
FROM orders_joined
WHERE new_user_only = 1 AND device_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY device_id, coupon_id
HAVING users >= 2
