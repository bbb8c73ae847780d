-- Redemptions beyond the second of a coupon on a device or to a pincode.
-- uses: orders_joined
SELECT
    order_id,
    coupon_id,
    CASE WHEN device_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY coupon_id, device_id ORDER BY order_ts NULLS LAST, order_id)
    END AS device_use,
    CASE WHEN shipping_pincode IS NOT NULL
        THEN row_number() OVER (PARTITION BY coupon_id, shipping_pincode ORDER BY order_ts NULLS LAST, order_id)
    END AS pincode_use,
    discount_amount,
    net_amount,
    loss_amount
FROM orders_joined
WHERE coupon_id <> 'NO_COUPON'
QUALIFY device_use > 2 OR pincode_use > 2
