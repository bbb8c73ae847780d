-- The settled and returned orders of each order's account and pincode, strictly before it.
-- uses: settlement_times
WITH known AS (
    SELECT
        o.order_id,
        if(o.user_id IS NULL, NULL, count(*) FILTER (e.user_id = o.user_id)) AS user_settled,
        if(o.user_id IS NULL, NULL, count(*) FILTER (e.user_id = o.user_id AND e.returned_ts < o.order_ts))
            AS user_returned,
        if(o.shipping_pincode IS NULL, NULL, count(*) FILTER (e.shipping_pincode = o.shipping_pincode))
            AS pincode_settled,
        if(o.shipping_pincode IS NULL, NULL,
           count(*) FILTER (e.shipping_pincode = o.shipping_pincode AND e.returned_ts < o.order_ts)) AS pincode_returned
    FROM settlement_times AS o LEFT JOIN settlement_times AS e ON e.settled_ts < o.order_ts
    GROUP BY o.order_id, o.user_id, o.shipping_pincode
)
SELECT
    order_id,
    user_settled,
    user_returned,
    user_returned / nullif(user_settled, 0) AS user_return_rate,
    pincode_settled,
    pincode_returned,
    pincode_returned / nullif(pincode_settled, 0) AS pincode_return_rate
FROM known
