-- COD orders sent to return hotspots.
-- uses: orders_joined, rto_hotspots
SELECT
    count(*) AS orders,
    count(DISTINCT shipping_pincode) AS pincodes,
    count(DISTINCT user_id) AS users,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS loss_proxy,
    CASE
        WHEN count(*) = 0 THEN 'No Data'
        WHEN sum(if(shipping_city_tier = 'Tier 1', 1, -1)) >= 0 THEN 'Tier 1'
        ELSE 'Tier 2/3'
    END AS main_segment
FROM orders_joined
WHERE payment_method = 'cod' AND shipping_pincode IN (SELECT shipping_pincode FROM rto_hotspots)
