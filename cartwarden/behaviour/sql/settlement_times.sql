-- Each timed order with its first scan as delivered or returned, and its first as returned.
-- uses: clean_orders
SELECT
    o.order_id,
    o.user_id,
    o.shipping_pincode,
    o.order_ts,
    o.week_start,
    min(scan_ts) FILTER (lower(scan_type) IN ('delivered', 'returned')) AS settled_ts,
    min(scan_ts) FILTER (lower(scan_type) = 'returned') AS returned_ts
FROM clean_orders AS o
LEFT JOIN (FROM shop_shipments JOIN parcel_scans USING (shipment_id)) AS s
    ON s.order_id = o.order_id AND scan_ts >= o.order_ts
WHERE o.order_ts IS NOT NULL
GROUP BY ALL
