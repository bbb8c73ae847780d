-- The distinct shipment rows, typed and in lower case.
SELECT
    shipment_id,
    order_id,
    CASE WHEN strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = shipment_ts AND year(lenient_ts) > 0 THEN lenient_ts END
        AS shipment_ts,
    lower(shipment_status) AS shipment_status,
    lower(shipping_city) AS shipping_city,
    shipping_pincode
FROM (SELECT DISTINCT *, try_strptime(shipment_ts, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM shop_shipments)
