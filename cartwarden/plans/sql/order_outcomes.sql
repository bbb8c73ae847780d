-- What became of each order, and what it lost.
-- uses: clean_orders
SELECT
    * EXCLUDE (net_amount),
    greatest(refund_flag, rto_flag) AS loss_flag,
    CAST(
        CASE WHEN refund_flag = 1 THEN refund_amount WHEN rto_flag = 1 THEN coalesce(net_amount, 0) ELSE 0 END
        AS DECIMAL(18, 2)
    ) AS loss_amount
FROM (
    SELECT
        o.order_id,
        o.net_amount,
        CAST(EXISTS (FROM shop_shipments AS s WHERE s.order_id = o.order_id) AS INTEGER) AS shipped_flag,
        CAST(EXISTS (FROM shop_shipments AS s WHERE s.order_id = o.order_id AND lower(shipment_status) = 'rto')
            AS INTEGER) AS rto_flag,
        CAST(EXISTS (FROM shop_refunds AS r WHERE r.order_id = o.order_id) AS INTEGER) AS refund_flag,
        (
            SELECT CAST(coalesce(sum(r.refund_amount), 0) AS DECIMAL(18, 2))
            FROM (SELECT DISTINCT * FROM shop_refunds) AS r
            WHERE r.order_id = o.order_id
        ) AS refund_amount
    FROM clean_orders AS o
)
