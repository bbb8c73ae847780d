-- Every event of each account with a held order, numbered in time order.
-- uses: risk_rank_bands, clean_orders, clean_sessions, clean_payments, clean_shipments
WITH banded AS (
    SELECT order_id, user_id, order_ts, risk_band = 'High' AS held
    FROM clean_orders JOIN risk_rank_bands USING (order_id)
),
order_events (kind_no, kind, source_id, event_ts, order_id) AS (
    SELECT 2, 'order', order_id, order_ts, order_id FROM banded
    UNION SELECT 3, 'payment_failed', payment_id, payment_ts, order_id
        FROM clean_payments WHERE payment_status = 'failed'
    UNION SELECT 4, 'shipment', shipment_id, shipment_ts, order_id FROM clean_shipments
    UNION SELECT 5, 'refund', refund_id, refund_ts, order_id FROM shop_refunds
),
events AS (
    SELECT order_events.*, user_id, held FROM order_events JOIN banded USING (order_id)
    UNION ALL SELECT 1, 'session', session_id, session_ts, NULL, user_id, false FROM clean_sessions
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS LAST, kind_no, source_id, order_id) AS event_no,
    event_ts,
    kind,
    source_id,
    order_id,
    held
FROM events
WHERE user_id IN (SELECT user_id FROM banded WHERE held)
