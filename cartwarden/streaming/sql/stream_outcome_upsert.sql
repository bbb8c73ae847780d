-- The outcome table once every event has arrived.
-- uses: order_outcomes
SELECT * FROM order_outcomes
