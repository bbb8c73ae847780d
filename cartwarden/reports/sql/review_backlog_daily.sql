-- The review desk on each date with a review queued or decided.
-- uses: latest_reviews, clean_orders
WITH reviews AS (
    SELECT *, queued_ts::DATE AS queued_on, decided_ts::DATE AS decided_on
    FROM latest_reviews
    WHERE queued_ts IS NOT NULL AND (decided_ts IS NULL OR decided_ts >= queued_ts)
),
dates AS (
    SELECT queued_on AS review_date FROM reviews UNION SELECT decided_on FROM reviews WHERE decided_on IS NOT NULL
),
open_reviews AS (
    SELECT review_date AS open_on, order_id
    FROM dates JOIN reviews ON queued_on <= review_date AND (decided_on IS NULL OR decided_on > review_date)
),
held AS (SELECT DISTINCT open_on, order_id, net_amount FROM open_reviews JOIN clean_orders USING (order_id))
SELECT
    review_date,
    (SELECT count(*) FROM reviews WHERE queued_on = review_date) AS queued,
    (SELECT count(*) FROM reviews WHERE decided_on = review_date) AS decided,
    (SELECT count(*) FROM open_reviews WHERE open_on = review_date) AS backlog,
    (SELECT count(*) FROM held WHERE open_on = review_date) AS held_orders,
    (SELECT coalesce(sum(net_amount), 0)::DECIMAL(28, 2) FROM held WHERE open_on = review_date) AS held_amount,
    (SELECT median(epoch_us(decided_ts) - epoch_us(queued_ts)) / 3600e6 FROM reviews WHERE decided_on = review_date)
        AS median_wait_hours,
    (SELECT (20 * count(*))::DECIMAL(28, 2) FROM reviews WHERE decided_on = review_date) AS review_cost
FROM dates
