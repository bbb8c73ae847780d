-- Each review's row with the latest decision, then the highest row number.
SELECT * REPLACE (lower(verdict) AS verdict)
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY decided_ts DESC NULLS LAST, row_no DESC) = 1
