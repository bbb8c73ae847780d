-- Each order week's losses by lag, with chain-ladder projections.
-- uses: settlement_times
WITH losses AS (
    SELECT week_start, least(returned_ts, (
        SELECT min(refund_ts) FROM shop_refunds AS r WHERE r.order_id = o.order_id AND refund_ts >= o.order_ts
    )) AS loss_ts
    FROM settlement_times AS o
),
triangle AS (
    SELECT
        week_start,
        lag_weeks,
        count(*) AS orders,
        if(week_start + 7 * lag_weeks < (SELECT max(week_start) FROM losses),
           count(*) FILTER (loss_ts < week_start + 7 * (lag_weeks + 1)), NULL) AS known_losses,
        count(*) FILTER (loss_ts < week_start + 7 * lag_weeks) AS losses_before
    FROM losses, (SELECT range::INTEGER AS lag_weeks FROM range(9))
    GROUP BY week_start, lag_weeks
),
factors AS (
    SELECT
        lag_weeks,
        coalesce(sum(known_losses) / nullif(sum(losses_before) FILTER (known_losses >= 0), 0), 1) AS factor
    FROM triangle
    GROUP BY lag_weeks
)
SELECT
    week_start,
    lag_weeks,
    orders,
    known_losses,
    max(known_losses) OVER so_far * product(if(known_losses IS NULL, factor, 1)) OVER so_far AS projected_losses
FROM triangle JOIN factors USING (lag_weeks)
WINDOW so_far AS (PARTITION BY week_start ORDER BY lag_weeks)
