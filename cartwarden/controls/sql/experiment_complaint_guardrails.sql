-- Support tickets per trial arm, against the control arm.
-- uses: trial_members, clean_orders
WITH tickets AS (
    SELECT coalesce(t.user_id, o.user_id) AS user_id, opened_ts, lower(topic) AS topic
    FROM support_tickets AS t LEFT JOIN clean_orders AS o USING (order_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ticket_id)
),
arms AS (
    SELECT
        experiment,
        arm,
        count(DISTINCT m.user_id) AS members,
        count(t.user_id) AS tickets,
        count(*) FILTER (topic = 'payment') AS payment_tickets,
        count(DISTINCT t.user_id) AS complainants
    FROM trial_members AS m
    LEFT JOIN tickets AS t ON t.user_id = m.user_id AND opened_ts::DATE BETWEEN start_date AND end_date
    GROUP BY experiment, arm
)
SELECT
    a.*,
    a.tickets / a.members / nullif(c.tickets / c.members, 0) AS ticket_ratio,
    a.payment_tickets / a.members / nullif(c.payment_tickets / c.members, 0) AS payment_ticket_ratio
FROM arms AS a LEFT JOIN arms AS c ON c.experiment = a.experiment AND c.arm = 'control'
