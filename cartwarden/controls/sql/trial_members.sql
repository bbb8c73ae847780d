-- Each account's first enrolment per experiment, if its arm is valid.
SELECT experiment, lower(arm) AS arm, user_id, start_date, end_date
FROM (FROM experiment_arms QUALIFY row_no = min(row_no) OVER (PARTITION BY experiment, user_id))
WHERE lower(arm) IN ('control', 'treatment')
