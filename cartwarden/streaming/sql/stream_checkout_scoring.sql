-- The checkout score of every order row.
-- uses: typed_order_rows, clean_sessions, device_reuse
SELECT
    o.row_no,
    order_id,
    if(discount_amount <> 0 AND discount_amount::DOUBLE / gross_amount::DOUBLE >= 0.3::DOUBLE, 1, 0)
        AS high_discount_flag,
    if(order_ts < user_created_ts + INTERVAL 8 DAYS, 1, 0) AS new_user_flag,
    if(hour(order_ts) NOT BETWEEN 6 AND 22, 1, 0) AS late_night_order_flag,
    if(device_reuse_count > 3, 1, 0) AS device_reuse_flag,
    15 * high_discount_flag + 10 * new_user_flag + 5 * late_night_order_flag + 15 * device_reuse_flag AS checkout_score
FROM typed_order_rows AS o
LEFT JOIN (FROM shop_users QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)) AS u ON u.user_id = o.user_id
LEFT JOIN clean_sessions AS s ON s.session_id = o.session_id
LEFT JOIN device_reuse AS d ON d.device_id = s.device_id
