-- Each account's arm, from the first hexadecimal digit of a hash.
SELECT
    experiment,
    user_id,
    if(regexp_matches(sha256(experiment || ':' || user_id), '^[0-7]'), 'control', 'treatment') AS arm
FROM (
    SELECT DISTINCT
        user_id,
        unnest(['hold_high_risk', 'cod_otp', 'coupon_cap', 'payment_block', 'device_verification']) AS experiment
    FROM shop_users
)
