-- Volume, loss proxy and main tier of each pattern.
-- uses: pattern_matches
SELECT
    pattern,
    count(*) FILTER (is_match) AS orders,
    CAST(coalesce(sum(net_amount) FILTER (is_match), 0) AS DECIMAL(28, 2)) AS loss_proxy,
    coalesce(
        (
            SELECT shipping_city_tier FROM pattern_matches AS t WHERE t.pattern = p.pattern AND t.is_match
            GROUP BY shipping_city_tier ORDER BY count(*) DESC, shipping_city_tier LIMIT 1
        ),
        'No Data'
    ) AS main_segment
FROM pattern_matches AS p
GROUP BY pattern
