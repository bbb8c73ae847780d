-- The spread of each pattern over city tiers.
-- uses: pattern_matches
SELECT
    pattern,
    shipping_city_tier,
    count(*) FILTER (is_match) AS orders,
    orders / sum(orders) OVER (PARTITION BY pattern) AS pattern_share,
    count(*) / sum(count(*)) OVER (PARTITION BY pattern) AS overall_share
FROM pattern_matches
GROUP BY pattern, shipping_city_tier
QUALIFY orders > 0
