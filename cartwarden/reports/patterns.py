"""Order volume, value and geographic distribution of rule-based fraud patterns.

A pattern's ``loss_proxy`` is the net amount of all its orders, refunded or not. An order counts in every
pattern that it matches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import money_total_sql, alias_columns
from cartwarden.functions.orders import METRO_TIER, OTHER_TIER
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.summaries import subset_totals, with_grand_totals
from cartwarden.plans.cleaning import IS_COD
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import MEASURES, measures
from cartwarden.sources.scratch import materialize

PATTERNS = {
    "High discount + new users": "high_discount_flag = 1 AND new_user_flag = 1",
    "Multiple payment failures": "payment_failure_flag = 1",
    "COD orders": "cod_flag = 1",
    "Device reuse cluster": "device_reuse_flag = 1",
}
PATTERN_SIGNALS = (
    "high_discount_flag",
    "new_user_flag",
    "payment_failure_flag",
    "cod_flag",
    "device_reuse_flag",
)

_SIZE_MEASURES = {
    "orders": MEASURES["orders"],
    "loss_proxy": MEASURES["net_amount"],
    "metro_orders": f"count_if(shipping_city_tier = '{METRO_TIER}')",
}
_SIZE_INPUTS = ("net_amount", "shipping_city_tier")
_RETURN_INPUTS = ("shipping_pincode", "payment_method", "shipped_flag", "rto_flag")

_MAIN_SEGMENT = f"""
    CASE WHEN orders = 0 THEN 'No Data' WHEN 2 * metro_orders >= orders THEN '{METRO_TIER}' ELSE '{OTHER_TIER}' END
    AS main_segment"""


def summarize_patterns(
    fact: DataFrame, patterns: Mapping[str, str] = PATTERNS
) -> DataFrame:
    """Return the order count, loss proxy and dominant city tier per pattern, including patterns with no matches."""
    pattern_totals = subset_totals(fact, "pattern", patterns, **_SIZE_MEASURES)
    return pattern_totals.selectExpr("pattern", "orders", "loss_proxy", _MAIN_SEGMENT)


def patterns_by_tier(
    fact: DataFrame, patterns: Mapping[str, str] = PATTERNS
) -> DataFrame:
    """Return each pattern's distribution across city tiers, alongside the distribution of all orders."""
    unpivot_tiers_sql = f"""
        stack(2, '{METRO_TIER}', metro_orders, all_metro_orders,
                 '{OTHER_TIER}', orders - metro_orders, all_orders - all_metro_orders)
        AS (shipping_city_tier, matches, tier_orders)"""
    return (
        subset_totals(fact, "pattern", patterns, **_SIZE_MEASURES)
        .selectExpr("pattern", "orders AS all_matches", "all_orders", unpivot_tiers_sql)
        .filter("matches > 0")
        .select(
            "pattern",
            "shipping_city_tier",
            *alias_columns(
                orders="matches",
                pattern_share="matches / all_matches",
                overall_share="tier_orders / all_orders",
            ),
        )
    )


def patterns_by_week(
    fact: DataFrame, patterns: Mapping[str, str] = PATTERNS
) -> DataFrame:
    """Return each pattern's weekly volume, mean risk score and loss rate, compared with all orders that week."""
    pattern_matches = F.map_from_arrays(
        F.lit(list(patterns)), F.array(*map(F.expr, patterns.values()))
    )
    return (
        fact.filter("week_start IS NOT NULL")
        .select("*", F.explode(pattern_matches).alias("pattern", "is_match"))
        .groupBy("week_start", "pattern")
        .agg(
            *alias_columns(
                orders="count_if(is_match)",
                order_share="count_if(is_match) / count(*)",
                loss_proxy=money_total_sql("net_amount", where="is_match"),
                avg_risk_score="avg(risk_score) FILTER (WHERE is_match)",
                week_risk_score="avg(risk_score)",
                loss_rate="avg(loss_flag) FILTER (WHERE is_match)",
                week_loss_rate="avg(loss_flag)",
            )
        )
    )


def return_hotspots(
    fact: DataFrame, min_orders: int = 5, min_lift: float = 2
) -> DataFrame:
    """Return pincodes whose RTO rate on shipped COD orders is at least ``min_lift`` times the overall COD rate."""
    shipped_cod_orders = fact.filter(f"{IS_COD} AND shipped_flag = 1")
    pincodes = shipped_cod_orders.groupBy("shipping_pincode").agg(
        *measures("orders", "rto_orders")
    )
    pincodes = with_grand_totals(
        materialize(pincodes, "regions"),
        all_orders="sum(orders)",
        all_rto="sum(rto_orders)",
    )
    # Cross-multiply as decimals so that rounding cannot exclude a lift exactly equal to the minimum.
    lift_filter = f"CAST(rto_orders AS decimal(19)) * all_orders >= {min_lift} * CAST(all_rto AS decimal(19)) * orders"
    hotspots = pincodes.filter(
        f"shipping_pincode IS NOT NULL AND orders >= {min_orders} AND all_rto > 0 AND {lift_filter}"
    )
    return hotspots.select(
        "shipping_pincode",
        *alias_columns(
            cod_shipped_orders="orders",
            rto_orders="rto_orders",
            rto_rate="rto_orders / orders",
            lift="rto_orders / orders / (all_rto / all_orders)",
        ),
    )


def summarize_hotspot_pattern(fact: DataFrame) -> DataFrame:
    """Return a one-row summary of all COD orders to :func:`return_hotspots` pincodes, returned or not."""
    cod_orders = materialize(
        fact.filter(IS_COD).select("user_id", *_RETURN_INPUTS, *_SIZE_INPUTS),
        "cod-orders",
    )
    return (
        lookup_join(
            cod_orders, return_hotspots(cod_orders), "shipping_pincode", "left_semi"
        )
        .agg(
            *alias_columns(
                **_SIZE_MEASURES, pincodes="count(DISTINCT shipping_pincode)"
            ),
            *measures("users"),
        )
        .selectExpr("orders", "pincodes", "users", "loss_proxy", _MAIN_SEGMENT)
    )


def summarize_value_anomalies(fact: DataFrame) -> DataFrame:
    """Summarize order value anomalies per category, with the mean and standard deviation used to detect them."""
    return (
        fact.filter("value_anomaly_flag = 1")
        .groupBy("top_category", "category_mean", "category_stddev")
        .agg(*alias_columns(**_SIZE_MEASURES))
        .selectExpr(
            "top_category",
            "orders",
            "loss_proxy",
            _MAIN_SEGMENT,
            "category_mean",
            "category_stddev",
        )
    )


def fraud_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, loss proxy and dominant city tier of the four signal-based patterns."""
    return summarize_patterns(
        fact_from_parquet(spark, data_dir, *PATTERN_SIGNALS, *_SIZE_INPUTS)
    )


def pattern_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pattern's distribution across city tiers."""
    return patterns_by_tier(
        fact_from_parquet(spark, data_dir, *PATTERN_SIGNALS, *_SIZE_INPUTS)
    )


def pattern_weekly_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pattern's weekly volume, and its risk score and loss rate against the weekly baseline."""
    columns = ("week_start", "net_amount", "risk_score", "loss_flag")
    return patterns_by_week(
        fact_from_parquet(spark, data_dir, *PATTERN_SIGNALS, *columns)
    )


def rto_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pincodes with five or more shipped COD orders and at least twice the overall COD RTO rate."""
    return return_hotspots(fact_from_parquet(spark, data_dir, *_RETURN_INPUTS))


def pattern_cod_rto_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and value of COD orders to pincodes with abnormally high RTO rates."""
    return summarize_hotspot_pattern(
        fact_from_parquet(spark, data_dir, "user_id", *_RETURN_INPUTS, *_SIZE_INPUTS)
    )


def pattern_value_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and loss proxy of orders whose value is anomalous for their category."""
    columns = (
        "top_category",
        "category_mean",
        "category_stddev",
        "value_anomaly_flag",
        *_SIZE_INPUTS,
    )
    return summarize_value_anomalies(fact_from_parquet(spark, data_dir, *columns))
