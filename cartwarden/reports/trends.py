"""Weekly trends, spike detection and spike attribution by segment.

Refunds and returns are attributed to the order week. Orders without a timestamp are excluded. Window
partitions contain one row per week, so their size is bounded by the number of weeks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.summaries import explode_segments, with_grand_totals
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures
from cartwarden.sources.scratch import materialize

SPIKE_METRICS = ("refund_rate", "rto_rate", "coupon_rate", "failures_per_order")
SPIKE_DIMENSIONS = ("coupon_id", "payment_method", "shipping_city_tier", "top_category")

_WEEKLY_INPUTS = (
    "week_start",
    "coupon_id",
    "payment_fail_count_before_success",
    "shipped_flag",
    "rto_flag",
    "refund_flag",
)


def _group_by_week(fact: DataFrame, *columns: str) -> GroupedData:
    return fact.filter("week_start IS NOT NULL").groupBy("week_start", *columns)


def weekly_trends(fact: DataFrame) -> DataFrame:
    """Return refunds, returns, discounts, payment failures and mean risk for each week with an order."""
    return _group_by_week(fact).agg(
        *measures("orders", "refunds", "refund_rate", "rto_rate"),
        *alias_columns(high_discount_orders="count_if(high_discount_flag = 1)"),
        *measures("coupon_orders", "payment_failures", "avg_risk_score"),
    )


def find_spikes(
    fact: DataFrame,
    metrics: Sequence[str] = SPIKE_METRICS,
    zscore_threshold: float = 2.0,
) -> DataFrame:
    """Compute weekly z-scores for ``metrics``, weighting all weeks equally. Only high outliers are flagged as spikes."""
    window_sql = "OVER (PARTITION BY metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    zscore_sql = f"""
        IF(min(metric_value) {window_sql} = max(metric_value) {window_sql}, 0,
           (metric_value - avg(metric_value) {window_sql}) / stddev_samp(metric_value) {window_sql})"""
    return (
        _group_by_week(fact)
        .agg(*measures(*metrics))
        .unpivot("week_start", list(metrics), "metric", "metric_value")
        .filter("metric_value IS NOT NULL")
        .withColumn("zscore", F.expr(zscore_sql))
        .withColumn("is_spike", F.col("zscore") > zscore_threshold)
    )


def attribute_refunds(
    fact: DataFrame, dimensions: Sequence[str] = SPIKE_DIMENSIONS
) -> DataFrame:
    """Compare each segment's weekly refunds with the count expected from its refund rate in all other weeks.

    A segment seen in only one week, such as a flash coupon, falls back to the shop-wide rate of the other weeks.
    """
    aggregates = alias_columns(orders="sum(orders)", refunds="sum(refunds)")
    weekly_counts = materialize(
        _group_by_week(fact, *dimensions).agg(*measures("orders", "refunds")),
        "weekly-cells",
    )
    shop_rates = with_grand_totals(
        weekly_counts.groupBy("week_start").agg(*aggregates),
        all_orders="sum(orders)",
        all_refunds="sum(refunds)",
    ).selectExpr(
        "week_start",
        "try_divide(all_refunds - refunds, all_orders - orders) AS shop_rate",
    )

    segments = (
        explode_segments(weekly_counts, dimensions)
        .groupBy("week_start", "dimension", "segment")
        .agg(*aggregates)
    )
    window_sql = "OVER (PARTITION BY dimension, segment)"
    segment_rate_sql = f"try_divide(sum(refunds) {window_sql} - refunds, sum(orders) {window_sql} - orders)"
    return lookup_join(segments, shop_rates, "week_start").selectExpr(
        *segments.columns,
        f"orders * coalesce({segment_rate_sql}, shop_rate) AS expected_refunds",
    )


def weekly_risk_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly refunds, returns, discounts, payment failures and mean risk."""
    return weekly_trends(
        fact_from_parquet(
            spark, data_dir, *_WEEKLY_INPUTS, "high_discount_flag", "risk_score"
        )
    )


def spike_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks with spikes in refunds, returns, coupon use or payment failures."""
    return find_spikes(fact_from_parquet(spark, data_dir, *_WEEKLY_INPUTS))


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected weekly refunds per coupon, payment method, city tier and category."""
    return attribute_refunds(
        fact_from_parquet(
            spark, data_dir, "week_start", "refund_flag", *SPIKE_DIMENSIONS
        )
    )
