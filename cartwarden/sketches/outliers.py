"""Outlier thresholds for order values and heavy-hitter detection in the session log."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.summaries import explode_segments
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

SOURCE_COLUMNS = ("device_id", "user_id")


def category_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return approximate net amount percentiles per category, with a relative rank error of at most ``1 / accuracy``.

    The sketch uses doubles, and up to 201 very large amounts can round to the same double. A second pass counts those
    amounts separately and selects the one at the target rank.
    """
    amounts = orders.select("top_category", "net_amount").dropna()
    amounts = materialize(amounts, "amounts").withColumn(
        "rounded", F.expr("double(net_amount)")
    )
    approx_quantiles = F.percentile_approx(
        "rounded", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates = F.map_from_arrays(F.lit(list(percentiles)), approx_quantiles)
    category_estimates = materialize(
        amounts.groupBy("top_category").agg(
            *alias_columns(orders="count(*)", estimates=estimates)
        )
    )
    group_keys = ["top_category", "percent", "orders"]
    return (
        lookup_join(amounts, category_estimates, "top_category")
        .select("*", F.explode("estimates").alias("percent", "estimate"))
        .filter("rounded <= estimate")
        .groupBy(
            *group_keys,
            *alias_columns(amount="IF(rounded = estimate, net_amount, NULL)"),
        )
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY top_category, percent ORDER BY amount) AS reached",
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                approx_amount="coalesce(min(IF(100 * reached >= percent * orders, amount, NULL)), max(amount))"
            )
        )
    )


def find_heavy_hitters(
    raw_sessions: DataFrame, min_support: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return the devices and accounts that appear in at least a ``min_support`` fraction of rows, with row counts.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false negatives.
    A second pass counts only those, so the shuffle does not grow with the number of devices and accounts.
    """
    columns = list(SOURCE_COLUMNS)
    map_entries_sql = ", ".join(
        f"'{column}', CAST({column}_freqItems AS array<string>)" for column in columns
    )
    candidates = (
        raw_sessions.freqItems(columns, float(min_support) / 2)
        .selectExpr(f"explode(map({map_entries_sql})) AS (dimension, segments)")
        .selectExpr("dimension", "explode(segments) AS segment")
    )
    return (
        explode_segments(raw_sessions, columns)
        .join(F.broadcast(candidates), ["dimension", "segment"], "left_semi")
        .groupBy("dimension", "segment")
        .count()
        .filter(F.col("count") >= raw_sessions.count() * min_support)
        .select(
            *alias_columns(
                source_type="replace(dimension, '_id')",
                source_id="segment",
                approx_rows="count",
            )
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value quantiles per category, for use as outlier thresholds that are robust to extreme orders."""
    return category_value_quantiles(
        fact_from_parquet(spark, data_dir, "top_category", "net_amount")
    )


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices and accounts that each appear in at least 0.5% of session log rows."""
    return find_heavy_hitters(Shop.from_parquet(spark, data_dir).sessions)
