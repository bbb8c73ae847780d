"""Weekly walk-forward backtest of the risk model, using only point-in-time data.

All weeks are computed together. Their statistics are running totals of weekly aggregates, so the number of scans of
the orders does not depend on the number of weeks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwarden.behaviour.history import compute_point_in_time_reuse
from cartwarden.functions import moments
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import (
    with_preceding_aggregates,
    with_global_row_number,
)
from cartwarden.operators.quantiles import quantile_table
from cartwarden.plans import features
from cartwarden.plans.cleaning import prepare_sessions
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.scoring import SECOND_MODEL
from cartwarden.plans.signals import DEFAULT_THRESHOLDS, SIGNALS, with_signals
from cartwarden.sources.outputs import publish_parquet
from cartwarden.sources.scratch import materialize, scratch_path
from cartwarden.sources.shop import Shop

_ROW_LEVEL_SIGNALS = (
    "high_discount_flag",
    "new_user_flag",
    "cod_flag",
    "late_night_order_flag",
    "payment_failure_flag",
)
_REUSE_INPUTS = (
    "order_id",
    "user_id",
    "device_id",
    "order_ts",
    "shipping_pincode",
    "coupon_id",
)
_STATISTIC_INPUTS = ("week_start", "total_qty", "top_category", "net_amount")
_RISK_BAND_SQL = """
    CASE WHEN high_from IS NULL THEN 'Unrated'
         WHEN backtest_score >= high_from THEN 'High'
         WHEN backtest_score >= medium_from THEN 'Medium'
         ELSE 'Low' END"""


def compute_historical_quantiles(
    orders: DataFrame,
    weeks: DataFrame,
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each week's exact quantiles of an integer column over all earlier weeks; omit weeks with no history."""
    weekly_counts = orders.groupBy(
        "week_start", *alias_columns(value=f"CAST({value_column} AS decimal(19,0))")
    ).count()
    historical_counts = (
        lookup_join(weekly_counts, weeks, "week_start")
        .filter("week_no < weeks")
        .selectExpr(
            "value", "count", "explode(sequence(week_no + 1, weeks)) AS week_no"
        )
    )
    quantiles = quantile_table(
        historical_counts,
        ["week_no"],
        "value",
        list(percentiles.values()),
        weight="count",
    )
    columns = {
        name: f"max(IF(percent = {percentile}, quantile, NULL))"
        for name, percentile in percentiles.items()
    }
    return (
        quantiles.join(weeks, "week_no")
        .groupBy("week_start")
        .agg(*alias_columns(**columns))
    )


def compute_historical_category_stats(orders: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of earlier weeks' amounts, for each category and week with an amount."""
    sums = {f"past_{name}": name for name in moments.MOMENT_COLUMNS}
    running_totals = with_preceding_aggregates(
        features.category_sums(orders, "week_start"),
        ["top_category"],
        ["week_start"],
        sums=sums,
    )
    return features.category_statistics(
        running_totals.drop(*moments.MOMENT_COLUMNS).withColumnsRenamed(sums),
        "week_start",
    )


def run_walk_forward_backtest(shop: Shop, output_dir: str) -> DataFrame:
    """Return the point-in-time score and band, full-history band and loss of each order that has a timestamp.

    Weekly scoring parameters are written to ``quantity_limits``, ``category_statistics`` and ``band_cutoffs``.
    """
    columns = (
        *_REUSE_INPUTS,
        *_STATISTIC_INPUTS,
        *_ROW_LEVEL_SIGNALS,
        "risk_band",
        "loss_flag",
        "loss_amount",
    )
    orders = build_order_fact(shop, columns).filter("order_ts IS NOT NULL")
    weeks = with_global_row_number(
        orders.select("week_start").distinct(), ["week_start"], "week_no", total="weeks"
    )

    quantity_percentiles = {
        "usual_quantity": DEFAULT_THRESHOLDS.usual_quantity_percentile
    }
    quantity_limits = publish_parquet(
        compute_historical_quantiles(orders, weeks, "total_qty", quantity_percentiles),
        f"{output_dir}/quantity_limits",
    )
    statistics = publish_parquet(
        compute_historical_category_stats(orders), f"{output_dir}/category_statistics"
    )
    reuse_counts = compute_point_in_time_reuse(
        orders.select(*_REUSE_INPUTS), prepare_sessions(shop.sessions)
    )
    order_features = orders.join(
        reuse_counts.toDF("order_id", "device_reuse_count", *features.REUSE_COUNTS),
        "order_id",
    )
    order_features = features.with_value_zscore(
        lookup_join(order_features, quantity_limits, "week_start"),
        statistics,
        "week_start",
    )
    signals = with_signals(order_features, set(SIGNALS) - set(_ROW_LEVEL_SIGNALS))

    base_columns = ("order_id", "week_start", "qty_outlier_flag", "value_anomaly_flag")
    outcome_columns = ("risk_band", "loss_flag", "loss_amount")
    scored = materialize(
        signals.select(
            *base_columns,
            *outcome_columns,
            *alias_columns(backtest_score=SECOND_MODEL.score()),
        ),
        "scores",
    )
    band_percentiles = {
        "high_from": SECOND_MODEL.bands.high_from,
        "medium_from": SECOND_MODEL.bands.medium_from,
    }
    cutoffs = publish_parquet(
        compute_historical_quantiles(scored, weeks, "backtest_score", band_percentiles),
        f"{output_dir}/band_cutoffs",
    )
    return lookup_join(scored, cutoffs, "week_start").select(
        *base_columns,
        "backtest_score",
        *alias_columns(backtest_band=_RISK_BAND_SQL, hindsight_band="risk_band"),
        "loss_flag",
        "loss_amount",
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order's point-in-time risk band alongside its full-history band and loss."""
    return run_walk_forward_backtest(
        Shop.from_parquet(spark, data_dir),
        output_dir or scratch_path(spark, "backtest"),
    )
