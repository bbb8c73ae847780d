"""Evaluate how well signals, scores and risk bands identify orders that were refunded or returned.

Signals are computed over the full history, so these metrics are retrospective.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import money_total_sql, alias_columns
from cartwarden.operators.profiling import value_counts
from cartwarden.operators.quantiles import quantile_table
from cartwarden.operators.summaries import explode_segments, subset_totals
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measure_sql, measures
from cartwarden.plans.scoring import BANDS, MODELS, SECOND_MODEL, RiskModel
from cartwarden.plans.signals import SIGNALS
from cartwarden.reports.impact import review_cost

THRESHOLD_MEASURES = ("total_qty", "net_amount", "risk_score")
SCORE_CUTOFFS = range(0, sum(SECOND_MODEL.weights.values()) + 1, 5)

_PRECISION = "try_divide(loss_orders, orders)"
_HIT_RATES = {
    "loss_precision": _PRECISION,
    "loss_recall": "try_divide(loss_orders, all_loss_orders)",
}
_LIFT = f"try_divide({_PRECISION}, try_divide(all_loss_orders, all_orders))"
MODEL_INPUTS = ("order_id", "order_ts", *SIGNALS)


def compute_measure_quantiles(
    fact: DataFrame,
    columns: Sequence[str] = THRESHOLD_MEASURES,
    percentiles: Sequence[int] = (50, 70, 90, 95),
) -> DataFrame:
    """Return exact quantiles of count and amount columns, or null for a column with no non-null values."""
    decimal_df = fact.selectExpr(
        *(f"CAST({column} AS decimal(21,2)) AS {column}" for column in columns)
    )
    quantiles = quantile_table(
        decimal_df.unpivot([], None, "measure", "value"),
        ["measure"],
        "value",
        percentiles,
    )
    requested_pairs = (
        fact.sparkSession.range(0, 1, 1, 1)
        .select(F.explode(F.lit(list(columns))).alias("measure"))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
    )
    return requested_pairs.join(quantiles, ["measure", "percent"], "left").selectExpr(
        "measure",
        "percent",
        "coalesce(value_count, 0) AS value_count",
        "double(quantile) AS threshold",
    )


def with_model_results(
    signals: DataFrame, models: Mapping[str, RiskModel] = MODELS
) -> DataFrame:
    """Add ``<name>_score`` and ``<name>_band`` for each named model."""
    for name, model in models.items():
        signals = model.apply(signals).withColumnsRenamed(
            {"risk_score": f"{name}_score", "risk_band": f"{name}_band"}
        )
    return signals


def band_migration(signals: DataFrame) -> DataFrame:
    """Aggregate orders, net amount, losses and score change by first-model and second-model risk band."""
    return (
        with_model_results(signals)
        .groupBy("first_band", "second_band")
        .agg(
            *measures("orders", "net_amount", "loss_orders"),
            *alias_columns(score_change_total="sum(second_score - first_score)"),
        )
    )


def band_totals(
    scored_orders: DataFrame, models: Iterable[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate the output of :func:`with_model_results` by ``model`` and ``risk_band``, including empty bands."""
    band_filters = {
        f"{name}/{band}": f"{name}_band = '{band}'" for name in models for band in BANDS
    }
    label_cols = alias_columns(
        model="split_part(band, '/', 1)", risk_band="split_part(band, '/', 2)"
    )
    return (
        subset_totals(scored_orders, "band", band_filters, **agg_exprs)
        .select(*label_cols, "*")
        .drop("band")
    )


def band_precision(
    signals: DataFrame, models: Mapping[str, RiskModel] = MODELS
) -> DataFrame:
    """Return precision and recall per model and risk band."""
    agg_exprs = measure_sql("orders", "loss_orders", "loss_amount")
    totals_by_band = band_totals(
        with_model_results(signals, models), models, **agg_exprs
    )
    return totals_by_band.select(
        "model", "risk_band", *agg_exprs, *alias_columns(**_HIT_RATES)
    )


def cutoff_curve(fact: DataFrame, cutoffs: Iterable[int] = SCORE_CUTOFFS) -> DataFrame:
    """Return review workload and loss detection metrics for orders scoring at or above each cutoff."""
    cutoff_filters = {cutoff: f"risk_score >= {cutoff}" for cutoff in cutoffs}
    agg_exprs = {
        **measure_sql("orders", "loss_orders"),
        "loss_covered": money_total_sql("loss_amount"),
    }
    return subset_totals(fact, "threshold", cutoff_filters, **agg_exprs).select(
        "threshold",
        *alias_columns(flagged_orders="orders"),
        "loss_orders",
        "loss_covered",
        *alias_columns(
            review_cost=review_cost("orders"),
            **_HIT_RATES,
            false_positive_rate="try_divide(orders - loss_orders, all_orders - all_loss_orders)",
        ),
    )


def lift_by_signal(fact: DataFrame, signals: Sequence[str] = SIGNALS) -> DataFrame:
    """Return each signal's support, precision, recall and lift over the overall loss rate."""
    signal_filters = {signal: f"{signal} = 1" for signal in signals}
    return subset_totals(
        fact, "signal", signal_filters, **measure_sql("orders", "loss_orders")
    ).select(
        "signal",
        *alias_columns(fired_orders="orders"),
        "loss_orders",
        *alias_columns(
            support="try_divide(orders, all_orders)", **_HIT_RATES, lift=_LIFT
        ),
    )


def outcomes_by_signal_set(fact: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Count orders and losses per ``fired`` bitmask (bit ``i`` is ``signals[i]``); up to 1,024 rows for ten signals."""
    bitmask_sql = " + ".join(
        f"{signal} * {1 << bit}" for bit, signal in enumerate(signals)
    )
    return fact.groupBy(*alias_columns(fired=bitmask_sql)).agg(
        *measures("orders", "loss_orders")
    )


def frequent_signal_sets(
    fact: DataFrame, min_support: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return the sets of two or more signals that co-occur in at least a ``min_support`` fraction of orders.

    With only ten signals, testing every subset against :func:`outcomes_by_signal_set` is cheaper than itemset mining.
    """
    signals = sorted(SIGNALS)
    names_sql = ", ".join(
        f"IF(getbit(candidate, {bit}) = 1, '{signal}', NULL)"
        for bit, signal in enumerate(signals)
    )
    support_filter = "FILTER (WHERE fired & candidate = candidate)"
    return (
        outcomes_by_signal_set(fact, signals)
        .selectExpr("*", f"explode(sequence(1, {2 ** len(signals) - 1})) AS candidate")
        .filter("bit_count(candidate) >= 2")
        .groupBy("candidate")
        .agg(
            *alias_columns(
                orders=f"sum(orders) {support_filter}",
                loss_orders=f"sum(loss_orders) {support_filter}",
                all_orders="sum(orders)",
                all_loss_orders="sum(loss_orders)",
            )
        )
        .filter(f"orders >= all_orders * {min_support}BD")
        .selectExpr(
            f"concat_ws('+', {names_sql}) AS signals",
            "bit_count(candidate) AS set_size",
            "orders",
            "loss_orders",
            f"{_LIFT} AS lift",
        )
    )


def scoring_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quantiles of quantity, amount and score, including the outlier and risk band thresholds."""
    return compute_measure_quantiles(
        fact_from_parquet(spark, data_dir, *THRESHOLD_MEASURES)
    )


def signal_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per risk band and per signal value as a sanity check on a scoring run."""
    columns = ("risk_band", *SIGNALS)
    segments = explode_segments(fact_from_parquet(spark, data_dir, *columns), columns)
    return value_counts(segments, "dimension", "segment").toDF(
        "column_name", "value", "orders"
    )


def model_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how orders migrate between risk bands when the second model replaces the first."""
    return band_migration(
        fact_from_parquet(spark, data_dir, *MODEL_INPUTS, "net_amount", "loss_flag")
    )


def investigation_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall against actual losses for each risk band of both models."""
    return band_precision(
        fact_from_parquet(spark, data_dir, *MODEL_INPUTS, "loss_flag", "loss_amount")
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review workload and detected losses at each score cutoff."""
    return cutoff_curve(
        fact_from_parquet(spark, data_dir, "risk_score", "loss_flag", "loss_amount")
    )


def signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each of the ten signals predicts a loss."""
    return lift_by_signal(fact_from_parquet(spark, data_dir, *SIGNALS, "loss_flag"))


def signal_combination_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent signal combinations and their loss rate lift, as candidates for new fraud patterns."""
    return frequent_signal_sets(
        fact_from_parquet(spark, data_dir, *SIGNALS, "loss_flag")
    )
