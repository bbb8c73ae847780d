"""The order fact table: one row per order with its attributes, outcomes, features, signals and score."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwarden.operators.profiling import require_unique
from cartwarden.plans import carried, features, scoring
from cartwarden.plans.cleaning import ORDER_COLUMNS, prepare_orders
from cartwarden.plans.enrichment import SideTable, enrich, join_keys, build_side_tables
from cartwarden.plans.features import VALUE_ZSCORE
from cartwarden.plans.scoring import FIRST_MODEL, SECOND_MODEL, RiskModel
from cartwarden.plans.signals import (
    DEFAULT_THRESHOLDS,
    SIGNAL_FEATURES,
    SIGNALS,
    Thresholds,
    usual_quantity,
    with_signals,
)
from cartwarden.sources.schemas import COUPON_TERMS, MONEY, ORDERS, Table
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

OUTCOME_COLUMNS = {
    "shipped_flag": "int",
    "rto_flag": "int",
    "refund_flag": "int",
    "refund_amount": MONEY,
    "loss_flag": "int",
    "loss_amount": MONEY,
}
JOINED_COLUMNS = {
    **ORDER_COLUMNS,
    "user_created_ts": "timestamp_ntz",
    "home_pincode": "string",
    "device_id": "string",
    "channel": "string",
    "device_reuse_count": "bigint",
    **COUPON_TERMS,
    "item_count": "bigint",
    "total_qty": "bigint",
    "top_category": "string",
    "payment_fail_count_before_success": "bigint",
    "payment_method": "string",
    **OUTCOME_COLUMNS,
}
FEATURE_COLUMNS = {
    "coupon_discount_pct": "double",
    "account_age_days": "bigint",
    "order_hour": "int",
    "pincode_reuse_count": "bigint",
    "coupon_variety": "bigint",
    VALUE_ZSCORE: "double",
}
SCORE_COLUMNS = {
    "risk_score": "int",
    "risk_band": "string",
    "top_3_risk_reasons": "string",
    "recommended_action": "string",
    "evidence_fields": "string",
    "top_3_drivers": "string",
}

FACT = Table(
    "fact_orders_enriched",
    {
        **JOINED_COLUMNS,
        **FEATURE_COLUMNS,
        **dict.fromkeys(SIGNALS, "int"),
        **SCORE_COLUMNS,
    },
    key=("order_id",),
)

_STATISTICS_DEPENDENT_COLUMNS = frozenset(
    {VALUE_ZSCORE, "qty_outlier_flag", "risk_band"}
)


def build_order_fact(
    shop: Shop,
    columns: Iterable[str] = tuple(FACT.columns),
    *,
    model: RiskModel = SECOND_MODEL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    carry_undeclared: bool = False,
    sides: Sequence[SideTable] | None = None,
) -> DataFrame:
    """Build the requested fact ``columns`` for every order, computing only the joins and statistics they require.

    ``risk_score``, ``risk_band`` and ``recommended_action`` use ``model``. ``top_3_risk_reasons`` always uses
    the first model's labels and ``top_3_drivers`` the second's. Five columns not in the persisted fact table can also
    be requested: ``risk_rank``, ``session_ts``, ``known_coupon``, ``category_mean`` and ``category_stddev``.
    ``carry_undeclared`` appends the pass-through columns from :mod:`cartwarden.plans.carried`. Pass ``sides`` to
    reuse precomputed side tables for these columns.

    Filter the result rather than the input: statistics over a subset of orders produce different signals and bands.
    """
    extra_sources = (
        [source for source in carried.SOURCES if source.names(shop)]
        if carry_undeclared
        else []
    )
    columns = [*columns, *(source.column for source in extra_sources)]
    required = required_columns(columns, model)
    orders = _load_orders(shop, required)
    sides = build_side_tables(shop, required, orders) if sides is None else sides
    joined = enrich(orders, [*sides, *features.build_reuse_tables(orders, required)])
    return carried.flatten_extras(
        _derive_columns(joined, columns, model, thresholds), extra_sources
    )


def _load_orders(shop: Shop, required: set[str]) -> DataFrame:
    """Return cleaned orders pruned to the ``required`` columns and join keys, materialized if read more than once."""
    raw_orders = carried.ORDER_EXTRAS.bundled(shop)
    keys = {"order_id", *join_keys(required)}
    orders = prepare_orders(raw_orders, *ORDERS.undeclared(raw_orders))
    orders = orders.select(
        *(column for column in orders.columns if column in required | keys)
    )
    should_materialize = len(keys) > 1 or required & {*features.REUSE_COUNTS}
    return (
        materialize(orders, "clean-orders", compact=True)
        if should_materialize
        else orders
    )


def _derive_columns(
    joined: DataFrame, columns: Sequence[str], model: RiskModel, thresholds: Thresholds
) -> DataFrame:
    required = required_columns(columns, model)
    fact = features.with_row_features(joined, required)
    if required & _STATISTICS_DEPENDENT_COLUMNS:
        # Each statistic rescans the orders, so prune unused columns and materialize to avoid recomputing the joins.
        dependencies = _column_dependencies(model)
        used_cols = {
            *columns,
            *(
                column
                for name in required - set(fact.columns)
                for column in dependencies.get(name, ())
            ),
        }
        fact = fact.selectExpr(
            *(column for column in fact.columns if column in used_cols)
        )
        fact = materialize(fact, "orders", compact=True)
    if "qty_outlier_flag" in required:
        fact = fact.withColumn("usual_quantity", usual_quantity(fact, thresholds))
    if VALUE_ZSCORE in required:
        statistics = features.category_statistics(features.category_sums(fact))
        fact = features.with_value_zscore(fact, materialize(statistics, "categories"))
    fact = with_signals(fact, required, thresholds)
    if "risk_score" in required:
        fact = fact.withColumn("risk_score", model.score())
    if "risk_band" in required:
        fact = model.bands.assign(fact)
    if "risk_rank" in required:
        fact = scoring.with_risk_rank(fact)
    return with_explanation_columns(fact, required).selectExpr(*columns)


def with_explanation_columns(scored: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add or replace the action, explanation and evidence columns listed in ``columns``."""
    builders = {
        "recommended_action": lambda: scoring.recommended_action("risk_band"),
        "top_3_risk_reasons": FIRST_MODEL.explanation,
        "top_3_drivers": SECOND_MODEL.explanation,
        "evidence_fields": scoring.evidence,
    }
    return scored.withColumns(
        {name: build() for name, build in builders.items() if name in columns}
    )


def required_columns(
    columns: Iterable[str], model: RiskModel = SECOND_MODEL
) -> set[str]:
    """Return ``columns`` and their transitive dependencies."""
    dependencies, required, pending = _column_dependencies(model), set(), set(columns)
    while pending:
        required |= pending
        pending = {
            column for name in pending for column in dependencies.get(name, ())
        } - required
    return required


def _column_dependencies(model: RiskModel) -> Mapping[str, Iterable[str]]:
    return {
        **features.FEATURE_INPUTS,
        **{signal: (feature,) for signal, feature in SIGNAL_FEATURES.items()},
        "category_mean": (VALUE_ZSCORE,),
        "category_stddev": (VALUE_ZSCORE,),
        "risk_score": model.weights,
        "risk_band": model.bands.inputs,
        "risk_rank": scoring.RankBands.inputs,
        "recommended_action": ("risk_band",),
        "top_3_risk_reasons": FIRST_MODEL.labels,
        "top_3_drivers": SECOND_MODEL.labels,
        "evidence_fields": scoring.EVIDENCE_INPUTS,
    }


def fact_from_parquet(
    spark: SparkSession, data_dir: str, *columns: str, model: RiskModel = SECOND_MODEL
) -> DataFrame:
    """Run :func:`build_order_fact` on the raw Parquet tables in ``data_dir``."""
    return build_order_fact(Shop.from_parquet(spark, data_dir), columns, model=model)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's shipped, RTO and refund outcomes and its loss: the refund, otherwise the RTO net amount."""
    return fact_from_parquet(spark, data_dir, "order_id", *OUTCOME_COLUMNS)


def orders_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account, session, coupon, basket, payment and outcome data to orders and check ``order_id`` is unique."""
    return require_unique(
        materialize(fact_from_parquet(spark, data_dir, *JOINED_COLUMNS), "joined"),
        "order_id",
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric risk features of each order."""
    return fact_from_parquet(spark, data_dir, "order_id", *FEATURE_COLUMNS)


def order_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten risk signals of each order."""
    return fact_from_parquet(spark, data_dir, "order_id", *SIGNALS)


def risk_rank_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first-model score, exact global rank and rank-based risk band."""
    return fact_from_parquet(
        spark,
        data_dir,
        "order_id",
        "risk_score",
        "risk_rank",
        "risk_band",
        model=FIRST_MODEL,
    )
