"""Build the three curated CSV tables from raw sources: order fact, investigation queue and weekly user summary.

Functions that take ``data_dir`` read raw Parquet tables, and write to scratch space unless given
an ``output_dir``.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import union_all
from cartwarden.operators.profiling import column_profile, require_unique, table_shapes
from cartwarden.plans.enrichment import SideTable
from cartwarden.plans.fact import (
    FACT,
    fact_from_parquet,
    build_order_fact,
    with_explanation_columns,
)
from cartwarden.plans.marts import (
    QUEUE_COLUMNS,
    WEEKLY_INPUTS,
    ranked_queue,
    weekly_user_risk,
)
from cartwarden.plans.scoring import FIRST_MODEL, SECOND_MODEL, RiskModel
from cartwarden.session import run_concurrently
from cartwarden.sources.files import DEFAULT_FILE_OPTIONS, FileOptions, read_csv
from cartwarden.sources.outputs import publish_csv, published_folder
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

QUEUE_TABLE_NAME = "investigation_queue"
WEEKLY_TABLE_NAME = "fact_user_risk_weekly"

_log = logging.getLogger(__name__)


def build_curated_tables(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Build the three tables in ``output_dir`` from the nine sources in ``raw_dir``, and return their control totals.

    All sources are fully parsed before anything is published, so invalid input leaves the existing tables unchanged.
    """
    with scratch_scope(spark):
        return compute_control_totals(
            publish_curated_tables(
                parse_raw_folder(spark, raw_dir, options), output_dir
            )
        )


def parse_raw_folder(
    spark: SparkSession, raw_dir: str, options: FileOptions = DEFAULT_FILE_OPTIONS
) -> Shop:
    """Parse and materialize the nine sources in scratch space, and log their row and column counts."""
    sources = Shop.from_raw_folder(spark, raw_dir, options).frames()
    parsed = run_concurrently(
        spark,
        lambda name: (name, materialize(sources[name], name, compact=True)),
        sources,
    )
    shop = Shop.from_frames(dict(parsed))
    _log_sources(shop)
    return shop


def compute_curated_tables(
    shop: Shop, side_tables: Sequence[SideTable] | None = None
) -> dict[str, DataFrame]:
    """Build the fact table once, using ``side_tables`` if given, and return the three curated tables by name."""
    fact = require_unique(build_order_fact(shop, sides=side_tables), "order_id")
    first_model_fact = fact.withColumn("risk_score", FIRST_MODEL.score())
    queue = ranked_queue(
        with_explanation_columns(
            FIRST_MODEL.bands.assign(first_model_fact), ["recommended_action"]
        )
    )
    return {
        FACT.name: fact,
        QUEUE_TABLE_NAME: queue,
        WEEKLY_TABLE_NAME: weekly_user_risk(first_model_fact),
    }


def publish_curated_tables(shop: Shop, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the three curated tables, then read them back and return them by name."""
    tables = compute_curated_tables(shop)
    published = run_concurrently(
        shop.spark,
        lambda name: publish_csv(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    return dict(zip(tables, published, strict=True))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each curated table's row count, distinct key count, order count and score total for reconciliation."""
    order_grain_exprs = ("order_id", "1", "risk_score")
    weekly_grain_exprs = (
        "user_id, week_start",
        "orders_count",
        "bigint(round(risk_score_avg * orders_count))",
    )

    def compute_table_totals(name: str) -> DataFrame:
        key_expr, order_count_expr, score_expr = (
            weekly_grain_exprs if name == WEEKLY_TABLE_NAME else order_grain_exprs
        )
        return tables[name].agg(
            *alias_columns(
                output_name=f"'{name}'",
                row_count="count(*)",
                key_count=f"count(DISTINCT {key_expr})",
                order_count=f"coalesce(sum({order_count_expr}), 0)",
                score_total=f"coalesce(sum({score_expr}), 0)",
            )
        )

    return union_all(map(compute_table_totals, tables))


def _log_sources(shop: Shop) -> None:
    profiles = (
        table_shapes(shop.frames()),
        column_profile(shop.orders).select("column_name", "null_count"),
    )
    shapes, null_counts = run_concurrently(shop.spark, DataFrame.collect, profiles)
    for name, row_count, column_count in shapes:
        _log.info("Loaded %s: %d rows, %d columns", name, row_count, column_count)
    _log.info("Nulls in the raw orders: %s", dict(null_counts))


def publish_fact(
    shop: Shop,
    path: str,
    model: RiskModel = SECOND_MODEL,
    carry_undeclared: bool = False,
) -> DataFrame:
    """Build the fact table, validate that ``order_id`` is unique, write it to ``path`` and read it back."""
    fact = build_order_fact(shop, model=model, carry_undeclared=carry_undeclared)
    return publish_csv(require_unique(fact, "order_id"), path)


def load_fact(
    spark: SparkSession, path: str, options: FileOptions = DEFAULT_FILE_OPTIONS
) -> DataFrame:
    """Read a published fact table with its schema; a malformed row or timestamp fails the job that reads it."""
    return read_csv(spark, published_folder(spark, path), FACT, options)


def rescore_fact(
    spark: SparkSession,
    path: str,
    model: RiskModel = SECOND_MODEL,
    options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Overwrite the score, band, action and ``top_3_drivers`` of the fact table at ``path``, using stored signals."""
    rescored = model.apply(load_fact(spark, path, options))
    return publish_csv(
        with_explanation_columns(rescored, ["recommended_action", "top_3_drivers"]),
        path,
    )


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or scratch_path(spark, 'curated')}/{name}"


def curated_tables_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sources as raw files, build the three curated tables from them, and return the control totals."""
    raw_dir = scratch_path(spark, "raw")
    Shop.from_parquet(spark, data_dir).write_raw_folder(raw_dir)
    return build_curated_tables(
        spark, raw_dir, output_dir or scratch_path(spark, "curated")
    )


def fact_orders_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per order with its attributes, outcomes, signals, score, band and explanations."""
    return publish_fact(
        Shop.from_parquet(spark, data_dir),
        _resolve_output_path(spark, output_dir, FACT.name),
    )


def investigation_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all orders ranked by descending first-model risk, with reasons, action and evidence."""
    queue = ranked_queue(
        fact_from_parquet(spark, data_dir, *QUEUE_COLUMNS, model=FIRST_MODEL)
    )
    return publish_csv(queue, _resolve_output_path(spark, output_dir, QUEUE_TABLE_NAME))


def fact_user_risk_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each account's weekly orders, refunds, coupons, failures, returns and mean first-model risk."""
    weekly = weekly_user_risk(
        fact_from_parquet(spark, data_dir, *WEEKLY_INPUTS, model=FIRST_MODEL)
    )
    return publish_csv(
        weekly, _resolve_output_path(spark, output_dir, WEEKLY_TABLE_NAME)
    )


def rescore_saved_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with first-model scores, rescore it with the second model and return the updated columns."""
    path = _resolve_output_path(spark, output_dir, FACT.name)
    publish_fact(Shop.from_parquet(spark, data_dir), path, FIRST_MODEL)
    rescored = rescore_fact(spark, path)
    return rescored.select(
        "order_id", "risk_score", "risk_band", "recommended_action", "top_3_drivers"
    )
