"""Publish the curated tables at fixed paths and report the differences between publications."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.jobs.curated import (
    QUEUE_TABLE_NAME,
    WEEKLY_TABLE_NAME,
    compute_curated_tables,
)
from cartwarden.jobs.exports import merge_exports
from cartwarden.operators.joins import union_all
from cartwarden.plans.enrichment import SideTable, materialize_shared_tables
from cartwarden.plans.fact import FACT, required_columns
from cartwarden.sources.files import read_written_csv
from cartwarden.sources.publication import Publication
from cartwarden.sources.schemas import ORDERS, ROW_NO
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

SCORE_TOLERANCE = 1e-9

_KEY_AND_SCORE_COLUMNS = {
    FACT.name: ("order_id", "risk_score"),
    QUEUE_TABLE_NAME: ("order_id", "risk_score"),
    WEEKLY_TABLE_NAME: ("user_id, week_start", "risk_score_avg"),
}

_log = logging.getLogger(__name__)


def publish_at_fixed_paths(
    shop: Shop, publication: Publication, side_tables: Sequence[SideTable] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the three curated tables and return them by name, read back from their published paths."""
    with scratch_scope(shop.spark):
        tables = compute_curated_tables(shop, side_tables)
        paths = publication.publish(tables)
    for name, path in paths.items():
        _log.info("Published %s at %s", name, path)
    for path in publication.leftovers():
        _log.info("No longer needed: %s", path)
    return {
        name: read_written_csv(shop.spark, path, tables[name].schema)
        for name, path in paths.items()
    }


def snapshot_scores(published: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize the key and score of every published row so they remain available after the next publication."""
    score_dfs = (
        published[name].select(
            *alias_columns(
                output_name=F.lit(name),
                key=f"to_json(struct({key}))",
                score=f"double({score})",
            )
        )
        for name, (key, score) in _KEY_AND_SCORE_COLUMNS.items()
    )
    return materialize(union_all(score_dfs), "published-scores", compact=True)


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each table's row count in both snapshots and its number of added, removed and rescored keys."""
    joined_df = before_df.withColumnRenamed("score", "old").join(
        after_df, ["output_name", "key"], "full"
    )
    names_df = before_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(_KEY_AND_SCORE_COLUMNS))).alias("output_name")
    )
    counts = alias_columns(
        rows_before="count(old)",
        rows_after="count(score)",
        keys_added="count(score) FILTER (WHERE old IS NULL)",
        keys_removed="count(old) FILTER (WHERE score IS NULL)",
        keys_rescored=f"count_if(abs(score - old) > {SCORE_TOLERANCE})",
    )
    return union_all([joined_df, names_df]).groupBy("output_name").agg(*counts)


def with_corrected_orders(shop: Shop) -> Shop:
    """Return the shop after upserting the new and corrected orders from its export files."""
    orders_df = (
        merge_exports(shop, scratch_path(shop.spark, "orders"))
        .drop("origin")
        .withColumn(ROW_NO, F.lit(0))
    )
    return Shop.from_frames({**shop.frames(), ORDERS.name: orders_df})


def curated_republish_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the curated tables at fixed paths, republish them with order corrections, and return the diff."""
    shop = Shop.from_parquet(spark, data_dir)
    publication = Publication(spark, output_dir or scratch_path(spark, "published"))
    versions = (shop, with_corrected_orders(shop))
    # Corrections only affect orders, so aggregate sessions, baskets, payments and parcels once for both versions.
    orders_df = union_all(
        version.orders.select("order_id", "session_id") for version in versions
    )
    side_tables = materialize_shared_tables(
        shop, required_columns(FACT.columns), orders_df
    )
    before_df, after_df = (
        snapshot_scores(publish_at_fixed_paths(version, publication, side_tables))
        for version in versions
    )
    return diff_snapshots(before_df, after_df)
