"""Incrementally refresh a table of scored orders as new loads arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions import moments
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import (
    lookup_join,
    semi_join,
    pruned_semi_join,
    union_all,
)
from cartwarden.operators.profiling import require_unique
from cartwarden.plans import features
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.plans.enrichment import SideTable, enrich, materialize_scoring_tables
from cartwarden.plans.fact import required_columns
from cartwarden.plans.features import (
    FEATURE_INPUTS,
    REUSE_COUNTS,
    VALUE_ZSCORE,
    count_distinct_per_key,
)
from cartwarden.plans.scoring import SECOND_MODEL
from cartwarden.plans.signals import usual_quantity, with_signals
from cartwarden.session import run_concurrently
from cartwarden.sources.batches import split_into_batches
from cartwarden.sources.outputs import VersionedFolder, published_folder
from cartwarden.sources.schemas import ROW_NO
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

SCORED_COLUMNS = (
    "order_id",
    "week_start",
    "pincode_reuse_count",
    "coupon_variety",
    VALUE_ZSCORE,
    "risk_score",
    "risk_band",
)
_INPUTS = required_columns(SCORED_COLUMNS)


class ScoredOrders:
    """An incrementally maintained table that matches a full rebuild over all applied loads.

    Each order is cleaned and enriched once, on ingestion, and stored with its scoring inputs. Each load also updates
    a summary table of category sums and order counts per quantity. Reuse counts are recomputed only for the load's
    pincodes and accounts. One pass over the stored orders then computes the band cutoffs, and a second writes the
    rescored orders. Full rescoring is required because each new amount changes every z-score in its category.
    """

    def __init__(self, spark: SparkSession, path: str, shop: Shop) -> None:
        """Store the table at ``path``, and read all sources except the orders from ``shop``."""
        self._spark = spark
        self._shop = shop
        self._versions = VersionedFolder(spark, path)

    def applied_loads(self) -> list[str]:
        """Return the labels of the applied loads, oldest first."""
        return self._versions.labels()

    def apply(self, raw_orders: DataFrame, label: str) -> None:
        """Apply one load in a single commit, unless it was already applied. Rows for existing orders are ignored."""
        if self._versions.has_applied(label):
            return
        side_tables = run_concurrently(
            self._spark, lambda table: table.only_for(raw_orders), self._side_tables
        )
        with scratch_scope(self._spark):
            new_orders = materialize(
                self._new_orders(raw_orders, side_tables), "arrivals"
            )
            self._versions.commit(
                lambda version_dir: self._write_with(new_orders, version_dir),
                label=label,
            )

    def read(self) -> DataFrame:
        """Return one scored row per order."""
        (orders,) = self._stored("orders")
        return orders.select(*SCORED_COLUMNS)

    @cached_property
    def _side_tables(self) -> list[SideTable]:
        return materialize_scoring_tables(self._shop, _INPUTS)

    def _stored(self, table_name: str) -> list[DataFrame]:
        """Return the stored orders or summary table as a one-element list, or an empty list before the first load."""
        version_dir = published_folder(self._spark, self._versions.path)
        return (
            [self._spark.read.parquet(f"{version_dir}/{table_name}")]
            if self._versions.current()
            else []
        )

    def _new_orders(
        self, raw_orders: DataFrame, side_tables: list[SideTable]
    ) -> DataFrame:
        new_orders = enrich(
            materialize(prepare_orders(raw_orders), "clean-orders"), side_tables
        )
        for existing_orders in self._stored("orders"):
            new_orders = new_orders.join(
                pruned_semi_join(existing_orders, raw_orders.select("order_id")),
                "order_id",
                "left_anti",
            )
        return new_orders.select(
            *(column for column in new_orders.columns if column in _INPUTS)
        )

    def _write_with(self, new_orders: DataFrame, version_dir: str) -> None:
        quantity_counts = new_orders.groupBy("total_qty").agg(
            *alias_columns(orders="count(*)")
        )
        partial_aggregates = union_all(
            [
                features.category_sums(new_orders),
                quantity_counts,
                *self._stored("summary"),
            ]
        )
        sums = {
            name: f"try_sum({name})" for name in ("orders", *moments.MOMENT_COLUMNS)
        }
        partial_aggregates.groupBy("top_category", "total_qty").agg(
            *alias_columns(**sums)
        ).write.parquet(f"{version_dir}/summary")

        orders = _update_reuse_counts(
            union_all([*self._stored("orders"), new_orders]), new_orders
        )
        _rescore_orders(
            orders, self._spark.read.parquet(f"{version_dir}/summary")
        ).write.parquet(f"{version_dir}/orders")
        require_unique(self._spark.read.parquet(f"{version_dir}/orders"), "order_id")


def _rescore_orders(orders: DataFrame, summary: DataFrame) -> DataFrame:
    statistics = features.category_statistics(
        summary.filter("top_category IS NOT NULL")
    )
    order_features = features.with_value_zscore(
        features.with_row_features(orders, _INPUTS), statistics
    )
    signals = with_signals(
        order_features.withColumn(
            "usual_quantity", usual_quantity(summary, weight="orders")
        )
    )
    return SECOND_MODEL.apply(signals).select(
        *dict.fromkeys([*orders.columns, *SCORED_COLUMNS])
    )


def _update_reuse_counts(orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Recompute reuse counts for the pincodes and accounts in ``new_orders``, leaving other counts unchanged."""
    updated_orders = orders
    for name in REUSE_COUNTS:
        key, value_column = FEATURE_INPUTS[name]
        new_counts = count_distinct_per_key(
            semi_join(orders, new_orders.select(key)), key, value_column, "recount"
        )
        new_counts = materialize(new_counts, "recount")
        latest_count = (
            F.coalesce("recount", name) if name in orders.columns else F.col("recount")
        )
        updated_orders = (
            lookup_join(updated_orders, new_counts, key)
            .withColumn(name, latest_count)
            .drop("recount")
        )
    return updated_orders


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output_path: str | None = None, loads: int = 3
) -> DataFrame:
    """Ingest and score all orders in ``loads`` incremental loads; a rerun resumes at the first unapplied load."""
    shop = Shop.from_parquet(spark, data_dir)
    table = ScoredOrders(
        spark, output_path or scratch_path(spark, "scored-orders"), shop
    )
    for label, batch in split_into_batches(shop.orders, ROW_NO, loads).items():
        table.apply(batch, label)
    return table.read()
