"""Ingest order export files and upsert their new and corrected orders into a persisted table."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import latest_per_key
from cartwarden.operators.joins import semi_join, union_all
from cartwarden.operators.profiling import require_unique
from cartwarden.plans.cleaning import ORDER_COLUMNS, prepare_orders, normalize_orders
from cartwarden.session import run_concurrently
from cartwarden.sources.batches import split_into_batches
from cartwarden.sources.exports import ACCEPTED, EXPORT_COLUMNS, validate_export_lines
from cartwarden.sources.outputs import KeyedTable, publish_parquet
from cartwarden.sources.schemas import ROW_NO
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

_STORED_COLUMNS = [
    column for column in ORDER_COLUMNS if column in (*EXPORT_COLUMNS, "net_amount")
]

# The version of an order with the greatest value takes precedence. Rows from the initial load have a null row_no.
_PRECEDENCE = f"struct(order_ts IS NULL AS untimed, order_ts, {ROW_NO})"


def _validate_and_split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the lines once, and return accepted lines as typed orders and rejected lines as raw text."""
    validated = validate_export_lines(lines).selectExpr(
        "* EXCEPT (line_text)",
        f"IF(status = '{ACCEPTED}', NULL, line_text) AS line_text",
    )
    validated = materialize(validated, "export-lines")
    rejected = validated.filter(f"status <> '{ACCEPTED}'").selectExpr(
        ROW_NO, "file_name", "line_text", "status AS reason"
    )
    return normalize_orders(validated.filter(f"status = '{ACCEPTED}'")), rejected


def ingest_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``orders`` and invalid lines to ``quarantine`` in ``output_dir``; return all with status."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        accepted, rejected = _validate_and_split_lines(lines)
        tables = {
            "orders": accepted.select(ROW_NO, "file_name", *EXPORT_COLUMNS),
            "quarantine": rejected,
        }
        published = run_concurrently(
            spark,
            lambda name: publish_parquet(tables[name], f"{output_dir}/{name}"),
            tables,
        )
    status = f"coalesce(reason, '{ACCEPTED}') AS status"
    return union_all(published).selectExpr(ROW_NO, "file_name", status, *EXPORT_COLUMNS)


class OrderStore:
    """A persisted table with the latest version of every order.

    The latest timestamp takes precedence, with null treated as latest. Ties prefer an export row over the initial
    row, then the later line. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["order_id"])

    def initialize(self, orders: DataFrame) -> None:
        """Load the initial cleaned orders, unless the table is already initialized."""
        initial_orders = orders.select(
            *_STORED_COLUMNS, *alias_columns(origin="'kept'", row_no="bigint(NULL)")
        )
        self._table.upsert(initial_orders, "initial")

    def merge(self, lines: DataFrame, label: str) -> None:
        """Upsert the accepted lines of complete export files, unless a batch with this label was already applied."""
        if self._table.has_applied(label):
            return
        with scratch_scope(self._table.spark):
            accepted, _ = _validate_and_split_lines(lines)
            existing_orders = self._table.read_matching(accepted.select("order_id"))
            existing_versions = existing_orders.select(
                "order_id", *alias_columns(stored_origin="origin", to_beat=_PRECEDENCE)
            )
            origin = "IF(stored_origin IN ('kept', 'updated'), 'updated', 'inserted')"
            upserts = (
                latest_per_key(accepted, ["order_id"], "order_ts")
                .join(existing_versions, "order_id", "left")
                .filter(f"to_beat IS NULL OR {_PRECEDENCE} > to_beat")
            )
            self._table.upsert(
                upserts.select(*_STORED_COLUMNS, *alias_columns(origin=origin), ROW_NO),
                label,
            )

    def read(self) -> DataFrame:
        """Return the orders, each with its ``origin``: ``kept``, ``updated`` or ``inserted``."""
        return self._table.read().drop(ROW_NO)


def merge_exports(shop: Shop, path: str, num_batches: int = 1) -> DataFrame:
    """Merge the shop's orders and all export files into an :class:`OrderStore` at ``path``, and return the result."""
    store = OrderStore(shop.spark, path)
    store.initialize(prepare_orders(shop.orders))
    files = shop.export_lines.groupBy("file_name").agg(
        *alias_columns(arrival=f"min({ROW_NO})")
    )
    for label, batch in split_into_batches(files, "arrival", num_batches).items():
        store.merge(semi_join(shop.export_lines, batch.select("file_name")), label)
    return require_unique(store.read(), "order_id")


def order_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all export lines into typed orders and quarantine invalid lines, writing to scratch space by default."""
    return ingest_exports(
        Shop.from_parquet(spark, data_dir).export_lines,
        output_dir or scratch_path(spark, "exports"),
    )


def order_export_upsert(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert all export files into an :class:`OrderStore` in batches; a rerun resumes at the first unapplied batch."""
    return merge_exports(
        Shop.from_parquet(spark, data_dir),
        output_path or scratch_path(spark, "orders"),
        num_batches,
    )
