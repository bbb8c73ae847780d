"""Access to a shop's raw tables from Parquet, a folder of CSV and JSON files, or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwarden.session import run_concurrently
from cartwarden.sources import files, filesystem, schemas
from cartwarden.sources.files import DEFAULT_FILE_OPTIONS, FileOptions
from cartwarden.sources.schemas import SHOP_TABLES, Table


def _table_property(table: Table) -> property:
    return property(
        lambda shop: shop.table(table), doc=f"The raw rows of ``{table.name}``."
    )


class Shop:
    """Lazily loads a shop's raw tables and conforms them to their declared schemas."""

    users = _table_property(schemas.USERS)
    sessions = _table_property(schemas.SESSIONS)
    orders = _table_property(schemas.ORDERS)
    order_items = _table_property(schemas.ORDER_ITEMS)
    payments = _table_property(schemas.PAYMENTS)
    shipments = _table_property(schemas.SHIPMENTS)
    refunds = _table_property(schemas.REFUNDS)
    coupons = _table_property(schemas.COUPONS)
    products = _table_property(schemas.PRODUCTS)
    export_lines = _table_property(schemas.EXPORT_LINES)
    experiment_arms = _table_property(schemas.EXPERIMENT_ARMS)
    parcel_scans = _table_property(schemas.PARCEL_SCANS)
    order_reviews = _table_property(schemas.ORDER_REVIEWS)
    support_tickets = _table_property(schemas.SUPPORT_TICKETS)

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        """Initialize with a function that loads a DataFrame by table name, such as ``spark.table``."""
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Shop:
        """Open a folder that holds ``shop_orders.parquet`` and its like, as files or folders."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Shop:
        """Create a shop from existing DataFrames, keyed by table name."""
        return cls(next(iter(frames.values())).sparkSession, frames.__getitem__)

    @classmethod
    def from_raw_folder(
        cls,
        spark: SparkSession,
        folder: str,
        options: FileOptions = DEFAULT_FILE_OPTIONS,
    ) -> Shop:
        """Open ``users.csv``, ``orders.csv`` and the other CSV sources, and ``products.json``.

        All nine are checked here, so a missing source or column raises before any job has written.
        """
        paths = (_raw_table_path(folder, table) for table in SHOP_TABLES)
        missing = [path for path in paths if not filesystem.exists(spark, path)]
        if missing:
            raise FileNotFoundError(f"Missing raw sources: {', '.join(missing)}")

        def load(table: Table) -> tuple[str, DataFrame]:
            read = (
                files.read_json_arrays if table is schemas.PRODUCTS else files.read_csv
            )
            return table.name, read(
                spark, _raw_table_path(folder, table), table, options
            )

        return cls.from_frames(dict(run_concurrently(spark, load, SHOP_TABLES)))

    def table(self, table: Table) -> DataFrame:
        """Return the raw DataFrame for ``table``, conformed to its schema."""
        if table.name not in self._opened:
            self._opened[table.name] = table.conform(self._open_table(table.name))
        return self._opened[table.name]

    def frames(self) -> dict[str, DataFrame]:
        """Return the nine shop tables, keyed by name."""
        return {table.name: self.table(table) for table in SHOP_TABLES}

    def write_raw_folder(self, folder: str) -> None:
        """Export the nine shop tables, unchanged, to a new folder that :meth:`from_raw_folder` can read.

        The CSV part files are gzipped, since uncompressed text is several times the size of the source tables.
        """

        def export(table: Table) -> None:
            write = (
                files.write_json_arrays
                if table is schemas.PRODUCTS
                else partial(files.write_csv, compressed=True)
            )
            df = self.table(table)
            absent_columns = (
                name for name in table.optional if schemas.is_absent(df, name)
            )
            write(df.drop(*absent_columns), _raw_table_path(folder, table))

        run_concurrently(self.spark, export, SHOP_TABLES)


def _raw_table_path(folder: str, table: Table) -> str:
    extension = "json" if table is schemas.PRODUCTS else "csv"
    return f"{folder}/{table.name.removeprefix('shop_')}.{extension}"
