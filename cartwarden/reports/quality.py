"""Data quality checks on the raw tables, to identify issues that affect cleaning and enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import union_all
from cartwarden.operators.profiling import column_profile, grain_profile
from cartwarden.operators.summaries import explode_segments
from cartwarden.plans.cleaning import normalize_orders
from cartwarden.sources import schemas
from cartwarden.sources.schemas import MONEY, SHOP_TABLES, Table
from cartwarden.sources.scratch import scratch_path
from cartwarden.sources.shop import Shop

LABEL_COLUMNS = (
    (schemas.SESSIONS, ("channel",)),
    (schemas.PAYMENTS, ("payment_method", "payment_status")),
    (schemas.SHIPMENTS, ("shipment_status", "shipping_city")),
    (schemas.REFUNDS, ("refund_status",)),
)

# Each entry is (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (schemas.SESSIONS, "user_id", schemas.USERS),
    (schemas.ORDERS, "user_id", schemas.USERS),
    (schemas.ORDERS, "session_id", schemas.SESSIONS),
    (schemas.ORDERS, "coupon_id", schemas.COUPONS),
    (schemas.ORDER_ITEMS, "product_id", schemas.PRODUCTS),
    (schemas.ORDER_ITEMS, "order_id", schemas.ORDERS),
    (schemas.PAYMENTS, "order_id", schemas.ORDERS),
    (schemas.SHIPMENTS, "order_id", schemas.ORDERS),
    (schemas.REFUNDS, "order_id", schemas.ORDERS),
)


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{table.name}' AS table_name", "*")


def profile_tables(shop: Shop) -> DataFrame:
    """Return the shape of each raw table, with null counts and string lengths per column."""
    return union_all(
        _with_table_name(table, column_profile(shop.table(table)))
        for table in SHOP_TABLES
    )


def check_grain(shop: Shop) -> DataFrame:
    """Return row and key counts for each raw table, distinguishing exact duplicates from keys with conflicting rows."""
    return union_all(
        _with_table_name(table, grain_profile(shop.table(table), table.key))
        for table in SHOP_TABLES
    )


def profile_label_variants(shop: Shop) -> DataFrame:
    """Return each label variant and its share of the rows with the same trimmed, lowercased value."""
    label_window = "PARTITION BY table_name, column_name, label"
    return (
        union_all(
            _with_table_name(
                table,
                explode_segments(shop.table(table), columns).select(
                    "dimension", "segment"
                ),
            )
            for table, columns in LABEL_COLUMNS
        )
        .groupBy(
            "table_name", *alias_columns(column_name="dimension", spelling="segment")
        )
        .agg(*alias_columns(label="lower(trim(segment))", row_count="count(*)"))
        .select(
            "*",
            *alias_columns(
                share=f"row_count / sum(row_count) OVER ({label_window})",
                is_usual=f"row_number() OVER ({label_window} ORDER BY row_count DESC, spelling) = 1",
            ),
        )
    )


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row with counts of ``foreign_key`` values that are null or missing from ``parent_df``."""
    parent_keys = (
        parent_df.select(foreign_key).distinct().withColumn("known", F.lit(True))
    )
    is_orphan = f"{foreign_key} IS NOT NULL AND known IS NULL"
    return (
        child_df.groupBy(foreign_key)
        .agg(*alias_columns(uses="count(*)"))
        .join(parent_keys, foreign_key, "left")
        .agg(
            *alias_columns(
                column_name=f"'{foreign_key}'",
                row_count="coalesce(sum(uses), 0)",
                null_rows=f"coalesce(sum(uses) FILTER (WHERE {foreign_key} IS NULL), 0)",
                orphan_rows=f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0)",
                orphan_keys=f"count_if({is_orphan})",
            )
        )
    )


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Count the rows that enrichment joins would leave unmatched, for each foreign key in the raw tables."""
    return union_all(
        _with_table_name(
            child_table,
            count_orphans(
                shop.table(child_table), foreign_key, shop.table(parent_table)
            ),
        )
        for child_table, foreign_key, parent_table in FOREIGN_KEYS
    )


def net_mismatches(raw_orders: DataFrame) -> DataFrame:
    """Return orders whose stated net amount differs from gross minus discount, with no tolerance."""
    orders = normalize_orders(
        first_per_key(raw_orders, ["order_id"]).withColumn(
            "stated_net", F.col("net_amount")
        )
    )
    return orders.filter("stated_net <> net_amount").select(
        "order_id",
        "stated_net",
        *alias_columns(
            computed_net="net_amount",
            gap=f"try_cast(stated_net - net_amount AS {MONEY})",
            ratio="try_divide(double(stated_net), double(net_amount))",
        ),
    )


def raw_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables to a raw folder of CSV and JSON files, then reload and profile them."""
    raw_folder = scratch_path(spark, "raw")
    Shop.from_parquet(spark, data_dir).write_raw_folder(raw_folder)
    return profile_tables(Shop.from_raw_folder(spark, raw_folder))


def raw_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and conflicting keys in each raw table."""
    return check_grain(Shop.from_parquet(spark, data_dir))


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent case and whitespace in the labels used by risk rules."""
    return profile_label_variants(Shop.from_parquet(spark, data_dir))


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys in the raw tables."""
    return check_foreign_keys(Shop.from_parquet(spark, data_dir))


def stated_net_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stated net amounts that differ from the values recomputed during cleaning."""
    return net_mismatches(Shop.from_parquet(spark, data_dir).orders)
