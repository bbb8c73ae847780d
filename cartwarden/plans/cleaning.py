"""Deduplicate and normalize the raw tables.

Deduplication runs before normalization, so rows that differ only in case are not duplicates. Strings
are never trimmed, and empty strings are not treated as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.orders import city_tier, net_amount
from cartwarden.functions.times import parse_timestamp, week_start
from cartwarden.operators.dedup import deduplicate_rows, first_per_key
from cartwarden.sources.schemas import MONEY, PAYMENTS, is_absent
from cartwarden.sources.shop import Shop

# Default values for a null coupon code and a null payment method.
NO_COUPON = "NO_COUPON"
UNKNOWN_METHOD = "unknown"

HAS_COUPON = f"coupon_id <> '{NO_COUPON}'"
IS_COD = "payment_method = 'cod'"
IS_FAILED = "payment_status <=> 'failed'"
IS_SUCCESS = "payment_status <=> 'success'"

ORDER_COLUMNS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "session_id": "bigint",
    "order_ts": "timestamp_ntz",
    "week_start": "date",
    "coupon_id": "string",
    "gross_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "shipping_pincode": "string",
    "shipping_city_tier": "string",
}


def normalize_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse the timestamp, fill defaults and derive the net amount, week and city tier for each row.

    The storefront's net amount is overwritten with gross minus discount. Supports streaming DataFrames.
    """
    return _with_derived_order_columns(_with_parsed_timestamp(raw_orders, "order_ts"))


def _with_parsed_timestamp(df: DataFrame, time_col: str) -> DataFrame:
    """Parse a timestamp column. Parsing before a shuffle also reduces the column to a quarter of its size."""
    return df.withColumn(time_col, parse_timestamp(time_col))


def _with_derived_order_columns(orders: DataFrame) -> DataFrame:
    return orders.fillna({"coupon_id": NO_COUPON, "discount_amount": 0}).withColumns(
        {
            "week_start": week_start("order_ts"),
            "net_amount": net_amount("gross_amount", "discount_amount"),
            "shipping_city_tier": city_tier("shipping_pincode"),
        }
    )


def prepare_orders(raw_orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed row per order: the first that arrived, even if later ones differ. ``carried`` columns stay."""
    deduplicated = first_per_key(
        _with_parsed_timestamp(raw_orders, "order_ts"), ["order_id"]
    )
    return _with_derived_order_columns(deduplicated).selectExpr(
        *ORDER_COLUMNS, *extra_cols
    )


def prepare_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Return the first row per session, with the timestamp parsed and the channel lowercased."""
    deduplicated = first_per_key(
        _with_parsed_timestamp(raw_sessions, "session_ts"), ["session_id"]
    )
    return deduplicated.selectExpr(
        "session_id", "user_id", "device_id", "session_ts", "lower(channel) AS channel"
    )


def normalize_payments(attempts: DataFrame) -> DataFrame:
    """Lowercase the method and status and fill null methods with a default. Supports streaming DataFrames.

    If the source has no method column at all, the method stays null.
    """
    default_method = None if is_absent(attempts, "payment_method") else UNKNOWN_METHOD
    method = F.coalesce(F.lower("payment_method"), F.lit(default_method))
    return attempts.withColumns(
        {"payment_method": method, "payment_status": F.lower("payment_status")}
    )


def prepare_payments(raw_payments: DataFrame) -> DataFrame:
    """Deduplicate and normalize payment attempts, keeping the arrival position of each first occurrence."""
    return normalize_payments(deduplicate_rows(raw_payments)).selectExpr(
        *PAYMENTS.columns
    )


def prepare_shipments(raw_shipments: DataFrame) -> DataFrame:
    """Return the distinct shipment rows, with timestamps parsed and city and status lowercased."""
    normalized_cols = alias_columns(
        shipment_ts=parse_timestamp("shipment_ts"),
        shipment_status="lower(shipment_status)",
        shipping_city="lower(shipping_city)",
    )
    return deduplicate_rows(raw_shipments).select(
        "shipment_id", "order_id", *normalized_cols, "shipping_pincode"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per order, with defaults, net amount, city tier and week."""
    return prepare_orders(Shop.from_parquet(spark, data_dir).orders)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per session."""
    return prepare_sessions(Shop.from_parquet(spark, data_dir).sessions)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payment attempts with normalized method and status."""
    return prepare_payments(Shop.from_parquet(spark, data_dir).payments)


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with exact duplicates removed and city and status normalized."""
    return prepare_shipments(Shop.from_parquet(spark, data_dir).shipments)
