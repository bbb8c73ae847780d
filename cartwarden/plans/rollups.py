"""Aggregate order lines, payments, shipments, refunds and sessions to one row per key to prevent join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import flag_sql, alias_columns
from cartwarden.operators.dedup import deduplicate_rows, first_per_key
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import IS_FAILED, prepare_payments, prepare_sessions
from cartwarden.sources.schemas import MONEY
from cartwarden.sources.shop import Shop

IS_RTO = "lower(shipment_status) = 'rto'"
REFUND_TOTAL = f"try_cast(coalesce(sum(refund_amount), 0) AS {MONEY})"


def _aggregate_by_order(df: DataFrame, **aggregates: Column | str) -> DataFrame:
    return (
        df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*alias_columns(**aggregates))
    )


def categorized_lines(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return the distinct order lines, each with the category from its product's first record."""
    categories = first_per_key(raw_products, ["product_id"]).select(
        "product_id", "category"
    )
    return lookup_join(
        deduplicate_rows(raw_items).select("order_id", "product_id", "quantity"),
        categories,
        "product_id",
    )


def basket_summary(lines: DataFrame) -> DataFrame:
    """Return each order's line count, total quantity and most frequent category; ties resolve to the lowest value."""
    return _aggregate_by_order(
        lines,
        item_count="count(product_id)",
        total_qty="try_sum(coalesce(quantity, 0))",
        top_category=F.mode("category", deterministic=True),
    )


def payment_summary(attempts: DataFrame) -> DataFrame:
    """Return each order's attempt count, failure count and last payment method by arrival order.

    Despite its established name, ``payment_fail_count_before_success`` counts all failures, including those
    after a success or on an order that was never paid.
    """
    return _aggregate_by_order(
        attempts,
        attempt_count="count(*)",
        payment_fail_count_before_success=f"count_if({IS_FAILED})",
        payment_method="max_by(payment_method, row_no)",
    )


def shipment_summary(raw_shipments: DataFrame) -> DataFrame:
    """Return one row per shipped order, flagged if any of its shipments was returned to origin (RTO)."""
    return _aggregate_by_order(
        raw_shipments, shipped_flag="1", rto_flag=f"max({flag_sql(IS_RTO)})"
    )


def with_hashed_reason(raw_refunds: DataFrame) -> DataFrame:
    """Replace the free-text reason with its SHA-256 hash, which works for deduplication and is cheap to shuffle."""
    return raw_refunds.withColumn(
        "refund_reason", F.unhex(F.sha2("refund_reason", 256))
    )


def refund_summary(refunds: DataFrame) -> DataFrame:
    """Return the refund flag and total per order, over requests of any status. ``refunds`` must be deduplicated."""
    return _aggregate_by_order(refunds, refund_flag="1", refund_amount=REFUND_TOTAL)


def device_summary(sessions: DataFrame) -> DataFrame:
    """Return the exact number of accounts and sessions on each device.

    Spark groups by device and account first, so even a hot key with a third of all sessions is spread across all tasks.
    """
    return (
        sessions.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            *alias_columns(
                device_reuse_count="count(DISTINCT user_id)", session_count="count(*)"
            )
        )
    )


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, total quantity and most frequent category of each order."""
    shop = Shop.from_parquet(spark, data_dir)
    return basket_summary(categorized_lines(shop.order_items, shop.products))


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count, failure count and final payment method of each order."""
    return payment_summary(
        prepare_payments(Shop.from_parquet(spark, data_dir).payments)
    )


def device_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and session counts per device, including sessions without an order."""
    return device_summary(prepare_sessions(Shop.from_parquet(spark, data_dir).sessions))
