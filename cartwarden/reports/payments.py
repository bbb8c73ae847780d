"""Payment failure rates by method, by checkout session and by order."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import (
    IS_FAILED,
    IS_SUCCESS,
    prepare_orders,
    prepare_payments,
)
from cartwarden.plans.fact import build_order_fact
from cartwarden.sources.shop import Shop

_ATTEMPT_COUNTS = {"tried": "count(*)", "failed": f"count_if({IS_FAILED})"}


def failures_by_method(attempts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each payment method's failure rate and the mean risk score of the orders that attempted it."""
    return (
        attempts.groupBy("order_id", "payment_method")
        .agg(*alias_columns(**_ATTEMPT_COUNTS))
        .join(scores.select("order_id", "risk_score"), "order_id", "left")
        .groupBy("payment_method")
        .agg(
            *alias_columns(
                attempts="sum(tried)",
                failed_attempts="sum(failed)",
                failure_rate="sum(failed) / sum(tried)",
                orders="count(risk_score)",
                avg_risk_score="avg(risk_score)",
            )
        )
    )


def failures_by_session(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each session's attempt, failure and payment method counts, and its highest per-order failure rate."""
    order_sessions = orders.filter("session_id IS NOT NULL").select(
        "order_id", "session_id"
    )
    order_keys = ["session_id", "order_id"]
    method_keys = ["session_id", "payment_method"]
    order_level_filter = "FILTER (WHERE order_id IS NOT NULL)"
    return (
        lookup_join(attempts, order_sessions, "order_id", "inner")
        .groupingSets(
            [order_keys, method_keys], "session_id", "order_id", "payment_method"
        )
        .agg(*alias_columns(**_ATTEMPT_COUNTS))
        .groupBy("session_id")
        .agg(
            *alias_columns(
                orders="count(order_id)",
                attempts=f"sum(tried) {order_level_filter}",
                failed_attempts=f"sum(failed) {order_level_filter}",
                failure_rate=f"sum(failed) {order_level_filter} / sum(tried) {order_level_filter}",
                methods_tried="count(payment_method)",
                max_order_failure_rate=f"max(failed / tried) {order_level_filter}",
            )
        )
    )


def failures_by_order(attempts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each scored order's failure rate, risk score and failure count before its first successful payment."""
    attempts = attempts.filter("order_id IS NOT NULL")
    first_success = attempts.groupBy("order_id").agg(
        *alias_columns(paid_at=f"min(row_no) FILTER (WHERE {IS_SUCCESS})")
    )
    return (
        lookup_join(attempts, first_success, "order_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                attempts="count(*)",
                failed_attempts=f"count_if({IS_FAILED})",
                failure_rate=f"count_if({IS_FAILED}) / count(*)",
                is_paid=f"bool_or({IS_SUCCESS})",
                failures_before_success=f"IF(bool_or({IS_SUCCESS}), count_if({IS_FAILED} AND row_no < paid_at), NULL)",
            )
        )
        .join(scores.select("order_id", "risk_score"), "order_id")
    )


def payment_failure_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure rate and mean order risk score of each payment method."""
    shop = Shop.from_parquet(spark, data_dir)
    return failures_by_method(
        prepare_payments(shop.payments),
        build_order_fact(shop, ["order_id", "risk_score"]),
    )


def payment_failure_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment failure rate of each checkout session. High rates can indicate card testing."""
    shop = Shop.from_parquet(spark, data_dir)
    return failures_by_session(
        prepare_payments(shop.payments), prepare_orders(shop.orders)
    )


def payment_failure_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment failure rate of each order, and whether any attempt succeeded."""
    shop = Shop.from_parquet(spark, data_dir)
    return failures_by_order(
        prepare_payments(shop.payments),
        build_order_fact(shop, ["order_id", "risk_score"]),
    )
