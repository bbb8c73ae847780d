"""Session KPIs: conversion (a guardrail metric for fraud controls) and device sharing."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import MONEY_TOTAL, money_total_sql, alias_columns
from cartwarden.functions.times import Period, period_start
from cartwarden.plans.cleaning import prepare_orders, prepare_sessions
from cartwarden.plans.measures import measures
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop


def with_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``orders`` and ``gross_revenue`` to each session. Both are null for sessions with no orders."""
    return sessions.join(
        orders.groupBy("session_id").agg(*measures("orders", "gross_revenue")),
        "session_id",
        "left",
    )


def conversion_trend(sessions: DataFrame, period: Period = "week") -> DataFrame:
    """Return conversion and revenue by session period, with the period-over-period revenue change."""
    aggregates = alias_columns(
        sessions="count(*)",
        converted_sessions="count(orders)",
        conversion_rate="count(orders) / count(*)",
        orders="coalesce(sum(orders), 0)",
        gross_revenue=money_total_sql("gross_revenue"),
    )
    period_column = f"{period}_start"
    period_totals = materialize(
        sessions.groupBy(period_start("session_ts", period).alias(period_column)).agg(
            *aggregates
        ),
        "periods",
    )
    previous_revenue = period_totals.selectExpr(
        f"date({period_column} + INTERVAL 1 {period}) AS {period_column}",
        "gross_revenue AS earlier_revenue",
    )
    return (
        period_totals.dropna(subset=[period_column])
        .join(previous_revenue, period_column, "left")
        .selectExpr(
            *period_totals.columns,
            f"CAST(gross_revenue - earlier_revenue AS {MONEY_TOTAL}) AS revenue_change",
        )
    )


def device_sharing_histogram(sessions: DataFrame) -> DataFrame:
    """Return device, session and order counts grouped by the exact number of accounts per device."""
    return (
        sessions.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            *alias_columns(
                device_reuse_count="count(DISTINCT user_id)",
                sessions="count(*)",
                orders="sum(orders)",
            )
        )
        .groupBy("device_reuse_count")
        .agg(
            *alias_columns(
                devices="count(*)",
                sessions="sum(sessions)",
                orders="coalesce(sum(orders), 0)",
            )
        )
    )


def _sessions_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.from_parquet(spark, data_dir)
    return with_order_totals(
        prepare_sessions(shop.sessions), prepare_orders(shop.orders)
    )


def conversion_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly conversion and gross revenue."""
    return conversion_trend(_sessions_with_orders(spark, data_dir))


def device_reuse_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of traffic by number of accounts per device."""
    return device_sharing_histogram(_sessions_with_orders(spark, data_dir))
