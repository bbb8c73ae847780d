"""Point-in-time features, computed as of each order's timestamp to avoid data leakage.

Orders and sessions without a valid timestamp are excluded.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions import moments
from cartwarden.functions.expressions import MONEY_TOTAL, alias_columns
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.operators.timelines import (
    cumulative_distinct_count,
    totals_before,
    trailing_totals,
)
from cartwarden.plans.cleaning import prepare_orders, prepare_sessions
from cartwarden.plans.fact import fact_from_parquet, build_order_fact
from cartwarden.session import run_concurrently
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_ONE_DAY = timedelta(hours=24)


def compute_recent_activity(orders: DataFrame) -> DataFrame:
    """Return each order's account and device activity over a trailing 24-hour window that includes the order."""
    timestamped_orders = materialize(orders.filter("order_ts IS NOT NULL"), "orders")
    sums_by_key = {
        "user_id": {"user_orders_24h": "1", "user_net_24h": "net_amount"},
        "device_id": {"device_orders_24h": "1"},
    }
    user_totals, device_totals = run_concurrently(
        timestamped_orders.sparkSession,
        lambda key: trailing_totals(
            timestamped_orders, key, "order_ts", _ONE_DAY, sums_by_key[key]
        ),
        sums_by_key,
    )
    with_user_totals = lookup_join(
        timestamped_orders, user_totals, ["user_id", "order_ts"]
    )
    return lookup_join(
        with_user_totals, device_totals.drop("previous_time"), ["device_id", "order_ts"]
    ).selectExpr(
        "order_id",
        "user_orders_24h",
        f"CAST(user_net_24h AS {MONEY_TOTAL}) AS user_net_24h",
        "device_orders_24h",
        "CAST(order_ts - previous_time AS bigint) AS seconds_since_previous",
    )


def compute_point_in_time_reuse(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count distinct accounts per device and pincode, and distinct coupons per account, as of each order's timestamp."""
    timestamped_orders = materialize(orders.filter("order_ts IS NOT NULL"), "orders")
    session_events = sessions.withColumnRenamed("session_ts", "order_ts")
    count_specs = {
        "device_id": (session_events, "user_id", "device_users_so_far"),
        "shipping_pincode": (timestamped_orders, "user_id", "pincode_users_so_far"),
        "user_id": (timestamped_orders, "coupon_id", "coupon_variety_so_far"),
    }

    def compute_cumulative_count(key: str) -> DataFrame:
        events, value_column, output_column = count_specs[key]
        return cumulative_distinct_count(
            timestamped_orders, events, key, "order_ts", value_column, output_column
        )

    result = timestamped_orders
    for key, counts in zip(
        count_specs,
        run_concurrently(
            timestamped_orders.sparkSession, compute_cumulative_count, count_specs
        ),
        strict=True,
    ):
        result = lookup_join(result, counts, [key, "order_ts"])
    return result.select(
        "order_id", *(output_column for _, _, output_column in count_specs.values())
    )


def compare_spend_to_history(
    orders: DataFrame, min_prior_orders: int = 5, zscore_threshold: float = 2.0
) -> DataFrame:
    """Z-score each order's net amount against the account's strictly earlier orders, given at least ``min_prior_orders``."""
    valid_orders = orders.dropna(subset=["user_id", "order_ts", "net_amount"])
    history = (
        totals_before(
            valid_orders, "user_id", "order_ts", moments.moment_terms("net_amount")
        )
        .filter(f"amount_count >= {min_prior_orders}")
        .select(
            "user_id",
            "order_ts",
            *alias_columns(
                prior_orders="amount_count",
                prior_mean=moments.MEAN,
                prior_stddev=moments.STDDEV,
            ),
        )
    )
    zscore = moments.zscore("net_amount", "prior_mean", "prior_stddev")
    return (
        lookup_join(valid_orders, history, ["user_id", "order_ts"], "inner")
        .select(
            "order_id",
            "user_id",
            "prior_orders",
            "prior_mean",
            *alias_columns(zscore=zscore),
        )
        .selectExpr("*", f"abs(zscore) > {zscore_threshold} AS is_anomaly")
    )


def compute_refund_history(orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """For each order with a known account, count the account's strictly earlier orders and those with a prior refund request.

    A request takes effect at the later of its own timestamp and its order's. Requests with a null timestamp are ignored.
    """
    order_events = orders.select("order_id", "user_id", "order_ts").dropna()
    first_requests = (
        raw_refunds.dropna(subset=["refund_ts"])
        .groupBy("order_id")
        .agg(*alias_columns(refund_ts="min(refund_ts)"))
    )
    refund_events = order_events.join(first_requests, "order_id").selectExpr(
        "user_id", "greatest(order_ts, refund_ts) AS order_ts"
    )
    count_exprs = {
        "earlier_orders": "int(order_id IS NOT NULL)",
        "earlier_refunds": "int(order_id IS NULL)",
    }
    history = totals_before(
        union_all([order_events, refund_events]), "user_id", "order_ts", count_exprs
    )
    return lookup_join(order_events, history, ["user_id", "order_ts"]).selectExpr(
        "order_id",
        *count_exprs,
        "try_divide(earlier_refunds, earlier_orders) AS earlier_refund_rate",
    )


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-hour account and device velocity for each order, to detect rapid repeat ordering."""
    columns = ("order_id", "user_id", "device_id", "order_ts", "net_amount")
    return compute_recent_activity(fact_from_parquet(spark, data_dir, *columns))


def point_in_time_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reuse features as of each order's timestamp, for backtesting."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = build_order_fact(
        shop,
        [
            "order_id",
            "user_id",
            "device_id",
            "order_ts",
            "shipping_pincode",
            "coupon_id",
        ],
    )
    return compute_point_in_time_reuse(orders, prepare_sessions(shop.sessions))


def user_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose net amount is an outlier relative to the account's spending history."""
    return compare_spend_to_history(
        prepare_orders(Shop.from_parquet(spark, data_dir).orders)
    )


def account_refund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's refund history as of each checkout, to detect serial refunders."""
    shop = Shop.from_parquet(spark, data_dir)
    return compute_refund_history(prepare_orders(shop.orders), shop.refunds)
