"""Card testing detection based on bursts of failed payments and runs of consecutive failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import top_per_key
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.plans.cleaning import IS_FAILED, prepare_payments
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.measures import measures
from cartwarden.sources.schemas import ROW_NO
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

BLOCK_AFTER_FAILURES = 3


def with_failure_run_ids(attempts: DataFrame, key: str) -> DataFrame:
    """Add a ``run`` ID shared by consecutive failures for the same ``key``, in arrival order.

    Any other status, including null, ends a run. ``run`` is the ``row_no`` of the last preceding non-failed attempt.
    """
    return with_preceding_aggregates(
        attempts, [key], [ROW_NO], maxima={"run": f"IF({IS_FAILED}, NULL, {ROW_NO})"}
    )


def get_first_failures_per_run(
    runs: DataFrame, key: str, limit: int = BLOCK_AFTER_FAILURES
) -> DataFrame:
    """Return the first ``limit`` failures of each run from :func:`with_failure_run_ids`, with their rank in ``place``."""
    return top_per_key(runs.filter(IS_FAILED), [key, "run"], [ROW_NO], limit, "place")


def find_failure_bursts(
    attempts: DataFrame,
    orders: DataFrame,
    gap: timedelta = timedelta(minutes=10),
    min_attempts: int = 3,
) -> DataFrame:
    """Sessionize each device's failed card payments into bursts separated by at least ``gap``.

    Failures are bucketed into tumbling windows of length ``gap``. Failures in one bucket always share a burst, so only
    the buckets need merging. Each device's window partition has at most one row per bucket, even for hot keys.
    """
    failures = attempts.filter(
        f"payment_method = 'card' AND {IS_FAILED} AND payment_ts IS NOT NULL"
    )
    order_devices = orders.filter("device_id IS NOT NULL").select(
        "order_id", "user_id", "device_id"
    )
    gap_duration = f"{gap // timedelta(microseconds=1)} microseconds"
    bucketed_failures = materialize(
        lookup_join(
            failures.select("order_id", "payment_ts"),
            order_devices,
            "order_id",
            "inner",
        ).withColumn("slot", F.window("payment_ts", gap_duration)["start"]),
        "card-failures",
    )

    device_window = "OVER (PARTITION BY device_id ORDER BY slot)"
    bursts = (
        bucketed_failures.groupBy("device_id", "slot")
        .agg(*alias_columns(first_ts="min(payment_ts)", last_ts="max(payment_ts)"))
        .selectExpr(
            "*",
            f"first_ts - lag(last_ts) {device_window} >= INTERVAL {gap_duration} AS after_pause",
        )
        .selectExpr(
            "device_id", "slot", f"count_if(after_pause) {device_window} AS burst"
        )
    )
    return (
        lookup_join(bucketed_failures, bursts, ["device_id", "slot"])
        .groupBy("device_id", "burst")
        .agg(
            *alias_columns(
                burst_start="min(payment_ts)",
                burst_end="max(payment_ts)",
                attempts="count(*)",
                orders="count(DISTINCT order_id)",
            ),
            *measures("users"),
        )
        .filter(f"attempts >= {min_attempts}")
        .drop("burst")
    )


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more failed card payments on a device, each under ten minutes after the previous one."""
    shop = Shop.from_parquet(spark, data_dir)
    return find_failure_bursts(
        prepare_payments(shop.payments),
        build_order_fact(shop, ["order_id", "user_id", "device_id"]),
    )
