"""Approximate distinct account and device counts using HyperLogLog sketches, mergeable across days and weeks."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.times import parse_timestamp, week_start
from cartwarden.plans.cleaning import prepare_sessions
from cartwarden.sources.outputs import publish_parquet
from cartwarden.sources.scratch import scratch_path
from cartwarden.sources.shop import Shop

LOG2_REGISTERS = 14
"""Gives a standard error under 1% in at most 16 KB. A sketch of a few values takes a few dozen bytes and is exact."""


def _hll_sketch_sql(column: str) -> str:
    """Return SQL for an HLL sketch of ``column``. Values are hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {LOG2_REGISTERS})"


def _hll_estimate_sql(sketch_column: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_column}))"


def weekly_device_sketches(raw_sessions: DataFrame) -> DataFrame:
    """Build an HLL sketch of accounts per device and week. Rows without a parseable timestamp get a null week."""
    return (
        raw_sessions.dropna(subset=["user_id", "device_id"])
        .groupBy(
            "device_id", week_start(parse_timestamp("session_ts")).alias("week_start")
        )
        .agg(*alias_columns(row_count="count(*)", users=_hll_sketch_sql("user_id")))
    )


def accounts_per_device(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per device across weeks by merging any subset of :func:`weekly_device_sketches`."""
    return sketches.groupBy("device_id").agg(
        *alias_columns(
            row_count="sum(row_count)", approx_users=_hll_estimate_sql("users")
        )
    )


def rolling_reach(sessions: DataFrame, window_days: int = 28) -> DataFrame:
    """Return session, account and device counts per channel over the ``window_days`` ending on each active date.

    Each session is read once; only the daily sketches are exploded into the windows that contain them.
    """
    daily_sketches = (
        sessions.filter("session_ts IS NOT NULL")
        .groupBy(
            *alias_columns(
                day="date(session_ts)", channel="coalesce(channel, 'missing')"
            )
        )
        .agg(
            *alias_columns(
                sessions="count(*)",
                users=_hll_sketch_sql("user_id"),
                devices=_hll_sketch_sql("device_id"),
            )
        )
    )
    aggregates = {
        f"sessions_{window_days}d": "sum(sessions)",
        f"approx_users_{window_days}d": _hll_estimate_sql("users"),
        f"approx_devices_{window_days}d": _hll_estimate_sql("devices"),
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .groupBy(*alias_columns(session_date="date_add(day, age)"), "channel")
        .agg(*alias_columns(**aggregates, is_active="min(age) = 0"))
        .filter("is_active")
        .drop("is_active")
    )


def approx_device_reuse(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write weekly sketches to ``output_path`` (scratch space by default) and estimate device reuse from them."""
    sketches = weekly_device_sketches(Shop.from_parquet(spark, data_dir).sessions)
    return accounts_per_device(
        publish_parquet(sketches, output_path or scratch_path(spark, "device-sketches"))
    )


def approx_active_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accounts and devices per channel over a rolling 28 days, to detect channels with account farming."""
    return rolling_reach(prepare_sessions(Shop.from_parquet(spark, data_dir).sessions))
