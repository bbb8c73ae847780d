"""Streaming session jobs: shared-device alerts and one-hour conversion rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.times import parse_timestamp
from cartwarden.operators.dedup import aggregate_with_new_flag, top_per_key
from cartwarden.operators.joins import lookup_join, semi_join, union_all
from cartwarden.plans.signals import DEFAULT_THRESHOLDS
from cartwarden.sources.outputs import AppendTable, KeyedTable
from cartwarden.sources.schemas import ORDERS, SESSIONS
from cartwarden.sources.scratch import materialize
from cartwarden.streaming.job import StreamJob

_ONE_HOUR = "INTERVAL 1 HOUR"
_DEVICE_ACCOUNT_THRESHOLD = DEFAULT_THRESHOLDS.usual_device_accounts


class DeviceAlerts(StreamJob):
    """Maintains an alert for every device used by more than three accounts.

    State is keyed by device and account, so a heavily shared device is spread over all state partitions. The devices
    table stores each device's account count, its four earliest accounts and its last-seen timestamp.
    """

    streamed = (SESSIONS,)

    @property
    def _devices(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/devices", ["device_id"])

    @property
    def _alerts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/alerts", ["device_id"])

    def result(self) -> DataFrame:
        """Return each flagged device's account count, when its fourth account appeared, and its last-seen timestamp."""
        return self._alerts.read()

    def _writer(self) -> DataStreamWriter:
        sessions = self._stream(SESSIONS).select(
            "device_id", "user_id", parse_timestamp("session_ts").alias("seen")
        )
        agg_exprs = alias_columns(first_seen="min(seen)", last_seen_ts="max(seen)")
        updates = aggregate_with_new_flag(
            sessions.dropna(), ["device_id", "user_id"], *agg_exprs
        )
        return self._each_batch(updates, self._devices, self._apply)

    def _apply(self, batch_df: DataFrame, batch_label: str) -> None:
        updates = materialize(
            batch_df.selectExpr("*", "bigint(_is_new) AS users"),
            "sightings",
            self.spark,
        )
        existing_states = (
            [self._devices.read_matching(updates.select("device_id"))]
            if self._devices.current()
            else []
        )
        self._devices.upsert(
            _merge_device_states(updates, existing_states), batch_label
        )
        flagged_devices = self._devices.written(batch_label).filter(
            f"users > {_DEVICE_ACCOUNT_THRESHOLD}"
        )
        alert_ts = f"earliest[{_DEVICE_ACCOUNT_THRESHOLD}].first_seen AS alert_ts"
        self._alerts.upsert(
            flagged_devices.selectExpr("device_id", "users", alert_ts, "last_seen_ts"),
            batch_label,
        )


def _merge_device_states(
    updates: DataFrame, existing_states: list[DataFrame]
) -> DataFrame:
    """Merge device-account updates into the existing device state. Only updated accounts can move up in ``earliest``."""
    by_device = union_all([updates, *existing_states]).groupBy("device_id")
    candidates = (
        union_all(
            [
                updates,
                *(
                    df.selectExpr("device_id", "inline(earliest)")
                    for df in existing_states
                ),
            ]
        )
        .groupBy("device_id", "user_id")
        .agg(*alias_columns(first_seen="min(first_seen)"))
    )
    return (
        top_per_key(
            candidates,
            ["device_id"],
            ["first_seen", "user_id"],
            _DEVICE_ACCOUNT_THRESHOLD + 1,
            "place",
        )
        .groupBy("device_id")
        .agg(
            *alias_columns(
                earliest="sort_array(collect_list(struct(first_seen, user_id)))"
            )
        )
        .join(
            by_device.agg(
                *alias_columns(users="sum(users)", last_seen_ts="max(last_seen_ts)")
            ),
            "device_id",
        )
    )


class ConversionMonitor(StreamJob):
    """Tracks the daily share of visits that led to an order within an hour.

    Either side may arrive first or arbitrarily late, so a stream-stream join could never evict state. Instead, both
    streams are appended to an event log, and each batch recomputes only the affected days.
    """

    streamed = (SESSIONS, ORDERS)

    @property
    def _events(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/events", ["day"])

    @property
    def _days(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/days", ["session_date"])

    def result(self) -> DataFrame:
        """Return the visits, converted visits, conversion rate and orders for each day with a visit."""
        return self._days.read()

    def _writer(self) -> DataStreamWriter:
        visits = self._stream(SESSIONS).select(
            "session_id", parse_timestamp("session_ts").alias("time")
        )
        orders = self._stream(ORDERS).select(
            "session_id", parse_timestamp("order_ts").alias("time"), "order_id"
        )
        events = (
            union_all([visits, orders])
            .dropna(subset=["session_id", "time"])
            .selectExpr("*", "date(time) AS day")
        )
        return self._each_batch(events, self._events, self._apply)

    def _apply(self, events: DataFrame, batch_label: str) -> None:
        self._events.append(events, batch_label)
        # An order may convert a visit from the previous day.
        dates_expr = f"explode(array(day, IF(order_id IS NULL, day, date(time - {_ONE_HOUR})))) AS session_date"
        affected_days = materialize(
            self._events.written(batch_label).selectExpr(dates_expr).distinct(), "days"
        )
        day_events = self._events.read_matching(
            affected_days.selectExpr(
                "explode(array(session_date, session_date + 1)) AS day"
            )
        )
        self._days.upsert(
            semi_join(compute_daily_conversion(day_events), affected_days), batch_label
        )


def compute_daily_conversion(events: DataFrame) -> DataFrame:
    """Compute daily conversion metrics from visit events (null ``order_id``) and order events.

    Visits and orders are never joined row to row. A match within an hour is derived from the other side's min and
    max timestamps in the same and the adjacent hour bucket, so the cost stays linear however often a session id
    repeats. Visits are shuffled once, by session and hour, which spreads a skewed session id across partitions.
    """
    events = events.withColumn("hour", F.window("time", "1 hour")["start"])
    visits = events.filter("order_id IS NULL")
    orders = events.filter("order_id IS NOT NULL")

    # An order can match visits in its own hour bucket and the previous one.
    candidates = orders.selectExpr(
        "session_id",
        "order_id",
        "time AS order_ts",
        f"explode(array(hour, hour - {_ONE_HOUR})) AS hour",
    )
    is_same_hour = f"order_ts < hour + {_ONE_HOUR}"
    order_bounds = candidates.groupBy("session_id", "hour").agg(
        *alias_columns(
            last_this_hour=f"max(order_ts) FILTER (WHERE {is_same_hour})",
            first_next_hour=f"min(order_ts) FILTER (WHERE NOT {is_same_hour})",
        )
    )
    is_converted = f"last_this_hour >= time OR first_next_hour <= time + {_ONE_HOUR}"
    joined = (
        visits.select("session_id", "hour", "time")
        .repartition("session_id", "hour")
        .distinct()
        .join(order_bounds, ["session_id", "hour"], "left")
        .withColumn("day", F.expr("date(hour)"))
        # Spark would infer this filter for only one of the two aggregations, preventing exchange reuse.
        .filter("day IS NOT NULL")
    )
    visit_counts = joined.groupBy("day").agg(
        *alias_columns(visits="count(*)", converted_visits=f"count_if({is_converted})")
    )

    visit_bounds = (
        joined.filter(is_converted)
        .groupBy("session_id", "hour", "day")
        .agg(*alias_columns(first_visit="min(time)", last_visit="max(time)"))
    )
    order_counts = (
        lookup_join(candidates, visit_bounds, ["session_id", "hour"], "inner")
        .filter(f"order_ts BETWEEN first_visit AND last_visit + {_ONE_HOUR}")
        .groupBy("day")
        .agg(*alias_columns(orders="count(DISTINCT order_id)"))
    )
    return visit_counts.join(order_counts, "day", "left").selectExpr(
        "day AS session_date",
        "visits",
        "converted_visits",
        "converted_visits / visits AS conversion_rate",
        "coalesce(orders, 0) AS orders",
    )


def stream_device_reuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sessions through :class:`DeviceAlerts` and return the devices with more than three accounts."""
    return DeviceAlerts.replay_parquet(spark, data_dir)


def stream_conversion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sessions and orders through :class:`ConversionMonitor` and return daily one-hour conversion rates."""
    return ConversionMonitor.replay_parquet(spark, data_dir)
