"""Streaming payment jobs: sliding-window failure rates and consecutive-failure alerts."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwarden.behaviour.card_testing import (
    BLOCK_AFTER_FAILURES,
    get_first_failures_per_run,
    with_failure_run_ids,
)
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import deduplicate_rows, deduplicate_stream
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.plans.cleaning import IS_FAILED, prepare_orders, normalize_payments
from cartwarden.plans.enrichment import SideTable
from cartwarden.sources.outputs import AppendTable, KeyedTable
from cartwarden.sources.schemas import PAYMENTS
from cartwarden.sources.scratch import materialize
from cartwarden.streaming.job import StreamJob

# Per-account state: the last processed attempt, the alert count, and the first failures of the open failure run.
_ACCOUNT_STATE_SCHEMA = (
    "user_id bigint, last_row_no bigint, alerts bigint, open_run array<bigint>"
)


class FailureRateMonitor(StreamJob):
    """Tracks failure rates per payment method in 1-hour windows sliding every 30 minutes, including late data."""

    streamed = (PAYMENTS,)

    @property
    def _windows(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/windows", ["window_start", "payment_method"]
        )

    def result(self) -> DataFrame:
        """Return the attempt count, failure count and failure rate per window and payment method."""
        return self._windows.read()

    def _writer(self) -> DataStreamWriter:
        attempts = normalize_payments(
            deduplicate_stream(self._stream(PAYMENTS).filter("payment_ts IS NOT NULL"))
        )
        return self._each_batch(attempts, self._windows, self._apply)

    def _apply(self, attempts: DataFrame, batch_label: str) -> None:
        window_start = F.window("payment_ts", "1 hour", "30 minutes")["start"].alias(
            "window_start"
        )
        count_exprs = alias_columns(
            attempts="count(*)", failed_attempts=f"count_if({IS_FAILED})"
        )
        totals = materialize(
            attempts.groupBy(window_start, "payment_method").agg(*count_exprs),
            "windows",
            self.spark,
        )
        if self._windows.current():
            existing_totals = self._windows.read_matching(
                totals.select(*self._windows.keys)
            )
            sum_exprs = alias_columns(
                attempts="sum(attempts)", failed_attempts="sum(failed_attempts)"
            )
            totals = (
                union_all([totals, existing_totals])
                .groupBy(*self._windows.keys)
                .agg(*sum_exprs)
            )
        self._windows.upsert(
            totals.selectExpr("*", "failed_attempts / attempts AS failure_rate"),
            batch_label,
        )


class BlockAlerts(StreamJob):
    """Emits an alert each time an account reaches three consecutive payment failures across its orders.

    Batches must arrive in ``row_no`` order. Failure runs are detected with the batch job's block-wise sort rather than
    a per-account function, so a skewed account with a third of a batch's attempts is still spread over many tasks.
    """

    streamed = (PAYMENTS,)

    @property
    def _alerts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/alerts")

    @property
    def _accounts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/accounts", ["user_id"])

    @cached_property
    def _owners(self) -> SideTable:
        return SideTable(
            "order_id",
            prepare_orders(self.shop.orders).select("order_id", "user_id").dropna(),
        ).stored()

    def result(self) -> DataFrame:
        """Return the third failure of every run, with the run's start row and the account's alert number."""
        return self._alerts.read()

    def _writer(self) -> DataStreamWriter:
        attempts = normalize_payments(deduplicate_rows(self._stream(PAYMENTS))).drop(
            "payment_id", "payment_method"
        )
        return self._each_batch(
            attempts, self._alerts, partial(self._apply, self._owners)
        )

    def _apply(
        self, order_users: SideTable, batch_df: DataFrame, batch_label: str
    ) -> None:
        attempts = materialize(batch_df, "attempts", self.spark)
        attempts = materialize(
            lookup_join(
                attempts, order_users.only_for(attempts).rows, "order_id", "inner"
            ),
            "attempts",
        )
        attempts_with_runs = with_failure_run_ids(
            _prepend_open_runs(attempts, self._states_of(attempts)), "user_id"
        )
        runs = materialize(_summarize_runs(attempts_with_runs), "runs")
        self._alerts.append(_build_new_alerts(runs), batch_label)
        self._accounts.upsert(
            _compute_account_states(attempts_with_runs, runs), batch_label
        )

    def _states_of(self, attempts: DataFrame) -> DataFrame:
        if self._accounts.current():
            return self._accounts.read_matching(attempts.select("user_id"))
        return self.spark.createDataFrame([], _ACCOUNT_STATE_SCHEMA).filter("false")


def _prepend_open_runs(attempts: DataFrame, states: DataFrame) -> DataFrame:
    """Return the new attempts, preceded by the first failures of each account's open run.

    A redelivered attempt keeps its original ``row_no``, so it is filtered out as already processed.
    """
    new_attempts = lookup_join(attempts, states.drop("open_run"), "user_id").filter(
        "last_row_no IS NULL OR row_no > last_row_no"
    )
    prior_failures = states.selectExpr(
        "user_id", "alerts", "explode(open_run) AS row_no", "'failed' AS payment_status"
    )
    return union_all([new_attempts.drop("last_row_no"), prior_failures]).fillna(
        0, ["alerts"]
    )


def _summarize_runs(attempts_with_runs: DataFrame) -> DataFrame:
    """Return one row per failure run, with ``trigger`` set to its third failure if that occurred in this batch.

    Rows restored from state have a null ``order_id``.
    """
    is_trigger = f"place = {BLOCK_AFTER_FAILURES} AND order_id IS NOT NULL"
    return (
        get_first_failures_per_run(attempts_with_runs, "user_id")
        .groupBy("user_id", "run", "alerts")
        .agg(
            *alias_columns(
                opening="array_sort(collect_list(row_no))",
                trigger=f"max(struct(row_no, order_id, payment_ts)) FILTER (WHERE {is_trigger})",
            )
        )
    )


def _build_new_alerts(runs: DataFrame) -> DataFrame:
    triggers = runs.filter("trigger IS NOT NULL").selectExpr(
        "user_id", "alerts", "trigger.*", "opening[0] AS run_start"
    )
    return with_preceding_aggregates(
        triggers, ["user_id"], ["row_no"], sums={"earlier_in_batch": "1"}
    ).selectExpr(
        "row_no",
        "user_id",
        "order_id",
        "payment_ts",
        "run_start AS run_start_row_no",
        "alerts + earlier_in_batch + 1 AS alert_no",
    )


def _compute_account_states(
    attempts_with_runs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the updated state of each account in the batch. Its last run stays open unless a later attempt ended it."""
    return (
        union_all(
            [
                attempts_with_runs.select(
                    "user_id", "alerts", "row_no", "payment_status"
                ),
                runs,
            ]
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                last_row_no="max(row_no)",
                alerts="max(alerts) + count(trigger)",
                last_break=f"max(IF({IS_FAILED}, NULL, row_no))",
                last_opening="max(opening)",
            )
        )
        .withColumn(
            "open_run", F.expr("IF(last_break > last_opening[0], NULL, last_opening)")
        )
        .drop("last_break", "last_opening")
    )


def stream_payment_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all attempts through :class:`FailureRateMonitor` and return sliding-window failure rates per method."""
    return FailureRateMonitor.replay_parquet(spark, data_dir)


def stream_payment_block_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all attempts through :class:`BlockAlerts` and return an alert per run of three failures on an account."""
    return BlockAlerts.replay_parquet(spark, data_dir)
