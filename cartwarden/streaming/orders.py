"""Streaming jobs for order ingestion, checkout scoring and outcome tracking."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwarden.functions.expressions import flag_sql, alias_columns
from cartwarden.operators.dedup import deduplicate_stream
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.plans.cleaning import ORDER_COLUMNS, prepare_orders, normalize_orders
from cartwarden.plans.enrichment import SideTable, materialize_scoring_tables
from cartwarden.plans.fact import OUTCOME_COLUMNS, required_columns
from cartwarden.plans.features import with_row_features
from cartwarden.plans.rollups import IS_RTO, REFUND_TOTAL, with_hashed_reason
from cartwarden.plans.scoring import SECOND_MODEL
from cartwarden.plans.signals import with_signals
from cartwarden.sources.outputs import AppendTable, KeyedTable
from cartwarden.sources.schemas import ORDERS, REFUNDS, ROW_NO, SHIPMENTS
from cartwarden.sources.scratch import materialize
from cartwarden.streaming.job import StreamJob

CHECKOUT_SIGNALS = (
    "high_discount_flag",
    "new_user_flag",
    "late_night_order_flag",
    "device_reuse_flag",
)


class OrderIngest(StreamJob):
    """Deduplicates and normalizes orders, keeping each order's lowest ``row_no`` version across all batches."""

    streamed = (ORDERS,)

    @property
    def _orders(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/orders", ["order_id"])

    def result(self) -> DataFrame:
        """Return the deduplicated orders with their ``first_row_no`` and ``times_received``."""
        return self._orders.read()

    def _writer(self) -> DataStreamWriter:
        deduplicated = (
            self._stream(ORDERS)
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    first=F.min_by(F.struct(*ORDERS.columns), ROW_NO),
                    times_received="count(*)",
                )
            )
            .select("first.*", "times_received")
        )
        orders = normalize_orders(deduplicated).selectExpr(
            *ORDER_COLUMNS, f"{ROW_NO} AS first_row_no", "times_received"
        )
        return self._each_batch(orders, self._orders, self._orders.upsert)


class CheckoutScoring(StreamJob):
    """Scores each incoming order row on the signals available at checkout.

    Account and device history is loaded from the shop's users and sessions when the job starts.
    """

    streamed = (ORDERS,)

    @property
    def _scores(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/scores")

    @cached_property
    def _history(self) -> list[SideTable]:
        return materialize_scoring_tables(self.shop, required_columns(CHECKOUT_SIGNALS))

    def result(self) -> DataFrame:
        """Return one scored row per order row received, including duplicates."""
        return self._scores.read()

    def _writer(self) -> DataStreamWriter:
        return self._each_batch(
            normalize_orders(self._stream(ORDERS)),
            self._scores,
            partial(self._apply, self._history),
        )

    def _apply(
        self, lookup_tables: list[SideTable], batch_df: DataFrame, label: str
    ) -> None:
        enriched = orders = materialize(batch_df, "orders", self.spark)
        for table in lookup_tables:
            enriched = lookup_join(enriched, table.only_for(orders).rows, table.key)
        signals = with_signals(
            with_row_features(enriched, required_columns(CHECKOUT_SIGNALS)),
            CHECKOUT_SIGNALS,
        )
        score = SECOND_MODEL.score(CHECKOUT_SIGNALS).alias("checkout_score")
        self._scores.append(
            signals.select(ROW_NO, "order_id", *CHECKOUT_SIGNALS, score), label
        )


class OutcomeTracker(StreamJob):
    """Updates the outcome of each of the shop's orders as shipment and refund events arrive."""

    streamed = (SHIPMENTS, REFUNDS)

    @property
    def _outcomes(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/outcomes", ["order_id"])

    def result(self) -> DataFrame:
        """Return the shipping, refund and loss columns of every order."""
        return self._outcomes.read().drop("net_amount")

    def _writer(self) -> DataStreamWriter:
        if not self._outcomes.current():
            defaults = alias_columns(
                **{
                    name: f"CAST(0 AS {dtype})"
                    for name, dtype in OUTCOME_COLUMNS.items()
                }
            )
            self._outcomes.upsert(
                prepare_orders(self.shop.orders).select(
                    "order_id", "net_amount", *defaults
                ),
                "orders",
            )

        shipments = self._stream(SHIPMENTS).select(
            "order_id", *alias_columns(shipped_flag="1", rto_flag=flag_sql(IS_RTO))
        )
        unique_refunds = deduplicate_stream(with_hashed_reason(self._stream(REFUNDS)))
        refunds = unique_refunds.select(
            "order_id", "refund_amount", *alias_columns(refund_flag="1")
        )
        return self._each_batch(
            union_all([shipments, refunds]), self._outcomes, self._apply
        )

    def _apply(self, events: DataFrame, label: str) -> None:
        """Merge new events into the stored outcomes. Flags are never reset, and refund amounts accumulate."""
        flag_aggs = {
            name: f"max({name})" for name in ("shipped_flag", "rto_flag", "refund_flag")
        }
        agg_exprs = alias_columns(**flag_aggs, refund_amount=REFUND_TOTAL)
        updates = materialize(
            events.groupBy("order_id").agg(*agg_exprs), "events", self.spark
        )
        outcomes = (
            union_all(
                [self._outcomes.read_matching(updates.select("order_id")), updates]
            )
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    net_amount="max(net_amount)", is_stored="count(loss_flag) > 0"
                ),
                *agg_exprs,
            )
            .filter("is_stored")
            .drop("is_stored")
        )
        self._outcomes.upsert(with_row_features(outcomes, OUTCOME_COLUMNS), label)


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders through :class:`OrderIngest` and return them deduplicated across redeliveries and restarts."""
    return OrderIngest.replay_parquet(spark, data_dir)


def stream_checkout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders through :class:`CheckoutScoring` and return each row's score on the four checkout signals."""
    return CheckoutScoring.replay_parquet(spark, data_dir)


def stream_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all shipments and refunds through :class:`OutcomeTracker` and return each order's outcome and loss."""
    return OutcomeTracker.replay_parquet(spark, data_dir)
