"""Case files for investigators: the event timeline of each account with an order held for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join, semi_join, union_all
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.plans.cleaning import (
    IS_FAILED,
    prepare_payments,
    prepare_sessions,
    prepare_shipments,
)
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.scoring import FIRST_MODEL, IS_HIGH_RISK
from cartwarden.sources.outputs import publish_parquet
from cartwarden.sources.scratch import materialize, scratch_path
from cartwarden.sources.shop import Shop

# Event types, in tie-break order for events with the same timestamp.
EVENT_KINDS = ("session", "order", "payment_failed", "shipment", "refund")


def _events(
    kind: str,
    df: DataFrame,
    id_column: str,
    timestamp_column: str,
    join_key: str = "order_id",
) -> DataFrame:
    return df.select(
        join_key,
        *alias_columns(
            kind_no=str(EVENT_KINDS.index(kind)),
            source_id=id_column,
            event_ts=timestamp_column,
        )
    )


def case_files(shop: Shop) -> DataFrame:
    """Return the chronologically numbered events of each account with a held order, with no per-account limit."""
    fact = build_order_fact(
        shop, ["order_id", "user_id", "order_ts", "risk_band"], model=FIRST_MODEL
    )
    orders = materialize(fact.withColumn("held", F.expr(IS_HIGH_RISK)), "orders")
    case_users = orders.filter("held").select("user_id")

    order_events = union_all(
        [
            _events("order", orders, "order_id", "order_ts"),
            _events(
                "payment_failed",
                prepare_payments(shop.payments).filter(IS_FAILED),
                "payment_id",
                "payment_ts",
            ),
            _events(
                "shipment",
                prepare_shipments(shop.shipments),
                "shipment_id",
                "shipment_ts",
            ),
            _events("refund", shop.refunds, "refund_id", "refund_ts"),
        ]
    )
    case_orders = semi_join(orders, case_users).select("order_id", "user_id", "held")
    session_events = semi_join(
        _events(
            "session",
            prepare_sessions(shop.sessions),
            "session_id",
            "session_ts",
            "user_id",
        ),
        case_users,
    )
    events = union_all(
        [
            lookup_join(order_events, case_orders, "order_id", "inner").distinct(),
            session_events,
        ]
    )

    sort_columns = ["untimed", "event_ts", "kind_no", "source_id", "order_id"]
    events = events.withColumn("untimed", F.isnull("event_ts"))
    numbered_events = with_preceding_aggregates(
        events, ["user_id"], sort_columns, sums={"before": "1"}
    )
    kind = F.get(F.lit(list(EVENT_KINDS)), "kind_no").alias("kind")
    return numbered_events.select(
        "user_id",
        *alias_columns(event_no="before + 1"),
        "event_ts",
        kind,
        "source_id",
        "order_id",
        *alias_columns(held="held IS TRUE")
    )


def investigation_case_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the full event timeline of each account with an order held for review."""
    sorted_events = case_files(Shop.from_parquet(spark, data_dir)).orderBy(
        "user_id", "event_no"
    )
    return publish_parquet(
        sorted_events, output_path or scratch_path(spark, "case-files")
    )
