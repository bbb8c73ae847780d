"""Data marts derived from the first model: the investigation queue and the weekly user summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.plans.cleaning import IS_COD
from cartwarden.plans.measures import MEASURES

QUEUE_COLUMNS = (
    "order_id",
    "risk_score",
    "risk_band",
    "top_3_risk_reasons",
    "recommended_action",
    "evidence_fields",
)

WEEKLY_INPUTS = (
    "user_id",
    "week_start",
    "coupon_id",
    "discount_amount",
    "coupon_discount_pct",
    "net_amount",
    "payment_method",
    "payment_fail_count_before_success",
    "refund_flag",
    "refund_amount",
    "rto_flag",
    "risk_score",
)

_WEEKLY_TOTALS = {
    "orders_count": MEASURES["orders"],
    "net_revenue": MEASURES["net_amount"],
    "refunds_count": MEASURES["refunds"],
    "refund_amount": MEASURES["refund_amount"],
    "discount_total": MEASURES["discount_total"],
    "coupon_orders_count": MEASURES["coupon_orders"],
    "avg_discount_pct": MEASURES["avg_discount_pct"],
    "cod_orders_count": f"count_if({IS_COD})",
    "payment_failures_count": MEASURES["payment_failures"],
    "risk_score_avg": MEASURES["avg_risk_score"],
    "rto_count": MEASURES["rto_orders"],
}


def ranked_queue(fact: DataFrame) -> DataFrame:
    """Return all orders by descending score. Also sorting by ``order_id`` avoids partition skew on common scores."""
    return fact.select(*QUEUE_COLUMNS).orderBy(F.desc("risk_score"), "order_id")


def weekly_user_risk(fact: DataFrame) -> DataFrame:
    """Aggregate orders by user and week. Weeks in which a user has no orders are omitted."""
    return (
        fact.dropna(subset=["user_id", "week_start"])
        .groupBy("user_id", "week_start")
        .agg(*alias_columns(**_WEEKLY_TOTALS))
    )
