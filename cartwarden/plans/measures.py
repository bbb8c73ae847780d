"""Order aggregates, defined once to keep them consistent across reports."""

from pyspark.sql import Column

from cartwarden.functions.expressions import money_total_sql, alias_columns
from cartwarden.plans.cleaning import HAS_COUPON
from cartwarden.plans.scoring import IS_HIGH_RISK

MEASURES = {
    "orders": "count(*)",
    "users": "count(DISTINCT user_id)",
    "gross_revenue": money_total_sql("gross_amount"),
    "discount_total": money_total_sql("discount_amount"),
    "net_amount": money_total_sql("net_amount"),
    "coupon_orders": f"count_if({HAS_COUPON})",
    "coupon_rate": f"count_if({HAS_COUPON}) / count(*)",
    "avg_discount_pct": "avg(coupon_discount_pct)",
    "payment_failures": "sum(payment_fail_count_before_success)",
    "failures_per_order": "sum(payment_fail_count_before_success) / count(*)",
    "refunds": "count_if(refund_flag = 1)",
    "refund_rate": "count_if(refund_flag = 1) / count(*)",
    "refund_amount": money_total_sql("refund_amount"),
    "refund_loss": money_total_sql("net_amount", where="refund_flag = 1"),
    "rto_orders": "count_if(rto_flag = 1)",
    "rto_rate": "try_divide(count_if(rto_flag = 1), count_if(shipped_flag = 1))",
    "loss_orders": "count_if(loss_flag = 1)",
    "loss_amount": money_total_sql("loss_amount"),
    "avg_risk_score": "sum(risk_score) / count(risk_score)",
    "flagged_orders": f"count_if({IS_HIGH_RISK})",
    "high_risk_exposure": money_total_sql("net_amount", where=IS_HIGH_RISK),
}


def measures(*names: str, **aliases: str) -> list[Column]:
    """Return measure columns for ``agg``: ``names`` under their own names, followed by each ``alias=measure``."""
    return alias_columns(
        **measure_sql(*names),
        **{alias: MEASURES[name] for alias, name in aliases.items()},
    )


def measure_sql(*names: str) -> dict[str, str]:
    """Return the SQL expression for each requested measure, keyed by name."""
    return {name: MEASURES[name] for name in names}
