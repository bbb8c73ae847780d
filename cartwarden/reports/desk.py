"""Manual review reports: risk band precision based on review verdicts, and the daily review backlog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import MONEY_TOTAL, money_total_sql, alias_columns
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.operators.quantiles import quantile_table
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.measures import measure_sql
from cartwarden.plans.scoring import MODELS, RiskModel
from cartwarden.reports.evaluation import MODEL_INPUTS, band_totals, with_model_results
from cartwarden.reports.impact import review_cost
from cartwarden.sources.schemas import ROW_NO
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_MICROSECONDS_PER_HOUR = 3_600_000_000


def prepare_reviews(review_log: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the latest decision (last ingested row on ties), and lowercase the verdict."""
    latest_reviews = first_per_key(
        review_log, ["review_id"], [F.desc_nulls_last("decided_ts"), F.desc(ROW_NO)]
    )
    return latest_reviews.withColumn("verdict", F.lower("verdict"))


def order_findings(reviews: DataFrame) -> DataFrame:
    """Return each order's latest conclusive verdict as ``finding``; ``is_overturned`` flags conflicting verdicts."""
    finding_sql = f"max_by(verdict, struct(decided_ts, {ROW_NO}))"
    return (
        reviews.filter(
            "order_id IS NOT NULL AND decided_ts IS NOT NULL AND verdict IN ('fraud', 'genuine')"
        )
        .groupBy("order_id")
        .agg(
            *alias_columns(
                finding=finding_sql, is_overturned="min(verdict) <> max(verdict)"
            )
        )
    )


def confirmed_precision(
    signals: DataFrame, findings: DataFrame, models: Mapping[str, RiskModel] = MODELS
) -> DataFrame:
    """Return the fraud rate among orders with a finding, and finding/loss mismatch counts, per model and risk band."""
    counts = {
        **measure_sql("orders"),
        "judged_orders": "count(finding)",
        "fraud_orders": "count_if(finding = 'fraud')",
    }
    details = {
        "overturned_orders": "count_if(is_overturned)",
        "fraud_without_loss": "count_if(finding = 'fraud' AND loss_flag = 0)",
        "genuine_with_loss": "count_if(finding = 'genuine' AND loss_flag = 1)",
        "fraud_loss": money_total_sql("loss_amount", where="finding = 'fraud'"),
    }
    labeled = with_model_results(signals, models).join(findings, "order_id", "left")
    precision = alias_columns(
        confirmed_precision="try_divide(fraud_orders, judged_orders)"
    )
    return band_totals(labeled, models, **counts, **details).select(
        "model", "risk_band", *counts, *precision, *details
    )


def daily_backlog(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return throughput, backlog, median wait time and cost for each date on which a review was queued or decided.

    Each review contributes up to two deltas to running totals, which avoids exploding it into one row per open day.
    """
    valid_reviews = reviews.filter("queued_ts <= coalesce(decided_ts, queued_ts)")
    reviews = materialize(
        valid_reviews.select("order_id", "queued_ts", "decided_ts"), "reviews"
    )
    events = reviews.selectExpr(
        "order_id",
        "stack(2, date(queued_ts), 1, date(decided_ts), -1) AS (review_date, step)",
    )
    events = events.filter("review_date IS NOT NULL")

    events_by_date = union_all([events, _hold_changes(events, orders)]).groupBy(
        "review_date"
    )
    daily_totals = events_by_date.agg(
        *alias_columns(
            queued="count_if(step = 1)",
            decided="count_if(step = -1)",
            newly_held="coalesce(sum(hold), 0)",
            newly_held_amount=money_total_sql("hold * net_amount"),
            desk="0",
        )
    )
    sum_exprs = {
        "open_before": "queued - decided",
        "held_before": "newly_held",
        "amount_before": "newly_held_amount",
    }
    running_totals = with_preceding_aggregates(
        daily_totals, ["desk"], ["review_date"], sums=sum_exprs
    )

    wait_times = reviews.selectExpr(
        "date(decided_ts)", "(decided_ts - queued_ts) div INTERVAL 1 MICROSECOND"
    )
    median_waits = quantile_table(
        wait_times.toDF("review_date", "wait"), ["review_date"], "wait", [50]
    )
    return running_totals.join(median_waits, "review_date", "left").select(
        "review_date",
        "queued",
        "decided",
        *alias_columns(
            backlog="open_before + queued - decided",
            held_orders="held_before + newly_held",
            held_amount=f"CAST(amount_before + newly_held_amount AS {MONEY_TOTAL})",
            median_wait_hours=f"double(quantile) / {_MICROSECONDS_PER_HOUR}",
            review_cost=review_cost("decided"),
        ),
    )


def _hold_changes(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return daily ``hold`` deltas: 1 when an order's open review count becomes positive, -1 when it drops to zero."""
    daily = (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id", "review_date")
        .agg(*alias_columns(opened="sum(step)"))
    )
    running_totals = with_preceding_aggregates(
        daily, ["order_id"], ["review_date"], sums={"open": "opened"}
    )
    hold_deltas = running_totals.selectExpr(
        "order_id", "review_date", "int(open + opened > 0) - int(open > 0) AS hold"
    )
    return lookup_join(
        hold_deltas.filter("hold <> 0"),
        orders.select("order_id", "net_amount"),
        "order_id",
        "inner",
    )


def confirmed_fraud_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk band precision against review verdicts, and mismatches with the refund/return proxy label."""
    shop = Shop.from_parquet(spark, data_dir)
    signals = build_order_fact(shop, [*MODEL_INPUTS, "loss_flag", "loss_amount"])
    return confirmed_precision(
        signals, order_findings(prepare_reviews(shop.order_reviews))
    )


def review_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily queued and decided reviews, backlog, order value on hold, wait time and cost."""
    shop = Shop.from_parquet(spark, data_dir)
    return daily_backlog(
        prepare_reviews(shop.order_reviews), prepare_orders(shop.orders)
    )
