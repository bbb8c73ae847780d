"""A/B trials of the five fraud controls: arm assignment, per-arm metrics and evaluation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import money_total_sql, alias_columns
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.plans.cleaning import (
    HAS_COUPON,
    IS_COD,
    IS_SUCCESS,
    prepare_orders,
    prepare_payments,
)
from cartwarden.plans.enrichment import fact_sessions
from cartwarden.plans.fact import build_order_fact, required_columns
from cartwarden.plans.measures import measure_sql
from cartwarden.reports.traffic import with_order_totals
from cartwarden.sources.outputs import publish_parquet
from cartwarden.sources.scratch import scratch_path
from cartwarden.sources.shop import Shop

ARMS = ("control", "treatment")


class RatioMetric(NamedTuple):
    """A ratio of two columns from :func:`aggregate_by_arm`."""

    numerator: str
    denominator: str = "members"


@dataclass(frozen=True)
class Trial:
    """Success criteria: treatment must reduce ``metric`` by at least ``target`` and ``guardrail`` by at most ``limit``."""

    metric: RatioMetric
    target: Decimal
    guardrail: RatioMetric | None = None
    limit: Decimal | None = None


_CONVERSION = RatioMetric("converted_sessions", "sessions")
_REVENUE = RatioMetric("gross_revenue")

# The success threshold and guardrail agreed for each control.
TRIALS = {
    "hold_high_risk": Trial(
        RatioMetric("loss_amount"), Decimal("0.25"), _CONVERSION, Decimal("0.05")
    ),
    "cod_otp": Trial(
        RatioMetric("cod_rto", "cod_shipped"),
        Decimal("0.20"),
        _REVENUE,
        Decimal("0.03"),
    ),
    "coupon_cap": Trial(
        RatioMetric("coupon_refund_loss"), Decimal("0.30"), _REVENUE, Decimal("0.05")
    ),
    "payment_block": Trial(RatioMetric("failure_cluster_orders"), Decimal("0.40")),
    "device_verification": Trial(
        RatioMetric("device_cluster_loss"), Decimal("0.25"), _CONVERSION
    ),
}

_MEMBER_KEYS = ("experiment", "arm", "user_id")
_SESSION_AGGREGATES = {"sessions": "count(*)", "converted_sessions": "count(orders)"}
_ORDER_AGGREGATES = {
    **measure_sql("orders", "gross_revenue", "loss_amount"),
    "cod_shipped": f"count_if({IS_COD} AND shipped_flag = 1)",
    "cod_rto": f"count_if({IS_COD} AND rto_flag = 1)",
    "coupon_refund_loss": money_total_sql("refund_amount", where=HAS_COUPON),
    "failure_cluster_orders": "count_if(payment_failure_flag = 1)",
    "device_cluster_loss": money_total_sql(
        "loss_amount", where="device_reuse_flag = 1"
    ),
}
_ORDER_INPUTS = (
    "user_id",
    "order_ts",
    "gross_amount",
    "coupon_id",
    "payment_method",
    "shipped_flag",
    "rto_flag",
    "refund_amount",
    "loss_amount",
    "payment_failure_flag",
    "device_reuse_flag",
)


def assign_arms(
    users: DataFrame, experiments: Iterable[str] = tuple(TRIALS)
) -> DataFrame:
    """Assign each account an arm per experiment: treatment if the SHA-256 of ``experiment:user_id`` starts with 8 to f.

    Assignment depends only on this hash, so a checkout service can compute it independently for a new account.
    """
    arm_expr = (
        "IF(sha2(concat(experiment, ':', user_id), 256) >= '8', 'treatment', 'control')"
    )
    return (
        users.select("user_id")
        .distinct()
        .select(F.explode(F.lit(list(experiments))).alias("experiment"), "user_id")
        .withColumn("arm", F.expr(arm_expr))
    )


def get_trial_members(enrolments: DataFrame) -> DataFrame:
    """Return each account's first enrolment per experiment, if its arm is valid (case-insensitive)."""
    first_enrolments = first_per_key(enrolments, ["experiment", "user_id"]).withColumn(
        "arm", F.lower("arm")
    )
    return first_enrolments.filter(F.col("arm").isin(*ARMS)).select(
        "experiment", "arm", "user_id", "start_date", "end_date"
    )


def filter_to_trial_period(
    members: DataFrame, events: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return each member's ``events`` whose ``timestamp_column`` falls within their trial dates, once per trial."""
    dated_events = events.withColumn("day", F.expr(f"date({timestamp_column})"))
    return lookup_join(dated_events, members, "user_id", "inner").filter(
        "day BETWEEN start_date AND end_date"
    )


def aggregate_member_activity(shop: Shop) -> DataFrame:
    """Aggregate each member's sessions, orders and targeted losses during their trial, with zeros for inactive members."""
    members = get_trial_members(shop.experiment_arms)
    # Also select session_ts from the fact table so the session and order branches reuse one shuffle of the session log.
    columns = (*_ORDER_INPUTS, "session_ts")
    sessions = fact_sessions(shop, required_columns(columns))
    trial_sessions = filter_to_trial_period(
        members, with_order_totals(sessions, prepare_orders(shop.orders)), "session_ts"
    )
    trial_orders = filter_to_trial_period(
        members, build_order_fact(shop, columns), "order_ts"
    )
    partial_metrics = (
        members.select(*_MEMBER_KEYS, *alias_columns(members="1L")),
        trial_sessions.groupBy(*_MEMBER_KEYS).agg(
            *alias_columns(**_SESSION_AGGREGATES)
        ),
        trial_orders.groupBy(*_MEMBER_KEYS).agg(*alias_columns(**_ORDER_AGGREGATES)),
    )
    return _sum_metrics(union_all(partial_metrics), _MEMBER_KEYS)


def aggregate_by_arm(member_metrics: DataFrame) -> DataFrame:
    """Sum the metrics from :func:`aggregate_member_activity` by experiment and arm."""
    return _sum_metrics(member_metrics.drop("user_id"), ["experiment", "arm"])


def _sum_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {dtype})"
        for name, dtype in df.dtypes
        if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_columns(**sum_exprs))


def compute_side_effects(
    members: DataFrame, orders: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return secondary metrics that a fraud control might degrade, for each arm with an order during its trial.

    An order is cancelled if it had payment attempts, none successful, and did not ship. The payment success rate
    excludes orders with repeated failures, which the payment block is meant to stop.
    """
    payments = attempts.groupBy("order_id").agg(
        *alias_columns(is_paid=f"bool_or({IS_SUCCESS})")
    )
    return (
        filter_to_trial_period(
            members, orders.join(payments, "order_id", "left"), "order_ts"
        )
        .groupBy("experiment", "arm")
        .agg(
            *alias_columns(
                orders="count(*)",
                cancellation_rate="count_if(NOT is_paid AND shipped_flag = 0) / count(*)",
                payment_success_rate="avg(int(is_paid)) FILTER (WHERE payment_failure_flag = 0)",
                coupon_revenue=money_total_sql("net_amount", where=HAS_COUPON),
                new_user_order_rate="avg(new_user_flag)",
                device_false_positive_rate="avg(device_reuse_flag) FILTER (WHERE loss_flag = 0)",
            )
        )
    )


def evaluate_trials(
    arm_metrics: DataFrame, trials: Mapping[str, Trial] = TRIALS
) -> DataFrame:
    """Return each trial's treatment-to-control ratios and pass/fail flags; null where an arm or denominator is missing."""

    def build_arm_rate(experiment: str, arm: str, metric: RatioMetric | None) -> Column:
        rate_expr = (
            f"try_divide(double({metric.numerator}), {metric.denominator})"
            if metric
            else "double(NULL)"
        )
        return F.expr(
            f"max({rate_expr}) FILTER (WHERE experiment = '{experiment}' AND arm = '{arm}')"
        )

    def build_trial_struct(experiment: str, trial: Trial) -> Column:
        metrics_by_role = {"metric": trial.metric, "guardrail": trial.guardrail}
        return F.struct(
            *alias_columns(
                experiment=F.lit(experiment),
                highest_metric_ratio=f"double({1 - trial.target})",
                lowest_guardrail_ratio=f"double({'NULL' if trial.limit is None else 1 - trial.limit})",
                **{
                    f"{arm}_{role}": build_arm_rate(experiment, arm, metric)
                    for role, metric in metrics_by_role.items()
                    for arm in ARMS
                },
            )
        )

    ratios = alias_columns(
        metric_ratio="try_divide(treatment_metric, control_metric)",
        guardrail_ratio="try_divide(treatment_guardrail, control_guardrail)",
    )
    # Round so that a ratio exactly at its threshold does not fail because of floating-point error.
    threshold_checks = alias_columns(
        target_met="round(metric_ratio, 9) <= highest_metric_ratio",
        guardrail_met="round(guardrail_ratio, 9) >= lowest_guardrail_ratio",
    )
    return (
        arm_metrics.agg(
            F.array(
                *(build_trial_struct(name, trial) for name, trial in trials.items())
            ).alias("trials")
        )
        .select(F.inline("trials"))
        .select("*", *ratios)
        .select(
            "experiment",
            "control_metric",
            "treatment_metric",
            "metric_ratio",
            "guardrail_ratio",
            *threshold_checks,
        )
    )


def compute_ratio_confidence_intervals(
    member_metrics: DataFrame,
    trials: Mapping[str, Trial] = TRIALS,
    confidence: float = 0.95,
) -> DataFrame:
    """Return a confidence interval for the treatment-to-control ratio of each trial's metric and guardrail.

    Variance is estimated across accounts, the unit of randomisation. The interval uses a normal approximation
    of the log ratio (delta method), and is null if either arm has a total of 0 or only one member.
    """
    metrics_by_role = {
        "metric": {name: trial.metric for name, trial in trials.items()},
        "guardrail": {
            name: trial.guardrail for name, trial in trials.items() if trial.guardrail
        },
    }

    def build_case_sql(role: str, field: str) -> str:
        cases = (
            f"WHEN '{name}' THEN double({getattr(metric, field)})"
            for name, metric in metrics_by_role[role].items()
        )
        return f"CASE experiment {' '.join(cases)} END"

    stack_rows = [
        f"'{role}', {build_case_sql(role, 'numerator')}, {build_case_sql(role, 'denominator')}"
        for role in metrics_by_role
        if metrics_by_role[role]
    ]
    log_variance = """
        try_divide(count(*), count(*) - 1) * (try_divide(sum(y * y), sum(y) * sum(y))
            - 2 * try_divide(sum(x * y), sum(x) * sum(y)) + try_divide(sum(x * x), sum(x) * sum(x)))"""
    control_filter, treatment_filter = (f"FILTER (WHERE arm = '{arm}')" for arm in ARMS)
    margin = (
        f"exp({NormalDist().inv_cdf((1 + confidence) / 2)}D * sqrt(abs(log_variance)))"
    )
    return (
        member_metrics.selectExpr(
            "experiment",
            "arm",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, y, x)",
        )
        .filter("x IS NOT NULL")
        .groupBy("experiment", "measure", "arm")
        .agg(
            *alias_columns(rate="try_divide(sum(y), sum(x))", log_variance=log_variance)
        )
        .groupBy("experiment", "measure")
        .agg(
            *alias_columns(
                ratio=f"try_divide(max(rate) {treatment_filter}, max(rate) {control_filter})",
                log_variance=f"max(log_variance) {treatment_filter} + max(log_variance) {control_filter}",
            )
        )
        .select(
            "experiment",
            "measure",
            "ratio",
            *alias_columns(
                ratio_low=f"ratio / {margin}", ratio_high=f"ratio * {margin}"
            ),
        )
        .selectExpr("*", "ratio_low > 1 OR ratio_high < 1 AS is_significant")
    )


def experiment_assignment(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Assign all accounts to arms for new trials and write the result to ``output_path`` (a scratch path by default)."""
    assignment = assign_arms(Shop.from_parquet(spark, data_dir).users)
    return publish_parquet(assignment, output_path or scratch_path(spark, "assignment"))


def experiment_arm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's conversion, revenue and targeted losses during its trial."""
    return aggregate_by_arm(
        aggregate_member_activity(Shop.from_parquet(spark, data_dir))
    )


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each trial against its success threshold and guardrail, using point estimates only."""
    return evaluate_trials(experiment_arm_metrics(spark, data_dir))


def experiment_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each trial's metric and guardrail changes are statistically significant at 95% confidence."""
    return compute_ratio_confidence_intervals(
        aggregate_member_activity(Shop.from_parquet(spark, data_dir))
    )


def experiment_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupon revenue and the cancellation, payment success, new-user order and false positive rates per trial arm."""
    shop = Shop.from_parquet(spark, data_dir)
    order_columns = (
        "order_id",
        "user_id",
        "order_ts",
        "coupon_id",
        "net_amount",
        "shipped_flag",
        "loss_flag",
    )
    orders = build_order_fact(
        shop,
        [*order_columns, "payment_failure_flag", "new_user_flag", "device_reuse_flag"],
    )
    return compute_side_effects(
        get_trial_members(shop.experiment_arms), orders, prepare_payments(shop.payments)
    )
