"""Replay fraud controls over historical orders to measure the affected orders and their losses.

``loss_covered`` is the total loss on the affected orders, an upper bound on what a control could have saved.
``no_loss_orders`` counts the false positives: affected orders that had no loss.
"""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.behaviour.card_testing import (
    BLOCK_AFTER_FAILURES,
    get_first_failures_per_run,
    with_failure_run_ids,
)
from cartwarden.functions.expressions import flag_sql, money_total_sql, alias_columns
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.operators.summaries import explode_segments, subset_totals
from cartwarden.plans.cleaning import (
    HAS_COUPON,
    IS_COD,
    IS_FAILED,
    IS_SUCCESS,
    prepare_payments,
)
from cartwarden.plans.enrichment import fact_sessions
from cartwarden.plans.fact import fact_from_parquet, build_order_fact
from cartwarden.plans.measures import measures
from cartwarden.plans.rollups import device_summary
from cartwarden.plans.scoring import IS_HIGH_RISK
from cartwarden.plans.signals import DEFAULT_THRESHOLDS
from cartwarden.reports.segments import DEEP_DIVE_DIMENSIONS, compare_segments
from cartwarden.session import run_concurrently
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

# Control thresholds: the COD order amount (in rupees) above which a one-time password is required, the maximum
# redemptions of a coupon per device or pincode, and the consecutive payment failures that trigger a CAPTCHA.
COD_OTP_ABOVE = 2000
COUPON_CAP = 2
CAPTCHA_AFTER_FAILURES = 2

CONTROLS = {
    "hold_high_risk": IS_HIGH_RISK,
    "cod_otp": f"cod_flag = 1 AND net_amount > {COD_OTP_ABOVE}",
    "coupon_cap": "is_over_cap",
    "payment_block": "is_blocked",
    "device_verification": "device_reuse_flag = 1",
}

_OUTCOME_INPUTS = ("net_amount", "loss_flag", "loss_amount")
_REDEMPTION_INPUTS = (
    "order_id",
    "order_ts",
    "coupon_id",
    "device_id",
    "shipping_pincode",
    "discount_amount",
)
_CONTROL_INPUTS = (
    *_REDEMPTION_INPUTS,
    *_OUTCOME_INPUTS,
    "risk_band",
    "cod_flag",
    "device_reuse_flag",
)


def build_control_aggregates(condition: str = "true") -> dict[str, str]:
    """Return SQL aggregates that measure a control's impact on the orders matching ``condition``."""
    return {
        "orders_affected": f"count_if({condition})",
        "amount_affected": money_total_sql("net_amount", where=condition),
        "loss_covered": money_total_sql("loss_amount", where=condition),
        "no_loss_orders": f"count_if(({condition}) AND loss_flag = 0)",
    }


def replay_hold(fact: DataFrame) -> DataFrame:
    """Return the weekly impact of holding high-risk orders for manual review."""
    aggregates = build_control_aggregates(IS_HIGH_RISK)
    return fact.groupBy(
        *alias_columns(week="coalesce(string(week_start), 'missing')")
    ).agg(
        *alias_columns(
            **aggregates,
            affected_share=f"{aggregates['orders_affected']} / count(*)",
            loss_share=f"try_divide(double({aggregates['loss_covered']}), double(sum(loss_amount)))",
        )
    )


def replay_cod_otp(fact: DataFrame, amount_threshold: int = COD_OTP_ABOVE) -> DataFrame:
    """Return the impact per city tier of requiring a one-time password on COD orders above ``amount_threshold``."""
    is_affected = f"net_amount > {amount_threshold}"
    rto_covered = f"count_if({is_affected} AND rto_flag = 1)"
    rto_share = f"try_divide({rto_covered}, count_if(rto_flag = 1))"
    return (
        fact.filter(IS_COD)
        .groupBy("shipping_city_tier")
        .agg(
            *alias_columns(
                **build_control_aggregates(is_affected),
                rto_covered=rto_covered,
                rto_share=rto_share,
            )
        )
    )


def find_redemptions_over_cap(fact: DataFrame, cap: int = COUPON_CAP) -> DataFrame:
    """Return the redemptions that exceed ``cap`` uses of a coupon per device or per pincode.

    Null timestamps sort last. All earlier redemptions count, including those the cap would have rejected.
    """
    amount_columns = ("discount_amount", "net_amount", "loss_amount")
    redemptions = explode_segments(
        fact.filter(HAS_COUPON), ["device_id", "shipping_pincode"]
    ).selectExpr(
        "dimension",
        "segment",
        "coupon_id",
        "order_ts IS NULL AS untimed",
        "order_ts",
        "order_id",
        *amount_columns,
    )
    running_counts = with_preceding_aggregates(
        redemptions,
        ["segment", "coupon_id", "dimension"],
        ["untimed", "order_ts", "order_id"],
        sums={"earlier_uses": "1"},
    )
    return (
        running_counts.groupBy("order_id", "coupon_id", *amount_columns)
        .agg(
            *alias_columns(
                device_use="max(earlier_uses + 1) FILTER (WHERE dimension = 'device_id')",
                pincode_use="max(earlier_uses + 1) FILTER (WHERE dimension = 'shipping_pincode')",
            )
        )
        .filter(f"greatest(device_use, pincode_use) > {cap}")
        .select("order_id", "coupon_id", "device_use", "pincode_use", *amount_columns)
    )


def find_orders_with_blocked_attempts(
    attempts: DataFrame, max_failures: int = BLOCK_AFTER_FAILURES
) -> DataFrame:
    """Return the orders with another payment attempt after their first ``max_failures`` consecutive failures."""
    attempts = attempts.filter("order_id IS NOT NULL").select(
        "order_id", "row_no", "payment_status"
    )
    # Few orders reach the failure threshold, so filter first and sort only their attempts.
    candidate_orders = (
        attempts.groupBy("order_id")
        .agg(
            *alias_columns(
                may_block=f"count_if({IS_FAILED}) >= {max_failures} AND count(*) > {max_failures}"
            )
        )
        .filter("may_block")
    )
    runs = with_failure_run_ids(
        lookup_join(attempts, candidate_orders, "order_id", "left_semi"), "order_id"
    )
    first_blocks = (
        get_first_failures_per_run(runs, "order_id", max_failures)
        .filter(f"place = {max_failures}")
        .groupBy("order_id")
        .agg(*alias_columns(block_row_no="min(row_no)"))
    )
    return (
        lookup_join(runs, first_blocks, "order_id", "inner")
        .filter("row_no > block_row_no")
        .groupBy("order_id", "block_row_no")
        .agg(
            *alias_columns(
                attempts_blocked="count(*)", success_blocked=f"bool_or({IS_SUCCESS})"
            )
        )
    )


def replay_device_verification(
    devices: DataFrame,
    fact: DataFrame,
    max_accounts: int = DEFAULT_THRESHOLDS.usual_device_accounts,
) -> DataFrame:
    """Return the impact of verifying each device with over ``max_accounts`` accounts, even if it has no orders."""
    exceeds_account_limit = f"device_reuse_count > {max_accounts}"
    aggregates = [
        *alias_columns(**build_control_aggregates()),
        *measures(users_affected="users"),
    ]
    device_impact = (
        fact.filter(exceeds_account_limit).groupBy("device_id").agg(*aggregates)
    )
    return (
        devices.filter(exceeds_account_limit)
        .select("device_id", "device_reuse_count")
        .join(device_impact, "device_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(no_loss_orders, orders_affected) AS no_loss_share")
    )


def with_control_flags(fact: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add a flag column for each of :data:`CONTROLS`: 1 if the control affects the order, otherwise 0."""
    over_cap, blocked = run_concurrently(
        fact.sparkSession,
        call,
        [
            lambda: find_redemptions_over_cap(fact),
            lambda: find_orders_with_blocked_attempts(attempts),
        ],
    )
    return (
        fact.join(
            over_cap.selectExpr("order_id", "true AS is_over_cap"), "order_id", "left"
        )
        .join(blocked.selectExpr("order_id", "true AS is_blocked"), "order_id", "left")
        .select(
            *fact.columns,
            *alias_columns(
                **{name: flag_sql(condition) for name, condition in CONTROLS.items()}
            ),
        )
    )


def compare_controls(flagged_orders: DataFrame) -> DataFrame:
    """Return the impact of each control and of all combined (``any``), given :func:`with_control_flags` output.

    ``sole_orders`` counts the orders affected by exactly one control.
    """
    control_count = " + ".join(CONTROLS)
    subsets = {
        **{name: f"{name} = 1" for name in CONTROLS},
        "any": f"{control_count} > 0",
    }
    aggregates = {
        **build_control_aggregates(),
        "sole_orders": f"count_if({control_count} = 1)",
    }
    return subset_totals(flagged_orders, "control", subsets, **aggregates).select(
        "control", *aggregates
    )


def recommend_controls(
    flagged_orders: DataFrame, top: int = 3, prior_orders: int = 50
) -> DataFrame:
    """Recommend a control for each of the ``top`` segments by refund loss and by mean risk.

    Expects :func:`with_control_flags` output. Selects the control with the highest loss covered per affected order,
    or null if no control affects the segment. Rankings are smoothed so that small samples do not dominate:
    ``prior_orders`` average-risk pseudo-orders are added to each segment, and as many zero-loss ones to each control.
    """
    flagged_orders = materialize(flagged_orders, "touched-orders")
    excess_risk = (
        F.col("avg_risk_score")
        - flagged_orders.select(*measures("avg_risk_score")).scalar()
    )
    smoothed_excess_risk = (
        excess_risk * F.col("orders") / (F.col("orders") + prior_orders)
    )
    top_segments = compare_segments(flagged_orders, risk=smoothed_excess_risk).filter(
        f"least(loss_rank, risk_rank) <= {top}"
    )
    segment_keys = ["dimension", "segment"]
    control_impact = (
        explode_segments(flagged_orders, DEEP_DIVE_DIMENSIONS)
        .unpivot(
            [*segment_keys, *_OUTCOME_INPUTS], list(CONTROLS), "control", "is_touched"
        )
        .filter("is_touched = 1")
        .groupBy(*segment_keys, "control")
        .agg(*alias_columns(**build_control_aggregates()))
    )
    loss_per_order = F.expr(
        f"double(loss_covered) / (orders_affected + {prior_orders})"
    )
    best_controls = first_per_key(
        control_impact, segment_keys, [loss_per_order.desc(), "control"]
    )
    return top_segments.join(best_controls, segment_keys, "left")


def replay_low_friction_controls(fact: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the impact of a CAPTCHA after two consecutive failures and of a one-time password on high discounts."""
    challenged = find_orders_with_blocked_attempts(
        attempts, CAPTCHA_AFTER_FAILURES
    ).selectExpr("order_id", "true AS is_challenged")
    conditions = {
        "payment_captcha": "is_challenged",
        "discount_otp": "high_discount_flag = 1",
    }
    control_impact = subset_totals(
        fact.join(challenged, "order_id", "left"),
        "control",
        conditions,
        **build_control_aggregates(),
    )
    return control_impact.select("control", *build_control_aggregates())


def control_hold_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly review workload, loss covered and false positives from holding high-risk orders."""
    return replay_hold(
        fact_from_parquet(spark, data_dir, "week_start", "risk_band", *_OUTCOME_INPUTS)
    )


def control_cod_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RTO orders covered and false positives from a one-time password on COD orders above 2,000 rupees."""
    columns = ("shipping_city_tier", "payment_method", "rto_flag", *_OUTCOME_INPUTS)
    return replay_cod_otp(fact_from_parquet(spark, data_dir, *columns))


def control_coupon_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redemptions that a cap of two uses of a coupon per device or pincode would have rejected."""
    return find_redemptions_over_cap(
        fact_from_parquet(spark, data_dir, *_REDEMPTION_INPUTS, *_OUTCOME_INPUTS)
    )


def control_payment_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a payment attempt that would have been blocked after three consecutive failures."""
    shop = Shop.from_parquet(spark, data_dir)
    amounts = build_order_fact(shop, ["order_id", "net_amount", "loss_amount"])
    return find_orders_with_blocked_attempts(prepare_payments(shop.payments)).join(
        amounts, "order_id"
    )


def control_device_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss covered and false positives for each device used by more than three accounts."""
    shop = Shop.from_parquet(spark, data_dir)
    fact = build_order_fact(
        shop, ["device_id", "device_reuse_count", "user_id", *_OUTCOME_INPUTS]
    )
    return replay_device_verification(
        device_summary(fact_sessions(shop, fact.columns)), fact
    )


def control_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impact of the five controls, individually and combined."""
    shop = Shop.from_parquet(spark, data_dir)
    return compare_controls(
        with_control_flags(
            build_order_fact(shop, _CONTROL_INPUTS), prepare_payments(shop.payments)
        )
    )


def segment_control_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a control for each of the top three segments by refund loss and the top three by risk."""
    shop = Shop.from_parquet(spark, data_dir)
    fact = build_order_fact(
        shop, [*_CONTROL_INPUTS, *DEEP_DIVE_DIMENSIONS, "refund_flag", "risk_score"]
    )
    return recommend_controls(with_control_flags(fact, prepare_payments(shop.payments)))


def control_light_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss covered and false positives from a payment CAPTCHA and a one-time password on high discounts."""
    shop = Shop.from_parquet(spark, data_dir)
    fact = build_order_fact(shop, ["order_id", "high_discount_flag", *_OUTCOME_INPUTS])
    return replay_low_friction_controls(fact, prepare_payments(shop.payments))
