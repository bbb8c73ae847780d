"""Test export validation, failure bursts, payment blocks and trial evaluation on hand-calculated boundary cases."""

import math
from datetime import datetime, timedelta

import pytest

from cartwarden.behaviour.card_testing import find_failure_bursts
from cartwarden.controls.experiments import (
    TRIALS,
    evaluate_trials,
    compute_ratio_confidence_intervals,
)
from cartwarden.controls.replay import find_orders_with_blocked_attempts
from cartwarden.sources.exports import validate_export_lines
from cartwarden.sources.schemas import EXPORT_LINES, PAYMENTS
from tests.support.compare import collect_by_key
from tests.support.shops import make_dataframe


def test_export_validation_assigns_first_matching_status(spark):
    header = "order_amount,order_id,user_id,session_id,order_ts,coupon_id,gross_amount,shipping_pincode"
    # All but the first two lines are intentionally invalid.
    expected = {
        'junk,007,,,,"A,""B""",-1.5,': ("accepted", 7, 'A,"B"', -1.5),
        '1,"8",1,1,soon,"",,0': ("accepted", 8, None, None),
        "1,1,1,1,,,1.234,": ("bad_value", None, None, None),
        "1, 1,1,1,,,1,": ("bad_value", None, None, None),
        "1,,1,1,,,1,": ("bad_value", None, None, None),
        "1,x,1,1,,,1": ("malformed", None, None, None),
        '1,1,1,1,,"A"B,1,': ("malformed", None, None, None),
    }
    lines = [
        {"file_name": "a.csv", "line_text": text}
        for text in (header, "", *expected, header)
    ]
    validated_df = validate_export_lines(make_dataframe(spark, EXPORT_LINES, lines))
    assert (
        collect_by_key(
            validated_df, "line_text", "status", "order_id", "coupon_id", "gross_amount"
        )
        == expected
    )


def test_gap_of_exactly_ten_minutes_ends_failure_burst(scattered):
    max_gap = timedelta(minutes=10, microseconds=-1)
    start = datetime(2024, 3, 10, 1, 55)
    first_burst = [start, start + max_gap, start + 2 * max_gap]
    second_burst = [first_burst[-1] + timedelta(minutes=10)] * 3
    failure = {"order_id": 1, "payment_method": "card", "payment_status": "failed"}
    attempts_df = make_dataframe(
        scattered,
        PAYMENTS,
        [{**failure, "payment_ts": ts} for ts in [*second_burst, *first_burst, None]],
    )
    orders_df = scattered.createDataFrame(
        [(1, None, "d")], "order_id long, user_id long, device_id string"
    )
    bursts = collect_by_key(
        find_failure_bursts(attempts_df, orders_df),
        "burst_start",
        "burst_end",
        "attempts",
        "orders",
        "users",
    )
    assert bursts == {
        start: (first_burst[-1], 3, 1, 0),
        second_burst[0]: (second_burst[0], 3, 1, 0),
    }


def test_payment_block_requires_three_consecutive_failures_and_a_retry(scattered):
    statuses = {"f": "failed", "s": "success", "-": None}
    histories = {1: "fff", 2: "ff-ffs", 3: "sffffs", 4: "fff-fff"}
    rows = [
        {
            "row_no": 10 * order_id + attempt_no,
            "order_id": order_id,
            "payment_status": statuses[status_code],
        }
        for order_id, history in histories.items()
        for attempt_no, status_code in enumerate(history, 1)
    ]
    assert sorted(
        find_orders_with_blocked_attempts(
            make_dataframe(scattered, PAYMENTS, rows)
        ).collect()
    ) == [(3, 34, 2, True), (4, 43, 4, False)]


def test_trial_thresholds_are_inclusive_and_missing_arms_yield_null(spark):
    rows = [
        ("cod_otp", "control", 3, 35, 50, 100),
        ("cod_otp", "treatment", 3, 28, 50, 97),
    ]
    arms_df = spark.createDataFrame(
        rows,
        ["experiment", "arm", "members", "cod_rto", "cod_shipped", "gross_revenue"],
    )
    results_df = evaluate_trials(
        arms_df, {"cod_otp": TRIALS["cod_otp"], "not run": TRIALS["cod_otp"]}
    )
    expected = {"cod_otp": (True, True), "not run": (None, None)}
    assert (
        collect_by_key(results_df, "experiment", "target_met", "guardrail_met")
        == expected
    )


def test_binary_metric_confidence_interval_matches_relative_risk_formula(spark):
    members_df = spark.range(20_000).selectExpr(
        "'payment_block' AS experiment",
        "IF(id < 10000, 'control', 'treatment') AS arm",
        "1 AS members",
        "int(id < 1000 OR id >= 19500) AS failure_cluster_orders",
    )
    (interval,) = compute_ratio_confidence_intervals(
        members_df, {"payment_block": TRIALS["payment_block"]}
    ).collect()
    margin = math.exp(1.96 * math.sqrt(1 / 1000 + 1 / 500 - 2 / 10_000))
    assert (interval.ratio_low, interval.ratio_high) == pytest.approx(
        (0.5 / margin, 0.5 * margin), rel=1e-4
    )
    assert interval.is_significant
