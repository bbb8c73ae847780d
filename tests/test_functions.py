"""Boundary tests for column functions, with hand-computed expected values."""

import math
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cartwarden.functions.orders import city_tier, discount_fraction, net_amount
from cartwarden.functions.times import elapsed_days, parse_timestamp, week_start
from cartwarden.plans.features import category_statistics, category_sums
from cartwarden.plans.scoring import EVIDENCE_INPUTS, evidence, recommended_action
from tests.support.compare import collect_by_key

AMOUNT_PAIR_SCHEMA = "a decimal(18,2), b decimal(18,2)"
LARGEST_AMOUNT = Decimal("9999999999999999.99")


def evaluate_column(spark, schema, rows, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def amounts(*pairs):
    return [
        tuple(None if value is None else Decimal(value) for value in pair)
        for pair in pairs
    ]


def test_parse_timestamp_accepts_only_valid_timestamps_in_exact_format(scattered):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00",
        "2024-01-01 00:00:00 ",
        "soon",
        "",
        None,
    ]
    parsed = evaluate_column(
        scattered,
        "a string",
        [(text,) for text in valid + invalid],
        parse_timestamp("a"),
    )
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_weeks_start_on_monday(scattered):
    rows = [(datetime(2025, 8, 3, 23, 59, 59),), (datetime(2025, 8, 4),), (None,)]
    assert evaluate_column(scattered, "a timestamp_ntz", rows, week_start("a")) == [
        date(2025, 7, 28),
        date(2025, 8, 4),
        None,
    ]


def test_elapsed_days_round_down_and_ignore_daylight_saving(scattered):
    start = datetime(2024, 3, 2, 2, 30)
    offsets = [
        timedelta(days=8, microseconds=-1),
        timedelta(days=8),
        timedelta(hours=-1),
        timedelta(days=-1),
    ]
    rows = [*((start, start + offset) for offset in offsets), (None, start)]
    assert evaluate_column(
        scattered, "a timestamp_ntz, b timestamp_ntz", rows, elapsed_days("a", "b")
    ) == [7, 8, -1, -1, None]


def test_city_tier_uses_pincode_prefix(spark):
    pincodes = [("400001",), ("600",), ("302400",), (" 400001",), (None,)]
    assert (
        evaluate_column(spark, "a string", pincodes, city_tier("a"))
        == ["Tier 1"] * 2 + ["Tier 2/3"] * 3
    )


def test_net_amount_allows_negatives_and_returns_null_on_overflow(spark):
    rows = amounts((100, 130), (None, 5), (LARGEST_AMOUNT, -1))
    assert evaluate_column(spark, AMOUNT_PAIR_SCHEMA, rows, net_amount("a", "b")) == [
        -30,
        None,
        None,
    ]


def test_discount_fraction_handles_zero_and_null_gross_amount(spark):
    rows = amounts((300, 1000), (0, 0), (10, 0), (-10, 0), (10, None))
    assert evaluate_column(
        spark, AMOUNT_PAIR_SCHEMA, rows, discount_fraction("a", "b")
    ) == [0.3, 0, math.inf, -math.inf, 0]


def test_recommended_action_matches_risk_band(spark):
    actions = evaluate_column(
        spark, "a string", [("High",), ("Medium",), ("Low",)], recommended_action("a")
    )
    assert actions == ["Hold for manual review", "Call verification", "Auto process"]


def test_evidence_rounds_half_to_even_and_avoids_scientific_notation(spark):
    expected = {
        0.125: "0.12",
        0.375: "0.38",
        0.3: "0.3",
        0.0: "0.0",
        2e7: "20000000.0",
        -math.inf: "-inf",
    }
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in zip(EVIDENCE_INPUTS, ["double", *["long"] * 3], strict=True)
    )
    assert evaluate_column(
        spark, schema, [(fraction, 3, None, 2) for fraction in expected], evidence()
    ) == [
        f"discount_pct={text}; payment_failures=3; device_reuse=nan; total_qty=2"
        for text in expected.values()
    ]


def test_stddev_is_numerically_stable_and_does_not_overflow(spark):
    groups = {
        "close": [
            Decimal("1000000000000.01"),
            Decimal("1000000000000.02"),
            Decimal("1000000000000.03"),
        ],
        "equal": [Decimal("0.10")] * 7,
        "largest and equal": [LARGEST_AMOUNT] * 200,
        "largest and spread": [LARGEST_AMOUNT] * 200 + [Decimal(0)] * 50,
    }
    rows = [(name, amount) for name, group in groups.items() for amount in group]
    orders = spark.createDataFrame(
        rows, "top_category string, net_amount decimal(18,2)"
    )
    expected = {name: float(statistics.stdev(group)) for name, group in groups.items()}
    actual = collect_by_key(
        category_statistics(category_sums(orders)), "top_category", "category_stddev"
    )
    assert actual == pytest.approx(expected, abs=0, rel=1e-9)
