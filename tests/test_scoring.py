"""Test aggregations, signals, risk scores and risk bands against hand-calculated values."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from cartwarden.plans.fact import FACT, build_order_fact
from cartwarden.plans.features import (
    VALUE_ZSCORE,
    category_statistics,
    category_sums,
    with_value_zscore,
)
from cartwarden.plans.scoring import FIRST_MODEL, SECOND_MODEL
from cartwarden.plans.signals import (
    SIGNAL_FEATURES,
    SIGNALS,
    Thresholds,
    usual_quantity,
    with_signals,
)
from cartwarden.reports.impact import estimate_impact
from cartwarden.reports.patterns import return_hotspots
from cartwarden.reports.traffic import conversion_trend
from cartwarden.sources.shop import Shop
from tests.support.compare import collect_by_key
from tests.support.shops import write_shop


def make_signals_df(spark, active_signals):
    return spark.range(1).selectExpr(
        *(f"{int(signal in active_signals)} AS {signal}" for signal in SIGNALS)
    )


def test_aggregates_items_payments_shipments_and_refunds_per_order(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        orders=[
            {"order_id": 1, "gross_amount": 10},
            {"order_id": 1, "gross_amount": 20},
            {"order_id": 2},
        ],
        products=[
            {"product_id": 1, "category": "Sports"},
            {"product_id": 2, "category": "Beauty"},
        ],
        order_items=[
            {"order_id": 1, "product_id": 1, "quantity": 9},
            {"order_id": 1, "product_id": 2, "quantity": 1},
        ],
        payments=[
            {
                "payment_id": 1,
                "order_id": 1,
                "payment_status": "FAILED",
                "payment_method": "card",
            },
            {
                "payment_id": 2,
                "order_id": 1,
                "payment_status": "success",
                "payment_method": "upi",
            },
            {"payment_id": 3, "order_id": 1, "payment_status": "failed"},
            {
                "payment_id": 1,
                "order_id": 1,
                "payment_status": "FAILED",
                "payment_method": "card",
            },
        ],
        shipments=[
            {"shipment_id": 1, "order_id": 1, "shipment_status": "RTO"},
            {"shipment_id": 2, "order_id": 1},
        ],
        refunds=[
            {"refund_id": refund_id, "order_id": 1, "refund_amount": 3}
            for refund_id in (1, 1, 2)
        ],
    )
    expected = {
        "net_amount": (10, None),
        "item_count": (2, None),
        "total_qty": (10, None),
        "top_category": ("Beauty", None),
        "payment_fail_count_before_success": (2, 0),
        "payment_method": ("unknown", None),
        "rto_flag": (1, 0),
        "loss_amount": (6, 0),
    }
    actual = collect_by_key(
        build_order_fact(Shop.from_parquet(spark, shop_dir), ["order_id", *expected]),
        "order_id",
        *expected,
    )
    assert (
        dict(zip(expected, zip(actual[1], actual[2], strict=True), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("signal", "quiet", "firing"),
    [
        ("high_discount_flag", [0.299], [0.3, float("inf")]),
        ("new_user_flag", [8], [7, -1]),
        ("cod_flag", ["cod ", "upi"], ["cod"]),
        ("late_night_order_flag", [6, 22], [23, 0, 5]),
        ("qty_outlier_flag", [1, 2, 3], [10]),
        ("multi_coupon_user_flag", [3], [4]),
        ("payment_failure_flag", [2], [3]),
        ("device_reuse_flag", [3], [4]),
        ("value_anomaly_flag", [2.0, -2.0], [2.01, -2.01]),
        ("pincode_reuse_flag", [5], [6]),
    ],
)
def test_signal_threshold_boundaries(spark, signal, quiet, firing):
    feature = SIGNAL_FEATURES[signal]
    df = spark.createDataFrame(
        [(value,) for value in [None, *quiet, *firing]],
        f"{feature} {FACT.columns[feature]}",
    )
    expected = {**dict.fromkeys([None, *quiet], 0), **dict.fromkeys(firing, 1)}
    if feature == "total_qty":
        df = df.withColumn("usual_quantity", usual_quantity(df))
    assert collect_by_key(with_signals(df, [signal]), feature, signal) == expected


def test_zscores_use_sample_stddev_and_are_zero_without_variance(spark):
    amounts = [
        *[("a", 100)] * 5,
        ("a", 700),
        ("alone", 5),
        ("flat", 9),
        ("flat", 9),
        (None, 1),
        ("a", None),
    ]
    rows = [
        (order_id, category, amount and Decimal(amount))
        for order_id, (category, amount) in enumerate(amounts)
    ]
    orders_df = spark.createDataFrame(
        rows, "order_id long, top_category string, net_amount decimal(18,2)"
    )
    expected = dict(enumerate([*[-0.408248] * 5, 2.041241, 0, 0, 0, 0, 0]))
    scored_df = with_value_zscore(
        orders_df, category_statistics(category_sums(orders_df))
    )
    assert collect_by_key(scored_df, "order_id", VALUE_ZSCORE) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("model", "fired", "score", "explanation"),
    [
        (
            FIRST_MODEL,
            SIGNALS,
            110,
            "High discount usage, New user account, Cash on delivery order",
        ),
        (
            SECOND_MODEL,
            SIGNALS,
            105,
            "Multiple payment failures, Device reuse, High discount",
        ),
        (
            FIRST_MODEL,
            ["qty_outlier_flag", "late_night_order_flag"],
            15,
            "Late night order, Unusual quantity",
        ),
        (SECOND_MODEL, ["qty_outlier_flag", "late_night_order_flag"], 10, ""),
        (FIRST_MODEL, ["pincode_reuse_flag"], 0, ""),
    ],
)
def test_scores_and_explanations(spark, model, fired, score, explanation):
    assert make_signals_df(spark, fired).select(
        model.score(), model.explanation()
    ).first() == (score, explanation)


def test_rank_bands_break_ties_by_order_timestamp(spark):
    timestamps = [
        *(datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(9)),
        None,
    ]
    rows = [(-index, 20, ts) for index, ts in enumerate(timestamps)]
    scored_df = spark.createDataFrame(
        rows, "order_id long, risk_score int, order_ts timestamp_ntz"
    )
    bands = collect_by_key(FIRST_MODEL.bands.assign(scored_df), "order_ts", "risk_band")
    assert [bands[ts] for ts in timestamps] == ["Low"] * 4 + ["Medium"] * 3 + [
        "High"
    ] * 3


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([0, 0, 0, 5, 5, 10, 15, 20, 30, 50], ["Low"] * 7 + ["Medium"] * 2 + ["High"]),
        ([0, 0, 0], ["High"] * 3),
    ],
)
def test_quantile_bands(spark, scores, expected):
    banded_df = SECOND_MODEL.bands.assign(
        spark.createDataFrame([(score,) for score in scores], "risk_score int")
    )
    assert [band for _, band in sorted(banded_df.collect())] == expected


def test_thresholds_and_weights_are_configurable(spark, tmp_path):
    orders = [
        {"order_id": order_id, "gross_amount": 100, "discount_amount": order_id}
        for order_id in (9, 10)
    ]
    shop = Shop.from_parquet(spark, write_shop(tmp_path, orders=orders))
    model = replace(SECOND_MODEL, weights={"high_discount_flag": 7})
    fact_df = build_order_fact(
        shop,
        ["order_id", "risk_score"],
        model=model,
        thresholds=Thresholds(high_discount_fraction=0.1),
    )
    assert collect_by_key(fact_df, "order_id", "risk_score") == {9: 0, 10: 7}


def test_missing_optional_columns_do_not_trigger_signals(spark, awkward_dir):
    source_dfs = Shop.from_parquet(spark, awkward_dir).frames()
    drifted_dfs = {
        name: df.drop(
            "discount_amount", "user_created_ts", "shipment_status"
        ).withColumnRenamed("gross_amount", "order_amount")
        for name, df in source_dfs.items()
    }
    unset_flags = ("high_discount_flag", "new_user_flag", "rto_flag")
    fact_rows = build_order_fact(
        Shop.from_frames(drifted_dfs), ["gross_amount", "net_amount", *unset_flags]
    ).collect()
    assert {row[2:] for row in fact_rows} == {(0, 0, 0)}
    assert any(row.gross_amount for row in fact_rows)
    assert all(row.net_amount == row.gross_amount for row in fact_rows)


def test_order_fact_is_identical_regardless_of_partitioning(
    spark, scattered, awkward_dir
):
    source_dfs = Shop.from_parquet(scattered, awkward_dir).frames()
    repartitioned_shop = Shop.from_frames(
        {name: df.repartition(7) for name, df in source_dfs.items()}
    )
    assert set(build_order_fact(repartitioned_shop).collect()) == set(
        build_order_fact(Shop.from_parquet(spark, awkward_dir)).collect()
    )


def test_impact_scenarios(spark):
    rows = [
        (Decimal(1000), 0, "High"),
        (Decimal(500), 1, "High"),
        (None, 1, "Low"),
        (Decimal(70), 1, "Low"),
    ]
    fact_df = spark.createDataFrame(
        rows, "net_amount decimal(18,2), refund_flag int, risk_band string"
    )
    assert estimate_impact(fact_df).first() == (570, 1500, 300, 600, 900, 2, 40)


def test_monthly_conversion_compares_only_adjacent_months(spark):
    rows = [
        (datetime(2024, 1, 31), 1, 100),
        (datetime(2024, 2, 1), 2, 130),
        (datetime(2024, 2, 9), None, None),
    ]
    sessions_df = spark.createDataFrame(
        [*rows, (datetime(2024, 4, 1), 1, 5)], "time timestamp_ntz, a long, b long"
    )
    trend_df = conversion_trend(
        sessions_df.toDF("session_ts", "orders", "gross_revenue"), "month"
    )
    actual = collect_by_key(
        trend_df, "month_start", "conversion_rate", "revenue_change"
    )
    assert {start.month: metrics for start, metrics in actual.items()} == {
        1: (1, None),
        2: (0.5, 30),
        4: (1, None),
    }


def test_lift_of_exactly_two_qualifies_as_hotspot(spark):
    counts_by_pincode = {
        "twice": (6, 10),
        "below": (5, 10),
        "too few": (4, 4),
        None: (0, 26),
    }
    rows = [
        (pincode, "cod", 1, int(i < returned))
        for pincode, (returned, shipped) in counts_by_pincode.items()
        for i in range(shipped)
    ]
    fact_df = spark.createDataFrame(
        rows,
        "shipping_pincode string, payment_method string, shipped_flag int, rto_flag int",
    )
    assert collect_by_key(return_hotspots(fact_df), "shipping_pincode", "lift") == {
        "twice": pytest.approx(2)
    }
