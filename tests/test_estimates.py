"""Tests that check sketches, sampling and random assignment against exact results."""

import math
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pandas as pd
import pytest

from cartwarden.controls.experiments import assign_arms
from cartwarden.reports.review import audit_sample, review_audit_sample
from cartwarden.sketches import outliers, reach
from tests.support.compare import collect_by_key, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_device_reuse_from_weekly_sketches(spark, data_dir):
    sessions = run_sql("typed_session_rows", data_dir).filter(
        "user_id IS NOT NULL AND device_id IS NOT NULL"
    )
    expected = sessions.aggregate(
        "device_id, count(*), count(DISTINCT user_id)"
    ).fetchall()
    estimates = collect_by_key(
        reach.approx_device_reuse(spark, data_dir),
        "device_id",
        "row_count",
        "approx_users",
    )
    assert estimates == {
        device: (rows, pytest.approx(users, rel=0.03))
        for device, rows, users in expected
    }


def test_rolling_reach(spark, data_dir):
    sessions = (
        run_sql("clean_sessions", data_dir)
        .filter("session_ts IS NOT NULL")
        .df()
        .fillna({"channel": "missing"})
    )
    sessions["day"] = sessions.session_ts.dt.normalize()
    sessions_by_channel = {
        name: group.set_index("day").sort_index()
        for name, group in sessions.groupby("channel")
    }

    estimates = reach.approx_active_reach(spark, data_dir).collect()
    assert len(estimates) == len(sessions.groupby(["day", "channel"]))
    for day, channel, session_count, users, devices in estimates:
        window = sessions_by_channel[channel][
            pd.Timestamp(day - timedelta(days=27)) : pd.Timestamp(day)
        ]
        assert session_count == len(window)
        assert (users, devices) == pytest.approx(
            (window.user_id.nunique(), window.device_id.nunique()), rel=0.03
        )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    orders = run_sql("orders_joined", data_dir).filter(
        "top_category IS NOT NULL AND net_amount IS NOT NULL"
    )
    amounts = dict(orders.aggregate("top_category, list(net_amount)").fetchall())

    estimates = outliers.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(amounts)
    for category, percent, order_count, estimate in estimates:
        assert order_count == len(amounts[category])
        assert estimate in amounts[category]
        assert (
            sum(amount < estimate for amount in amounts[category])
            <= (percent / 100 + 0.002) * order_count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts[category])
            >= (percent / 100 - 0.002) * order_count - 1
        )


def test_amount_quantiles_preserve_decimal_precision(spark):
    amount_expr = "CAST(2234567890123456BD + id * 0.01 AS decimal(18,2)) AS net_amount"
    actual_df = outliers.category_value_quantiles(
        spark.range(1, 101).selectExpr("'Gold' AS top_category", amount_expr)
    )
    expected = {
        percent: 2234567890123456 + Decimal(percent) / 100
        for percent in (5, 50, 95, 99)
    }
    assert collect_by_key(actual_df, "percent", "approx_amount") == expected


def test_finds_heavy_hitters_among_rare_keys_across_partitions(spark):
    device_expr = "CASE WHEN id < 500 THEN 'at the limit' WHEN id > 99500 THEN 'just below' ELSE string(id) END"
    sessions = spark.range(0, 100_000, 1, 16).selectExpr(
        f"{device_expr} AS device_id", "nullif(id % 2, 0) AS user_id"
    )
    actual = outliers.find_heavy_hitters(sessions).collect()
    assert sorted(actual) == [("device", "at the limit", 500), ("user", "1", 50_000)]


def test_audit_sample_is_stratified_by_band_and_weights_sum_to_population(
    spark, data_dir
):
    scored_orders = run_sql("rescore_saved_fact", data_dir).df().set_index("order_id")
    sample = review_audit_sample(spark, data_dir).toPandas()
    assert sample.order_id.is_unique
    assert sample.weight.sum() == pytest.approx(len(scored_orders))
    for band, orders in scored_orders.groupby("risk_band"):
        band_sample = sample[sample.risk_band == band]
        assert len(band_sample) == min(200, len(orders))
        assert set(band_sample.band_orders) == {len(orders)}
        assert list(band_sample.risk_score) == list(
            orders.risk_score[band_sample.order_id]
        )
        assert (
            0.3
            < (band_sample.order_id < orders.index.to_series().median()).mean()
            < 0.7
        )


def test_audit_sample_depends_on_seed_not_row_order(spark):
    fact_df = spark.range(2000).selectExpr(
        "id AS order_id", "'Low' AS risk_band", "0 AS risk_score"
    )
    sample = set(audit_sample(fact_df).collect())
    assert set(audit_sample(fact_df.repartition(5)).collect()) == sample
    assert set(audit_sample(fact_df, seed=1).collect()) != sample


def test_arms_are_balanced_and_independent_across_experiments_and_adjacent_user_ids(
    spark,
):
    user_count = 10_000
    arms = assign_arms(spark.range(user_count).toDF("user_id")).toPandas()
    treated = (
        arms.pivot(index="user_id", columns="experiment", values="arm").sort_index()
        == "treatment"
    )
    counts = [
        *treated.sum(),
        *(treated == treated.shift()).sum(),
        *((treated[a] == treated[b]).sum() for a, b in combinations(treated, 2)),
    ]
    assert counts == pytest.approx(
        [user_count / 2] * 20, abs=2.5 * math.sqrt(user_count)
    )
