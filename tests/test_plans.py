"""Check the physical plan properties that the jobs rely on at scale."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from cartwarden.behaviour import history
from cartwarden.controls import experiments, replay
from cartwarden.jobs import backtest, cases, curated
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.plans import cleaning, scoring
from cartwarden.plans.fact import JOINED_COLUMNS, build_order_fact
from cartwarden.plans.features import REUSE_COUNTS
from cartwarden.reports import (
    desk,
    evaluation,
    maturity,
    patterns,
    review,
    traffic,
    trends,
)
from cartwarden.rings import links
from cartwarden.sources.schemas import SESSIONS
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop
from cartwarden.streaming.sessions import ConversionMonitor, compute_daily_conversion
from tests.support.compare import get_physical_plan

pytestmark = pytest.mark.slow


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        backtest.walk_forward_backtest,
        cases.investigation_case_files,
        desk.review_backlog_daily,
        evaluation.investigation_precision,
        evaluation.scoring_thresholds,
        history.order_velocity,
        links.linked_account_pairs,
        maturity.loss_maturity_forecast,
        patterns.pattern_cod_rto_region,
        replay.control_comparison,
        traffic.conversion_guardrail,
        trends.spike_attribution,
    ],
)
def test_plans_avoid_cartesian_joins_python_udfs_and_single_partition_sorts(
    spark, awkward_dir, written_plans, query
):
    result_plan = get_physical_plan(query(spark, awkward_dir))
    lines = "".join([*written_plans, result_plan]).splitlines()
    assert not [
        line
        for line in lines
        if "CartesianProduct" in line or "NestedLoop" in line or "Python" in line
    ]
    assert not [
        parent
        for parent, line in pairwise(lines)
        if "SinglePartition" in line and "Sort " in parent
    ]


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .max("value", "count")
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_hot_key_is_split_into_balanced_partitions(scattered):
    df = scattered.range(40_000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    partition_files = with_preceding_aggregates(
        df, ["key"], ["id"], sums={"earlier": "1"}
    ).inputFiles()
    assert (
        max(scattered.read.parquet(path).count() for path in partition_files) < 15_000
    )


def all_joins(spark, data_dir):
    return build_order_fact(Shop.from_parquet(spark, data_dir), JOINED_COLUMNS)


@pytest.mark.parametrize(
    "query",
    [
        all_joins,
        patterns.fraud_pattern_summary,
        replay.control_device_verification,
        experiments.experiment_arm_metrics,
    ],
)
def test_sessions_table_is_scanned_and_shuffled_once(scattered, sample_dir, query):
    assert (
        get_final_plan(query(scattered, sample_dir)).count("shop_sessions.parquet") == 1
    )


def test_order_fact_prunes_unused_sources_and_columns(spark, sample_dir):
    shop = Shop.from_parquet(spark, sample_dir)
    minimal_shop = Shop.from_frames(
        {"shop_orders": shop.orders, "shop_shipments": shop.shipments}
    )
    plan = get_physical_plan(build_order_fact(minimal_shop, ["order_id", "rto_flag"]))
    assert "ReadSchema: struct<row_no:bigint,order_id:bigint>" in plan
    assert "ReadSchema: struct<order_id:bigint,shipment_status:string>" in plan


@pytest.mark.parametrize(
    ("query", "limit"),
    [(cleaning.clean_sessions, 1), (review.review_audit_sample, 200)],
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query, limit):
    assert f"row_number(), {limit}, Partial" in get_physical_plan(
        query(spark, awkward_dir)
    )


def test_orders_are_deduplicated_once_and_projected_to_keys_for_skewed_joins(
    scattered, sample_dir, written_plans
):
    plan = get_final_plan(
        build_order_fact(
            Shop.from_parquet(scattered, sample_dir), [*JOINED_COLUMNS, *REUSE_COUNTS]
        )
    )
    assert "".join([*written_plans, plan]).count("shop_orders.parquet") == 1
    assert len(re.findall(r"Join.*\[greatest\(_left_user_id", plan)) == 1
    assert not re.search(r"Project \[.*gross_amount.*_left_", plan)


def test_investigation_queue_sorts_all_orders_only_once(
    spark, awkward_dir, monkeypatch
):
    rank_inputs = []
    with_risk_rank = scoring.with_risk_rank
    monkeypatch.setattr(
        scoring,
        "with_risk_rank",
        lambda df: rank_inputs.append(df) or with_risk_rank(df),
    )
    queue_df = curated.investigation_queue(spark, awkward_dir)
    (rank_input_df,) = rank_inputs
    assert (
        len(rank_input_df.columns) == 3 and rank_input_df.count() < queue_df.count() / 2
    )


def test_stream_delivery_does_not_shuffle(spark, awkward_dir, tmp_path, written_plans):
    shop = Shop.from_parquet(spark, awkward_dir)
    ConversionMonitor(spark, f"{tmp_path}/in", f"{tmp_path}/out", shop).deliver(
        SESSIONS, shop.sessions
    )
    (plan,) = written_plans
    assert "Exchange" not in plan


def test_daily_conversion_shuffles_session_events_once(scattered):
    events_df = scattered.range(100).selectExpr(
        "id div 2 AS session_id",
        "timestamp_ntz '2024-01-01 10:00:00' AS time",
        "IF(id % 10 = 1, id, NULL) AS order_id",
    )
    daily_df = compute_daily_conversion(
        materialize(events_df.selectExpr("*", "date(time) AS day"))
    )
    scans = [
        line
        for line in get_final_plan(daily_df).splitlines()
        if "FileScan" in line and "IsNull(order_id)" in line
    ]
    assert len(scans) == 1
    assert daily_df.first()[1:] == (50, 10, 0.2, 10)
