"""Validate DataFrame operators against plain Python, using keys that span many partitions."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwarden.operators.dedup import (
    deduplicate_rows,
    first_per_key,
    first_values_per_key,
    latest_per_key,
)
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import (
    with_preceding_aggregates,
    with_global_row_number,
)
from cartwarden.operators.profiling import (
    GrainError,
    require_unique,
    table_shapes,
    value_counts,
)
from cartwarden.operators.quantiles import exact_quantiles, quantile_table
from cartwarden.operators.summaries import subset_totals
from cartwarden.operators.timelines import (
    cumulative_distinct_count,
    totals_before,
    trailing_totals,
)
from tests.support.compare import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        (4, 1, 11, "d"),
        (1, 1, 10, None),
        (3, 1, None, "c"),
        (2, 2, 5, "x"),
        (5, 2, 5, "X"),
        (6, 2, 5, "x"),
    ]
    return spark.createDataFrame(rows, "row_no long, key long, time long, text string")


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, time, value) rows with frequent timestamp ties. About half have key 0."""
    rng = random.Random(1)
    start = datetime(2024, 3, 9)
    return [
        (
            rng.choice([0, rng.randrange(20)]),
            start + timedelta(hours=rng.randrange(90)),
            rng.randrange(-5, 25),
        )
        for _ in range(400)
    ]


@pytest.fixture(scope="module")
def event_rows(scattered, events):
    rows_with_nulls = [(None, datetime(2024, 3, 9), 1), (0, None, 1)]
    return scattered.createDataFrame(
        events + rows_with_nulls, "key long, time timestamp_ntz, value long"
    )


def test_first_per_key_preserves_nulls(versions):
    assert collect_by_key(first_per_key(versions, ["key"]), "key", "text") == {
        1: None,
        2: "x",
    }
    assert collect_by_key(
        first_values_per_key(versions, "key", ["text"]), "key", "text"
    ) == {1: None, 2: "x"}


def test_latest_per_key_treats_null_time_as_latest_and_breaks_ties_by_row_number(
    versions,
):
    assert collect_by_key(
        latest_per_key(versions, ["key"], "time"), "key", "row_no"
    ) == {1: 3, 2: 6}


def test_deduplication_keeps_first_occurrence_and_is_case_sensitive(versions):
    assert sorted(row.row_no for row in deduplicate_rows(versions).collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_table_shapes_and_value_counts(versions):
    assert table_shapes({"versions": versions}).collect() == [("versions", 6, 4)]
    assert value_counts(versions, "text").collect() == [
        ("x", 2),
        ("X", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_duplicate_keys_fail_grain_check(versions):
    assert require_unique(versions, "row_no") is versions
    with pytest.raises(GrainError, match="6 rows for 2 keys"):
        require_unique(versions, "key")


def test_null_join_keys_never_match(scattered):
    df = scattered.createDataFrame([(1,), (None,), (3,)], "key long")
    lookup_df = scattered.createDataFrame(
        [(1, "one"), (None, "none")], "key long, name string"
    )
    assert collect_by_key(lookup_join(df, lookup_df, "key"), "key", "name") == {
        1: "one",
        None: None,
        3: None,
    }


def test_subsets_may_overlap_or_be_empty(versions):
    subsets = {"early": "time < 11", "first key": "key = 1", "none": "key = 9"}
    totals_df = subset_totals(versions, "subset", subsets, total="sum(row_no)")
    assert collect_by_key(totals_df, "subset", "total", "all_total") == {
        "early": (14, 21),
        "first key": (8, 21),
        "none": (0, 21),
    }


def test_global_row_numbers_span_partitions(scattered):
    df = scattered.range(500).selectExpr("id", "id % 3 AS score")
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    numbered_df = with_global_row_number(
        df, [F.desc("score"), "id"], "place", total="rows"
    )
    assert collect_by_key(numbered_df, "place", "id", "rows") == {
        rank: (key, 500) for rank, key in enumerate(expected, 1)
    }


def test_preceding_aggregates_span_partitions(scattered, events):
    indexed_rows = [
        (index, key, value or None) for index, (key, _, value) in enumerate(events)
    ]
    df = scattered.createDataFrame(indexed_rows, "id long, key long, value long")
    totals_df = with_preceding_aggregates(
        df, ["key"], ["id"], sums={"total": "value"}, maxima={"peak": "value"}
    )
    expected = {}
    for index, key, _ in indexed_rows:
        preceding_values = [
            value
            for _, row_key, value in indexed_rows[:index]
            if row_key == key and value is not None
        ]
        expected[index] = (sum(preceding_values), max(preceding_values, default=None))
    assert collect_by_key(totals_df, "id", "total", "peak") == expected


def test_totals_before_excludes_equal_timestamps(event_rows, events):
    expected = {
        (key, time, sum(v for k, t, v in events if k == key and t < time))
        for key, time, _ in events
    }
    assert_same_rows(
        totals_before(event_rows, "key", "time", {"total": "value"}).collect(), expected
    )


def test_trailing_totals_window_bounds_are_inclusive(event_rows, events):
    lookback = timedelta(hours=24)
    expected = {
        (
            key,
            time,
            sum(v for k, t, v in events if k == key and time - lookback <= t <= time),
            max((t for k, t, _ in events if k == key and t < time), default=None),
        )
        for key, time, _ in events
    }
    assert_same_rows(
        trailing_totals(
            event_rows, "key", "time", lookback, {"total": "value"}
        ).collect(),
        expected,
    )


def test_cumulative_distinct_count_includes_equal_timestamps(event_rows, events):
    expected = {
        (key, time, len({v for k, t, v in events if k == key and t <= time}))
        for key, time, _ in events
    }
    assert_same_rows(
        cumulative_distinct_count(
            event_rows, event_rows, "key", "time", "value", "seen"
        ).collect(),
        expected,
    )


def test_quantiles_interpolate_exactly(scattered):
    df = scattered.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "value long")
    quantiles = exact_quantiles(df, "value", [0, 50, 95, 100])
    assert quantiles == {0: 1, 50: Fraction("2.5"), 95: Fraction("8.95"), 100: 10}


def test_quantiles_handle_duplicate_values(event_rows):
    values = [row.value for row in event_rows.collect()]
    percentiles = list(range(0, 101, 7))
    quantiles = exact_quantiles(event_rows, "value", percentiles)
    assert [
        float(quantiles[percentile]) for percentile in percentiles
    ] == pytest.approx(np.percentile(values, percentiles))
    quantiles_df = quantile_table(
        event_rows.withColumn("all", F.lit(0)), ["all"], "value", percentiles
    )
    assert collect_by_key(quantiles_df, "percent", "quantile") == quantiles


def test_quantiles_preserve_int64_precision(spark):
    values = [
        -(2**63),
        1 - 2**63,
        0,
        2**62,
        2**62 + 1,
        2**62 + 2**40,
        2**62 + 2**40 + 1,
        2**63 - 2,
        2**63 - 1,
    ]
    quantiles = exact_quantiles(
        spark.createDataFrame(zip(values), "value long"), "value", [0, 50, 75, 100]
    )
    assert list(quantiles.values()) == [values[0], values[4], values[6], values[8]]
