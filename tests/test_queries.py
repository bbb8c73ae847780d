"""Compare queries with their SQL definitions on sample and edge-case data, and check empty input handling."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwarden.catalog import find_queries
from cartwarden.definitions import has_sql_definition
from tests.support.compare import assert_same_rows, run_sql, to_spark_dtypes

pytestmark = pytest.mark.slow

QUERIES = find_queries()

# Reports that emit a fixed set of rows even when there are no orders.
EMPTY_INPUT_ROW_COUNTS = {
    "analysis_report_run": 6,
    "confirmed_fraud_precision": 6,
    "control_comparison": 6,
    "control_light_checks": 2,
    "curated_republish_run": 3,
    "curated_tables_run": 3,
    "experiment_readout": 5,
    "fraud_pattern_summary": 4,
    "impact_estimate": 1,
    "investigation_precision": 6,
    "learned_signal_weights": 11,
    "orphan_reference_check": 9,
    "pattern_cod_rto_region": 1,
    "raw_folder_load": 57,
    "raw_grain_check": 9,
    "score_threshold_curve": 22,
    "scoring_thresholds": 12,
    "signal_lift": 10,
}


@pytest.fixture(scope="module")
def results(request, spark, scattered):
    """Submit the selected cases to a thread pool up front, since scheduling overhead dominates small Spark jobs."""

    def run_query(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["shop"]): pool.submit(
                run_query,
                case["name"],
                scattered if case["shop"] == "awkward_dir" else spark,
                request.getfixturevalue(case["shop"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_query_matches_sql_definition(request, results, name, shop):
    dtypes, rows = results[name, shop].result()
    expected = run_sql(name, request.getfixturevalue(shop))
    assert dtypes == to_spark_dtypes(expected)
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("shop", ["empty_dir"])
def test_query_handles_empty_tables(results, name, shop):
    _, rows = results[name, shop].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
