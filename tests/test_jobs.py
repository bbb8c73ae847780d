"""Tests for batch job outputs, input validation and failure recovery."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cartwarden.cli import main
from cartwarden.jobs import (
    backtest,
    cases,
    curated,
    exports,
    incremental,
    report,
    republish,
)
from cartwarden.operators.profiling import GrainError
from cartwarden.plans import rollups
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.plans.fact import FACT, build_order_fact
from cartwarden.plans.scoring import FIRST_MODEL
from cartwarden.sources import filesystem
from cartwarden.sources.files import FileOptions, read_csv
from cartwarden.sources.outputs import AppendTable, published_folder
from cartwarden.sources.schemas import ORDERS, MissingColumnsError, Table
from cartwarden.sources.shop import Shop
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    run_sql,
    to_spark_dtypes,
)
from tests.support.shops import make_dataframe, write_shop
from tests.support.stops import stop_before_commit

pytestmark = pytest.mark.slow

# Synthetic raw files that mimic a small shop's manual export: one file per table, string IDs and few columns.
SAMPLE_SOURCE_FILES = {
    "users.csv": "user_id,user_created_ts\nU1,2024-01-01\nU2,2020-01-01\n",
    "sessions.csv": "session_id,user_id,device_id\nS1,U1,D1\nS2,U2,D1\n",
    "orders.csv": (
        "order_id,user_id,session_id,order_ts,coupon_id,order_amount,discount_amount,shipping_pincode\n"
        "O1,U1,S1,2024-01-02 23:30:00,HELLO,1000,400,400001\n"
        "O2,U2,S2,2024-01-03 12:00:00,,500,,302001\n"
        "O1,U1,S1,2024-01-02 12:00:00,,9,0,400001\n"
    ),
    "order_items.csv": "order_id,product_id,quantity\nO1,P1,1\nO2,P1,1\n",
    "payments.csv": (
        "order_id,attempt_no,payment_method,payment_status\n"
        "O1,1,CARD,FAILED\nO1,2,CARD,FAILED\nO1,3,CARD,FAILED\nO1,4,COD,SUCCESS\nO2,1,UPI,SUCCESS\n"
    ),
    "shipments.csv": "order_id\nO1\n",
    "refunds.csv": "order_id\nO1\n",
    "coupons.csv": "coupon_id,discount_value,start_date\nHELLO,0.4,2024-01-01\n",
    "products.json": '[\n  {"product_id": "P1", "category": "Toys"}\n]',
}


def write_sources(raw_dir, **overrides):
    raw_dir.mkdir()
    for name, text in SAMPLE_SOURCE_FILES.items():
        (raw_dir / name).write_text(overrides.get(Path(name).stem, text))
    return str(raw_dir)


def read_published_rows(spark, path):
    """Read a published table's CSV part files in filename order, as an external tool would."""
    rows = []
    for part in sorted(Path(published_folder(spark, str(path))).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_saved_matches_sql(spark, output_dir, name, data_dir):
    expected = run_sql(name, data_dir)
    table = Table(name, dict(to_spark_dtypes(expected)), key=())
    saved_df = read_csv(spark, published_folder(spark, str(output_dir / name)), table)
    assert_same_rows(saved_df.collect(), expected.fetchall())


@pytest.fixture(scope="module")
def curated_dir(scattered, awkward_dir, tmp_path_factory):
    """Build curated tables from the edge-case dataset, restarting once after an injected failure."""
    raw_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("raw", "curated")
    )
    Shop.from_parquet(scattered, awkward_dir).write_raw_folder(raw_dir)
    with stop_before_commit(curated.QUEUE_TABLE_NAME):
        curated.build_curated_tables(scattered, raw_dir, output_dir)
    curated.build_curated_tables(scattered, raw_dir, output_dir)
    return Path(output_dir)


def test_restarted_run_matches_clean_run(spark, awkward_dir, curated_dir):
    assert_matches_sql(
        curated.load_fact(spark, str(curated_dir / FACT.name)), FACT.name, awkward_dir
    )
    for name in (curated.QUEUE_TABLE_NAME, curated.WEEKLY_TABLE_NAME):
        assert_saved_matches_sql(spark, curated_dir, name, awkward_dir)


def test_saved_queue_is_sorted_by_descending_score_across_files(spark, curated_dir):
    path = curated_dir / curated.QUEUE_TABLE_NAME
    scores = [int(row["risk_score"]) for row in read_published_rows(spark, path)]
    assert len(list(Path(published_folder(spark, str(path))).glob("*.csv"))) > 1
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    ("refunds", "error"),
    [
        ("refund_id\nR1\n", MissingColumnsError),
        ("order_id,refund_ts\nO1,never\n", Py4JJavaError),
    ],
)
def test_invalid_sources_fail_before_writing_output(spark, tmp_path, refunds, error):
    raw_dir = write_sources(tmp_path / "raw", refunds=refunds)
    with pytest.raises(error):
        curated.build_curated_tables(
            spark, raw_dir, str(tmp_path / "out"), FileOptions(text_ids=True)
        )
    assert not (tmp_path / "out").exists()


def test_rescoring_is_atomic_idempotent_and_preserves_other_columns(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / FACT.name)
    original_rows = curated.publish_fact(
        Shop.from_parquet(spark, awkward_dir), path, FIRST_MODEL
    ).collect()
    with stop_before_commit(FACT.name):
        curated.rescore_fact(spark, path)
    assert_same_rows(curated.load_fact(spark, path).collect(), original_rows)
    for _ in range(2):
        curated.rescore_fact(spark, path)
        assert_matches_sql(curated.load_fact(spark, path), FACT.name, awkward_dir)
    assert_same_rows(
        curated.rescore_fact(spark, path, FIRST_MODEL).collect(), original_rows
    )


def test_report_writes_expected_tables(spark, awkward_dir, curated_dir, tmp_path):
    report.build_report(spark, str(curated_dir / FACT.name), str(tmp_path))
    for name in report.REPORT_TABLES.keys() - {report.HEADLINES_TABLE_NAME}:
        assert_saved_matches_sql(spark, tmp_path, name, awkward_dir)


# Each case deliberately corrupts one row of a saved fact table.
@pytest.mark.parametrize(
    "damage",
    [lambda row: row[:-1], lambda row: [*row[:3], "pending", *row[4:]]],
    ids=["cut row", "bad time"],
)
def test_report_fails_on_malformed_fact_row(spark, curated_dir, tmp_path, damage):
    row = list(read_published_rows(spark, curated_dir / FACT.name)[0].values())
    with (tmp_path / "fact.csv").open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([list(FACT.columns), row, damage(row)])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        report.build_report(spark, str(tmp_path / "fact.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_end_to_end_on_sample_sources(spark, tmp_path, capsys, caplog):
    fact_path = str(tmp_path / "out" / FACT.name)
    main(
        [
            "curate",
            write_sources(tmp_path / "raw"),
            str(tmp_path / "out"),
            "--text-ids",
            "--no-line-breaks",
        ]
    )
    main(["rescore", fact_path, "--model", "first", "--text-ids"])
    main(["report", fact_path, str(tmp_path / "report"), "--text-ids"])

    assert read_published_rows(spark, tmp_path / "out" / curated.QUEUE_TABLE_NAME)[
        0
    ] == {
        "order_id": "O1",
        "risk_score": "60",
        "risk_band": "High",
        "top_3_risk_reasons": "High discount usage, New user account, Cash on delivery order",
        "recommended_action": "Hold for manual review",
        "evidence_fields": "discount_pct=0.4; payment_failures=3; device_reuse=2; total_qty=1",
    }
    assert (
        read_published_rows(spark, tmp_path / "report" / "impact_estimate")[0][
            "base_case"
        ]
        == "240.00"
    )
    assert "Loaded shop_orders: 3 rows" in caplog.text
    assert "high_risk" in capsys.readouterr().out

    main(["locate", fact_path])
    assert capsys.readouterr().out.strip() == published_folder(spark, fact_path)
    main(["publish", str(tmp_path / "raw"), str(tmp_path / "fixed"), "--text-ids"])
    assert (
        read_published_rows(spark, tmp_path / "fixed" / curated.QUEUE_TABLE_NAME)[0][
            "order_id"
        ]
        == "O1"
    )


def test_cli_lists_and_runs_queries_and_streams(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "clean_orders: One typed row per order" in capsys.readouterr().out

    main(["query", "clean_orders", awkward_dir, "--save", str(tmp_path / "saved")])
    saved_df = spark.read.parquet(published_folder(spark, str(tmp_path / "saved")))
    assert_matches_sql(saved_df, "clean_orders", awkward_dir)

    Shop.from_parquet(spark, awkward_dir).orders.write.parquet(
        str(tmp_path / "inbox" / "shop_orders")
    )
    main(
        [
            "stream",
            "checkout-scoring",
            str(tmp_path / "inbox"),
            str(tmp_path / "out"),
            awkward_dir,
        ]
    )
    assert_matches_sql(
        AppendTable(spark, f"{tmp_path}/out/scores").read(),
        "stream_checkout_scoring",
        awkward_dir,
    )


def test_rejected_export_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path
):
    statuses = collect_by_key(
        exports.order_export_ingest(spark, awkward_dir, str(tmp_path)),
        "row_no",
        "status",
    )
    lines = collect_by_key(
        Shop.from_parquet(spark, awkward_dir).export_lines,
        "row_no",
        "file_name",
        "line_text",
    )
    quarantine_df = spark.read.parquet(
        published_folder(spark, str(tmp_path / "quarantine"))
    )
    assert set(statuses.values()) == {
        "accepted",
        "missing_column",
        "malformed",
        "bad_value",
    }
    assert collect_by_key(
        quarantine_df, "row_no", "file_name", "line_text", "reason"
    ) == {
        row_no: (*lines[row_no], status)
        for row_no, status in statuses.items()
        if status != "accepted"
    }


def test_export_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    shop = Shop.from_parquet(spark, awkward_dir)
    store = exports.OrderStore(spark, str(tmp_path))
    store.initialize(prepare_orders(shop.orders))
    for attempt, file_filter in enumerate(
        ["file_name > '0.csv'", "file_name = '0.csv'", "file_name = '1.csv'"]
    ):
        store.merge(shop.export_lines.filter(file_filter), f"attempt_{attempt}")
    assert_matches_sql(store.read(), "order_export_upsert", awkward_dir)


def test_export_upsert_resumes_after_failure(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "orders")
    with stop_before_commit("orders", skip=2):
        exports.order_export_upsert(spark, awkward_dir, path)
    assert_matches_sql(
        exports.order_export_upsert(spark, awkward_dir, path),
        "order_export_upsert",
        awkward_dir,
    )


def test_interrupted_incremental_refresh_matches_rebuild_and_resumes(
    spark, awkward_dir, tmp_path
):
    shop = Shop.from_parquet(spark, awkward_dir)
    path = str(tmp_path / "scores")
    table = incremental.ScoredOrders(spark, path, shop)
    with stop_before_commit("scores", skip=2):
        incremental.fact_incremental_refresh(spark, awkward_dir, path, loads=4)

    applied_loads = table.applied_loads()
    loaded_orders = shop.orders.filter(f"row_no <= {applied_loads[-1].split('_')[-1]}")
    rebuilt_df = build_order_fact(
        Shop.from_frames({**shop.frames(), "shop_orders": loaded_orders}),
        incremental.SCORED_COLUMNS,
    )
    assert len(applied_loads) == 2
    assert_same_rows(table.read().collect(), rebuilt_df.collect())

    resumed_df = incremental.fact_incremental_refresh(spark, awkward_dir, path, loads=4)
    assert len(table.applied_loads()) == 4
    assert_matches_sql(resumed_df, "fact_incremental_refresh", awkward_dir)

    table.apply(loaded_orders, "sent_again")
    assert_matches_sql(table.read(), "fact_incremental_refresh", awkward_dir)


def test_incremental_load_updates_existing_counts_and_validates_table_grain(
    spark, empty_dir, tmp_path
):
    def make_orders(pincodes):
        rows = [
            {"order_id": key, "user_id": key, "shipping_pincode": pincode}
            for key, pincode in pincodes.items()
        ]
        return make_dataframe(spark, ORDERS, rows)

    table = incremental.ScoredOrders(
        spark, str(tmp_path), Shop.from_parquet(spark, empty_dir)
    )
    table.apply(make_orders({1: "a", 2: "b", 3: "b", 4: "c", 5: None}), "first")
    table.apply(make_orders({6: "a", 4: "a"}), "second")
    assert collect_by_key(table.read(), "order_id", "pincode_reuse_count") == {
        1: 2,
        2: 2,
        3: 2,
        4: 1,
        5: None,
        6: 2,
    }

    orders_path = f"{published_folder(spark, str(tmp_path))}/orders"
    spark.read.parquet(orders_path).filter("order_id = 2").write.mode("append").parquet(
        orders_path
    )
    with pytest.raises(GrainError):
        table.apply(make_orders({7: "d"}), "third")
    assert table.applied_loads() == ["first", "second"]


def test_restarted_republish_reports_changes_from_corrections(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    corrected_dir = tmp_path / "corrected"
    move = filesystem.move

    def failing_move(session, source, target):
        if target.endswith(f"/{curated.QUEUE_TABLE_NAME}"):
            raise RuntimeError("stopped on purpose")
        move(session, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(filesystem, "move", failing_move)
        republish.curated_republish_run(spark, awkward_dir, output_dir)
    changes = republish.curated_republish_run(spark, awkward_dir, output_dir)

    merged = run_sql("order_export_upsert", awkward_dir)
    orders = [dict(zip(merged.columns, row)) for row in merged.fetchall()]
    write_shop(corrected_dir, **{**generate_edge_case_tables(), "orders": orders})

    def fetch_scores(name, data_dir):
        columns = (
            "user_id, week_start, risk_score_avg"
            if name == curated.WEEKLY_TABLE_NAME
            else "order_id, risk_score"
        )
        return {
            row[:-1]: row[-1]
            for row in run_sql(name, data_dir).project(columns).fetchall()
        }

    for name, *actual in changes.collect():
        old, new = fetch_scores(name, awkward_dir), fetch_scores(name, corrected_dir)
        rescored = sum(
            abs(old[key] - new[key]) > 1e-9 for key in old.keys() & new.keys()
        )
        assert actual == [
            len(old),
            len(new),
            len(new.keys() - old.keys()),
            len(old.keys() - new.keys()),
            rescored,
        ]
        assert_saved_matches_sql(spark, tmp_path / "out", name, corrected_dir)


def test_republish_aggregates_sessions_once(spark, tmp_path, monkeypatch):
    calls, device_summary = [], rollups.device_summary
    monkeypatch.setattr(
        rollups, "device_summary", lambda df: calls.append(df) or device_summary(df)
    )
    data_dir = write_shop(
        tmp_path / "shop", orders=[{"order_id": 1, "gross_amount": 100}]
    )
    changes = republish.curated_republish_run(spark, data_dir)
    assert collect_by_key(changes, "output_name", "rows_before", "rows_after")[
        FACT.name
    ] == (1, 1)
    assert len(calls) == 1


def test_undeclared_columns_with_any_name_pass_through_without_affecting_scores(
    spark, awkward_dir, tmp_path
):
    shop = Shop.from_parquet(spark, awkward_dir)
    extra_columns = {
        "shop_orders": {
            "gift note.x": F.lit(" a,b "),
            "Risk_Score": F.lit(1.5),
            "origin": F.lit(1),
        },
        "shop_users": {
            "origin": F.lit(2),
            "tier": F.lit("gold"),
            "signed_up": F.col("user_created_ts"),
        },
        "shop_coupons": {"tier": F.lit(True)},
    }
    frames = {
        name: df.withColumns(extra_columns.get(name, {}))
        for name, df in shop.frames().items()
    }
    saved_df = curated.publish_fact(
        Shop.from_frames(frames), str(tmp_path), carry_undeclared=True
    )
    assert saved_df.dtypes[len(FACT.columns) :] == [
        ("gift note.x", "string"),
        ("order_Risk_Score", "double"),
        ("origin", "int"),
        ("user_origin", "int"),
        ("user_tier", "string"),
        ("signed_up", "timestamp_ntz"),
        ("coupon_tier", "boolean"),
    ]
    assert saved_df.filter(
        "NOT (signed_up <=> user_created_ts AND `gift note.x` <=> ' a,b ')"
    ).isEmpty()
    assert_matches_sql(saved_df.select(*FACT.columns), FACT.name, awkward_dir)


def test_cod_flag_is_zero_when_payment_method_column_is_missing(spark, tmp_path):
    raw_dir = write_sources(
        tmp_path / "raw", payments="order_id,payment_status\nO1,FAILED\n"
    )
    shop = curated.parse_raw_folder(spark, raw_dir, FileOptions(text_ids=True))
    fact_df = build_order_fact(
        shop,
        ["order_id", "payment_method", "cod_flag", "payment_fail_count_before_success"],
    )
    assert sorted(fact_df.collect()) == [("O1", None, 0, 1), ("O2", None, 0, 0)]


def test_case_files_are_sorted_by_user_and_event_across_part_files(
    scattered, awkward_dir, tmp_path
):
    cases.investigation_case_files(scattered, awkward_dir, str(tmp_path))
    parts = sorted(Path(published_folder(scattered, str(tmp_path))).glob("*.parquet"))
    keys = [
        (row["user_id"], row["event_no"])
        for part in parts
        for row in pq.read_table(part).to_pylist()
    ]
    assert len(parts) > 1 and keys == sorted(set(keys))


def test_backtest_scores_each_week_from_prior_weeks_and_saves_parameters(
    spark, tmp_path
):
    order_specs = [
        ("2024-01-01", 90, 1),
        ("2024-01-07", 110, 3),
        ("2024-01-22", 129, 3),
        ("2024-01-23", 128, 2),
    ]
    orders = [
        {"order_id": i, "order_ts": f"{day} 12:00:00", "gross_amount": amount}
        for i, (day, amount, _) in enumerate(order_specs)
    ]
    data_dir = write_shop(
        tmp_path / "shop",
        orders=orders,
        order_items=[
            {"order_id": i, "product_id": 1, "quantity": qty}
            for i, (*_, qty) in enumerate(order_specs)
        ],
        products=[{"product_id": 1, "category": "Toys"}],
    )
    result_df = backtest.walk_forward_backtest(spark, data_dir, str(tmp_path))
    bands = collect_by_key(result_df, "order_id", "backtest_score", "backtest_band")
    assert bands == {
        0: (0, "Unrated"),
        1: (0, "Unrated"),
        2: (20, "High"),
        3: (0, "High"),
    }

    def read_saved(name):
        return [
            row[1:]
            for row in spark.read.parquet(
                published_folder(spark, str(tmp_path / name))
            ).collect()
        ]

    assert read_saved("quantity_limits") == [(Decimal("2.9"),)] and read_saved(
        "band_cutoffs"
    ) == [(0, 0)]
    assert ("Toys", 100, pytest.approx(200**0.5)) in read_saved("category_statistics")
