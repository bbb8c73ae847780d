"""Test file I/O, schema drift, output tables and scratch storage."""

import csv
import gzip
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from cartwarden.plans.cleaning import prepare_orders
from cartwarden.sources import files, filesystem, schemas
from cartwarden.sources.batches import split_into_batches
from cartwarden.sources.files import FileOptions
from cartwarden.sources.outputs import (
    AppendTable,
    KeyedTable,
    VersionedFolder,
    publish_csv,
    published_folder,
)
from cartwarden.sources.publication import Publication
from cartwarden.sources.schemas import SHOP_TABLES, MissingColumnsError
from cartwarden.sources.scratch import materialize, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop
from tests.support.compare import assert_same_rows, collect_by_key, get_physical_plan
from tests.support.shops import make_dataframe


def test_raw_folder_round_trip_preserves_values(scattered, awkward_dir, tmp_path):
    original = Shop.from_parquet(scattered, awkward_dir)
    original.write_raw_folder(str(tmp_path))
    loaded = Shop.from_raw_folder(scattered, str(tmp_path))
    for table in SHOP_TABLES:
        assert loaded.table(table).dtypes == list(table.columns.items())
        assert_same_rows(loaded.table(table).collect(), original.table(table).collect())


def test_raw_folder_export_is_compressed(spark, sample_dir, tmp_path):
    Shop.from_parquet(spark, sample_dir).write_raw_folder(str(tmp_path))
    parts = [part_file.read_bytes() for part_file in tmp_path.glob("*.csv/part-*")]
    assert (
        0 < 3 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)
    )


def test_csv_output_uses_standard_quoting(spark, tmp_path):
    values = ['say "hi", ok', " padded ", "two\nlines", "back\\slash"]
    files.write_csv(
        spark.createDataFrame([values], list("abcd")).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [list("abcd"), values]


def test_each_json_file_is_one_array(spark, tmp_path):
    products_df = make_dataframe(
        spark,
        schemas.PRODUCTS,
        [{"product_id": product_id} for product_id in range(30)],
    )
    files.write_json_arrays(products_df, str(tmp_path / "out"), records_per_file=10)
    arrays = [
        json.loads(part_file.read_text())
        for part_file in (tmp_path / "out").glob("part-*")
    ]
    assert len(arrays) > 1
    assert sorted(record["product_id"] for array in arrays for record in array) == list(
        range(30)
    )


def test_read_csv_matches_columns_by_name_and_handles_schema_drift(spark, tmp_path):
    path = tmp_path / "orders.csv"
    header = "shipping_pincode,order_amount,gift note,coupon_id,order_ts,session_id,user_id,order_id"
    path.write_bytes(f"{header}\r\n011000,500,hi,,soon,3,2,1\r\n".encode())
    (order,) = files.read_csv(spark, str(path), schemas.ORDERS).collect()
    assert order == (1, 1, 2, 3, "soon", None, 500, None, None, "011000", "hi")


@pytest.mark.parametrize("line_breaks", [True, False, None])
def test_missing_row_numbers_are_assigned_in_file_and_line_order(
    spark, tmp_path, line_breaks
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    user_ids = [f"U{number}" for number in range(900, 0, -1)]
    (tmp_path / "a.csv").write_text("\n".join(["user_id", *user_ids[:100]]))
    (tmp_path / "b.csv").write_text("\n".join(["user_id", *user_ids[100:]]))
    users_df = files.read_csv(
        session,
        str(tmp_path),
        schemas.USERS,
        FileOptions(text_ids=True, line_breaks=line_breaks),
    )
    assert collect_by_key(users_df, "row_no", "user_id") == dict(enumerate(user_ids, 1))


def test_custom_format_timestamps_are_normalized(scattered, tmp_path):
    path = tmp_path / "shipments.csv"
    path.write_text(
        'order_id,shipment_ts\n1,"10/03/2024, 02:30"\n2,"30/02/2024, 02:30"\n3,soon\n4,\n'
    )
    shipments_df = files.read_csv(
        scattered,
        str(path),
        schemas.SHIPMENTS,
        FileOptions(time_format="dd/MM/yyyy, HH:mm"),
    )
    assert collect_by_key(shipments_df, "order_id", "shipment_ts") == {
        1: "2024-03-10 02:30:00",
        2: None,
        3: None,
        4: None,
    }


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products.json"):
        Shop.from_raw_folder(spark, str(tmp_path))


def test_missing_required_columns_error_includes_column_names(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "order_id,user_id,session_id,coupon_id,total,shipping_pincode\n"
    )
    (tmp_path / "products.json").write_text('[{"product_id": 1}]')
    with pytest.raises(MissingColumnsError, match="order_ts, gross_amount"):
        files.read_csv(spark, str(tmp_path / "orders.csv"), schemas.ORDERS)
    with pytest.raises(MissingColumnsError, match="category"):
        files.read_json_arrays(spark, str(tmp_path / "products.json"), schemas.PRODUCTS)


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,product_id,quantity\n1,2,3\n")
    (tmp_path / "b.csv").write_text("quantity,product_id,order_id\n3,2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        files.read_csv(spark, str(tmp_path), schemas.ORDER_ITEMS).collect()


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    publish_csv(spark.range(2), path)
    previous_folder = published_folder(spark, path)

    uncommitted_folders = []

    def write_and_interrupt(folder):
        uncommitted_folders.append(folder)
        files.write_csv(spark.range(9), folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        VersionedFolder(spark, path).commit(write_and_interrupt)
    assert published_folder(spark, path) == previous_folder
    assert publish_csv(spark.range(3), path).count() == 3
    assert VersionedFolder(spark, path).superseded() == [
        previous_folder,
        *uncommitted_folders,
    ]


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for label in ("a", "b", "a"):
        table.append(spark.range(2), label)
    assert table.read().count() == 4


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for step in range(8):
        table.upsert(
            spark.range(step, step + 3, 1, 1).selectExpr("id", f"{step} AS step"),
            f"step_{step}",
        )
        table.upsert(spark.range(99).selectExpr("id", "-1 AS step"), "step_0")
        expected.update(dict.fromkeys(range(step, step + 3), step))
        assert collect_by_key(table.read(), "id", "step") == expected
    assert len(table.current()) <= 4
    assert collect_by_key(table.read_matching(spark.range(4, 99, 4)), "id", "step") == {
        4: 4,
        8: 7,
    }


def test_small_batches_avoid_full_table_rewrites_and_scans(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(
        spark.range(200_000).selectExpr("id", "xxhash64(id) AS value"), "history"
    )
    (base_folder,) = table.current()
    for step in range(7):
        table.upsert(
            spark.range(step, step + 1, 1, 1).selectExpr("id", "0L AS value"),
            f"step_{step}",
        )
    assert table.current()[0] == base_folder and len(table.current()) <= 4
    pushed_filter = "PushedFilters: [Or(And(GreaterThanOrEqual(id,"
    assert pushed_filter in get_physical_plan(
        table.read_matching(spark.range(5, 200_000, 150_000))
    )


def test_metadata_io_stays_bounded_with_large_commit_log(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1), "first")
    commit_json = (tmp_path / "_commits" / "00000001.json").read_text()
    for version in range(2, 10_001):
        (tmp_path / "_commits" / f"{version:08d}.json").write_text(commit_json)

    accessed_paths = []
    original_locate = filesystem._locate
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda session, path: accessed_paths.append(path)
        or original_locate(session, path),
    )
    table.append(spark.range(1), "second")
    assert len(accessed_paths) < 120 and not {
        str(tmp_path),
        f"{tmp_path}/_commits",
        f"{tmp_path}/_labels",
    } & set(accessed_paths)
    assert (table.commit_count(), table.read().count()) == (10_001, 2)


def test_publish_exposes_one_complete_version_and_deletes_only_its_own_versions(
    spark, tmp_path
):
    def count_rows(path):
        return spark.read.csv(path, header=True, recursiveFileLookup=True).count()

    first_run = Publication(spark, str(tmp_path))
    second_run = Publication(spark, str(tmp_path))
    for row_count in (5, 3):
        assert first_run.publish({"table": spark.range(row_count)}) == {
            "table": f"{tmp_path}/table"
        }
    with pytest.raises(Exception, match="on purpose"):
        first_run.publish(
            {
                "table": spark.range(9),
                "other": spark.sql("SELECT string(raise_error('on purpose'))"),
            }
        )
    assert (count_rows(first_run.path("table")), first_run.leftovers()) == (3, [])

    second_run.publish({"table": spark.range(2)})
    assert [
        count_rows(path) for path in (second_run.path("table"), *second_run.leftovers())
    ] == [2, 3]


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session_lines = (
        f'{number},{number},7,"a ""quoted"", device"' for number in range(1000)
    )
    (tmp_path / "sessions.csv").write_text(
        "\n".join(["row_no,session_id,user_id,device_id", *session_lines])
    )
    (tmp_path / "refunds.csv").write_text(
        "order_id,refund_reason\n" + '1,"two\nlines"\n' * 1000
    )

    sessions_df = files.read_csv(
        session, str(tmp_path / "sessions.csv"), schemas.SESSIONS
    )
    refunds_df = files.read_csv(session, str(tmp_path / "refunds.csv"), schemas.REFUNDS)
    assert sessions_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert sessions_df.groupBy("device_id").count().collect() == [
        ('a "quoted", device', 1000)
    ]
    assert refunds_df.groupBy("refund_reason").count().collect() == [
        ("two\nlines", 1000)
    ]


def test_typed_timestamps_preserve_fractional_seconds(scattered):
    order_ts = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    string_df = make_dataframe(
        scattered, schemas.ORDERS, [{"order_id": 1, "order_ts": order_ts}]
    )
    typed_df = string_df.withColumn(
        "order_ts", string_df.order_ts.cast("timestamp_ntz")
    )
    assert (
        prepare_orders(Shop.from_frames({"shop_orders": typed_df}).orders)
        .first()
        .order_ts
        == order_ts
    )
    assert prepare_orders(string_df).first().order_ts is None


def test_null_sequence_numbers_are_assigned_to_first_batch(spark):
    batches = split_into_batches(
        spark.createDataFrame([(1,), (None,), (9,)], "row_no long"), "row_no", 2
    )
    assert [batch_df.count() for batch_df in batches.values()] == [2, 1]


def test_batches_cover_every_row_once_and_in_order(spark):
    row_numbers = [-(2**63), -5, 0, 7, 2**62, 2**63 - 1]
    batches = split_into_batches(
        spark.createDataFrame([(row_no,) for row_no in row_numbers], "row_no long"),
        "row_no",
        3,
    )
    assert len(batches) == 3
    assert [
        row_no
        for batch_df in batches.values()
        for (row_no,) in sorted(batch_df.collect())
    ] == row_numbers


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert scratch_path(spark, "test").startswith(str(tmp_path))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
