"""Test streaming jobs with out-of-order batches, duplicate events, interruptions and batch replays."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartwarden.sources.schemas import ORDERS
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop
from cartwarden.streaming.orders import CheckoutScoring, OrderIngest, OutcomeTracker
from cartwarden.streaming.payments import BlockAlerts, FailureRateMonitor
from cartwarden.streaming.sessions import ConversionMonitor, DeviceAlerts
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.shops import make_dataframe, write_shop
from tests.support.stops import stop_before_commit

pytestmark = pytest.mark.slow


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a job factory that reuses this test's input and output folders to simulate restarts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    folders = (f"{tmp_path}/in", f"{tmp_path}/out")
    return lambda job_class, data_dir: job_class(
        session, *folders, Shop.from_parquet(session, data_dir)
    )


def send_batch(job, **rows_by_table):
    """Deliver and process one batch, given lists of row dicts keyed by table name without the ``shop_`` prefix."""
    for table in job.streamed:
        job.deliver(
            table,
            make_dataframe(
                job.spark,
                table,
                rows_by_table.get(table.name.removeprefix("shop_"), []),
            ),
        )
    job.catch_up()


@pytest.mark.parametrize(
    ("kind", "last_table", "definition"),
    [
        (OrderIngest, "orders", "stream_order_ingest"),
        (CheckoutScoring, "scores", "stream_checkout_scoring"),
        (OutcomeTracker, "outcomes", "stream_outcome_upsert"),
        (FailureRateMonitor, "windows", "stream_payment_failure_windows"),
        (BlockAlerts, "accounts", "stream_payment_block_alerts"),
        (DeviceAlerts, "alerts", "stream_device_reuse_alerts"),
        (ConversionMonitor, "days", "stream_conversion_monitor"),
    ],
)
def test_results_are_unaffected_by_restarts_and_batch_order(
    new_job, awkward_dir, tmp_path, kind, last_table, definition
):
    def deliver_batch(batch_index):
        job = new_job(kind, awkward_dir)
        for table in job.streamed:
            df = materialize(
                job.shop.table(table).withColumn(
                    "position", F.monotonically_increasing_id()
                )
            )
            job.deliver(
                table,
                df.filter(f"position * 3 div {df.count()} = {batch_index}").drop(
                    "position"
                ),
            )
        return job

    first, second, last = (0, 1, 2) if kind is BlockAlerts else (2, 0, 1)
    deliver_batch(first).catch_up()

    # Delete the checkpoint commit so Spark treats the first batch as interrupted just after writing its tables.
    for commit_file in (tmp_path / "out/_checkpoint/commits").iterdir():
        commit_file.unlink()
    job = deliver_batch(second)
    with stop_before_commit(last_table):
        job.catch_up()
    new_job(kind, awkward_dir).catch_up()

    job = deliver_batch(last)
    job.catch_up()
    assert_matches_sql(job.result(), definition, awkward_dir)


def test_running_job_respects_max_files_per_batch(new_job, empty_dir):
    job = new_job(OrderIngest, empty_dir)
    job.max_files_per_batch = 1
    for row_no in (5, 2):
        job.deliver(
            ORDERS,
            make_dataframe(job.spark, ORDERS, [{"row_no": row_no, "order_id": 1}]),
        )
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1]
    assert collect_by_key(
        job.result(), "order_id", "first_row_no", "times_received"
    ) == {1: (2, 2)}


def test_consecutive_failure_count_spans_batches_and_ignores_duplicates(
    new_job, tmp_path
):
    orders = [{"order_id": 1, "user_id": 7}, {"order_id": 2, "user_id": 7}]
    job = new_job(BlockAlerts, write_shop(tmp_path / "shop", orders=orders))

    def make_payment(row_no, status="failed", duplicate_of=None):
        payment_id = duplicate_of or row_no
        return {
            "row_no": row_no,
            "payment_id": payment_id,
            "order_id": 1 + payment_id % 2,
            "payment_status": status,
        }

    send_batch(job, payments=[make_payment(1, "success"), make_payment(2)])
    send_batch(
        job,
        payments=[
            make_payment(3, "success", duplicate_of=1),
            make_payment(4, duplicate_of=2),
            make_payment(5),
        ],
    )
    assert job.result().isEmpty()
    send_batch(job, payments=[make_payment(6), make_payment(7)])
    send_batch(
        job,
        payments=[
            make_payment(8),
            make_payment(9),
            make_payment(10, None),
            make_payment(11),
            make_payment(12),
            make_payment(13),
        ],
    )
    assert collect_by_key(job.result(), "row_no", "run_start_row_no", "alert_no") == {
        6: (2, 1),
        13: (11, 2),
    }


def test_late_arriving_session_moves_alert_timestamp_earlier(new_job, empty_dir):
    def make_session(user_id, hour):
        return {
            "session_id": hour,
            "user_id": user_id,
            "device_id": "d",
            "session_ts": datetime(2024, 1, 1, hour),
        }

    job = new_job(DeviceAlerts, empty_dir)
    send_batch(
        job,
        sessions=[
            make_session(1, 10),
            make_session(2, 11),
            make_session(3, 12),
            make_session(4, 13),
        ],
    )
    assert job.result().first().alert_ts.hour == 13
    send_batch(job, sessions=[make_session(4, 9)])
    assert job.result().collect() == [
        ("d", 4, datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13))
    ]


def test_conversion_after_midnight_is_attributed_to_session_date(new_job, empty_dir):
    job = new_job(ConversionMonitor, empty_dir)
    send_batch(
        job,
        sessions=[
            {"session_id": session_id, "session_ts": "2024-01-01 23:30:00"}
            for session_id in (1, 2)
        ],
    )
    order_at_window_end = {
        "order_id": 1,
        "session_id": 1,
        "order_ts": "2024-01-02 00:30:00",
    }
    order_after_window = {
        "order_id": 2,
        "session_id": 2,
        "order_ts": "2024-01-02 00:30:01",
    }
    send_batch(job, orders=[order_at_window_end, order_after_window])
    assert job.result().collect() == [(date(2024, 1, 1), 2, 1, 0.5, 1)]


def test_refunds_override_rto_loss_and_are_deduplicated(new_job, tmp_path):
    job = new_job(
        OutcomeTracker,
        write_shop(tmp_path / "shop", orders=[{"order_id": 1, "gross_amount": 100}]),
    )
    refund = {"refund_id": 1, "order_id": 1, "refund_amount": 30}
    send_batch(
        job, shipments=[{"shipment_id": 1, "order_id": 1, "shipment_status": "RTO"}]
    )
    assert job.result().first().loss_amount == 100
    send_batch(
        job,
        refunds=[refund],
        shipments=[{"shipment_id": 1, "order_id": 1, "shipment_status": "delivered"}],
    )
    send_batch(
        job, refunds=[refund, {**refund, "refund_id": 2}, {**refund, "order_id": 9}]
    )
    assert job.result().collect() == [(1, 1, 1, 1, 60, 1, 60)]


def test_streaming_preserves_typed_timestamps(new_job, empty_dir):
    job = new_job(OrderIngest, empty_dir)
    order_ts = datetime(2024, 1, 1, 12, 0, 0, 500)
    orders_df = make_dataframe(
        job.spark, ORDERS, [{"order_id": 1, "order_ts": order_ts}]
    )
    job.deliver(
        ORDERS,
        orders_df.withColumn("order_ts", F.col("order_ts").cast("timestamp_ntz")),
    )
    job.catch_up()
    assert job.result().first().order_ts == order_ts
