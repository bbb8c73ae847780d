"""Test reports at and near their thresholds, using synthetic data and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from cartwarden.behaviour.history import user_spend_anomalies
from cartwarden.controls.replay import control_cod_otp
from cartwarden.reports.patterns import rto_hotspots
from cartwarden.reports.quality import stated_net_mismatches
from cartwarden.reports.review import daily_review_worklist
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.shops import make_records, write_shop


def test_hotspot_requires_five_orders_and_twice_baseline_rto_rate(spark, tmp_path):
    """Eight of twenty shipments are returned to origin: four of five for one pincode, and all four for another."""
    pincodes = ["110001"] * 5 + ["302001"] * 4 + [None] * 11
    shop_dir = write_shop(
        tmp_path,
        orders=make_records("order_id shipping_pincode", *enumerate(pincodes)),
        payments=make_records(
            "payment_id order_id payment_method", *((n, n, "cod") for n in range(20))
        ),
        shipments=make_records(
            "shipment_id order_id shipment_status",
            *((n, n, "rto" if 1 <= n <= 8 else "delivered") for n in range(20))
        ),
    )
    assert_same_rows(
        rto_hotspots(spark, shop_dir).collect(), [("110001", 5, 4, 0.8, 2.0)]
    )


def test_cod_otp_applies_above_two_thousand_rupees(spark, tmp_path):
    rows = [
        (1, 2000, "400001"),
        (2, "2000.01", "400001"),
        (3, 3000, "400001"),
        (4, None, None),
        (5, 5000, None),
    ]
    shop_dir = write_shop(
        tmp_path,
        orders=make_records("order_id gross_amount shipping_pincode", *rows),
        payments=make_records(
            "payment_id order_id payment_method",
            *((n, n, "cod") for n in range(1, 5)),
            (5, 5, "card")
        ),
        shipments=make_records(
            "shipment_id order_id shipment_status",
            (1, 1, "rto"),
            (2, 2, "rto"),
            (3, 5, "rto"),
        ),
    )
    expected = [
        ("Tier 1", 2, Decimal("5000.01"), Decimal("2000.01"), 1, 1, 0.5),
        ("Tier 2/3", 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(control_cod_otp(spark, shop_dir).collect(), expected)


def test_stated_net_is_reconciled_to_two_decimals_on_first_row_per_order(
    spark, tmp_path
):
    rows = [
        (1, 100, None, "100.01"),
        (2, 50, 50, 40),
        (3, None, 5, 10),
        (4, 10, 1, 9),
        (4, 10, 1, 99),
        (5, 7, 0, None),
    ]
    shop_dir = write_shop(
        tmp_path,
        orders=make_records("order_id gross_amount discount_amount net_amount", *rows),
    )
    expected = [
        (1, Decimal("100.01"), 100, Decimal("0.01"), 1.0001),
        (2, 40, 0, 40, None),
    ]
    assert_same_rows(stated_net_mismatches(spark, shop_dir).collect(), expected)


def test_spend_anomaly_requires_abs_z_score_above_two_and_five_prior_orders(
    scattered, tmp_path
):
    """User 1's strictly earlier orders have a mean of 100 and a standard deviation of 10; user 2's have zero variance."""
    spending = [
        (1, day, amount) for day, amount in enumerate([90, 90, None, 100, 110, 110], 1)
    ]
    spending += [
        (1, 7, 120),
        (1, 7, 79),
        *((2, day, 50) for day in range(1, 6)),
        (2, 6, 999),
    ]
    rows = [
        (n, user_id, datetime(2024, 1, day), amount)
        for n, (user_id, day, amount) in enumerate(spending)
    ]
    shop_dir = write_shop(
        tmp_path, orders=make_records("order_id user_id order_ts gross_amount", *rows)
    )
    expected = [
        (6, 1, 5, 100.0, 2.0, False),
        (7, 1, 5, 100.0, -2.1, True),
        (13, 2, 5, 50.0, 0.0, False),
    ]
    assert_same_rows(user_spend_anomalies(scattered, shop_dir).collect(), expected)


def test_worklist_breaks_ties_by_amount_then_id_and_keeps_top_twenty(spark, tmp_path):
    amounts = {0: None, **dict.fromkeys(range(1, 21), 10), 21: 11}
    rows = [(n, datetime(2024, 1, 1, 12), amount) for n, amount in amounts.items()]
    shop_dir = write_shop(
        tmp_path,
        orders=make_records("order_id order_ts gross_amount", *rows, (22, None, 12)),
    )
    worklist = collect_by_key(
        daily_review_worklist(spark, shop_dir),
        "priority",
        "order_id",
        "order_date",
        "day_orders",
    )
    assert worklist == {
        priority: (n, date(2024, 1, 1), 22)
        for priority, n in enumerate([21, *range(1, 20)], 1)
    }
