"""Compare reports with hand-calculated results for a synthetic dataset of five orders.

order  account  placed                  net    signals                            score  outcome
1      1        Monday 1 January        70     30% discount, new, device, COD     50     returned
2      1        last second of Sunday   70.01  new, night, device, 3 failures     50     refund of 20
3      2        first second of Monday  20     60% discount, night, device, COD   45     not shipped
4      null     Tuesday 9 January       null   none                               0      refund with null amount
5      2        invalid timestamp       200    none                               0      returned
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from cartwarden.catalog import find_queries
from cartwarden.controls.replay import CONTROLS, recommend_controls
from cartwarden.reports.segments import DEEP_DIVE_DIMENSIONS
from cartwarden.rings.propagation import loss_risk_propagation
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.shops import make_records, write_shop

pytestmark = pytest.mark.slow

FIRST_WEEK = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)
NOON = datetime(2024, 1, 1, 12)
LAST_SECOND = datetime(2024, 1, 7, 23, 59, 59)

SHOP_TABLES = {
    "users": make_records("user_id user_created_ts", (1, NOON), (2, "2020-01-01")),
    "sessions": make_records(
        "session_id user_id device_id channel",
        *((n, n, "shared", "App") for n in (1, 2, 3, 4)),
        (5, 2, "own", None),
    ),
    "orders": make_records(
        "order_id user_id session_id order_ts coupon_id gross_amount discount_amount shipping_pincode",
        (1, 1, 1, NOON, "NEW", 100, 30, "400001"),
        (2, 1, 1, LAST_SECOND, "NEW", 100, "29.99", "302001"),
        (3, 2, 2, "2024-01-08 00:00:00", "NEW", 50, 30, "302001"),
        (4, None, 5, "2024-01-09 12:00:00", None, None, None, None),
        (5, 2, 5, "pending", "GHOST", 200, None, "400001"),
    ),
    "payments": make_records(
        "payment_id order_id payment_method payment_status",
        (1, 1, "cod", "success"),
        *((n, 2 if n < 5 else 3, "card", "failed") for n in range(2, 7)),
        (7, 3, "COD", "success"),
        (8, 5, None, "success"),
        (9, 99, "upi ", "FAILED"),
    ),
    "shipments": make_records(
        "shipment_id order_id shipment_status",
        (1, 1, "rto"),
        (2, 2, "delivered"),
        (3, 5, "RTO"),
    ),
    "refunds": make_records(
        "refund_id order_id refund_ts refund_amount",
        (1, 2, "2024-01-10", 20),
        (2, 4, None, None),
    ),
    "coupons": make_records(
        "coupon_id max_discount min_cart_value new_user_only start_date end_date",
        ("NEW", 30, 100, 1, "2024-01-01", "2024-01-07"),
    ),
    "parcel_scans": make_records(
        "shipment_id scan_ts scan_type",
        (1, "2024-01-03", "delivered"),
        (1, LAST_SECOND, "Returned"),
    ),
    "order_reviews": make_records(
        "review_id order_id queued_ts decided_ts verdict",
        (1, 1, "2024-01-01 13:00", "2024-01-02 13:00", "genuine"),
        (1, 1, "2024-01-01 13:00", None, None),
        (2, 1, "2024-01-02 09:00", "2024-01-03 09:00", "FRAUD"),
        (3, 2, "2024-01-02 12:00", "2024-01-02 13:00", "genuine"),
        (4, 99, "2024-01-03 12:00", None, None),
    ),
    "experiment_arms": make_records(
        "experiment user_id arm start_date end_date",
        *(
            (
                "cod_otp",
                n,
                "control" if n > 1 else "treatment",
                "2024-01-01",
                "2024-01-07",
            )
            for n in (1, 2, 3)
        ),
    ),
    "support_tickets": make_records(
        "ticket_id user_id order_id opened_ts topic",
        (1, None, 1, LAST_SECOND, "Payment"),
        (2, 2, None, NOON, "refund"),
        (3, 2, None, "2024-01-08", "payment"),
    ),
}

EXPECTED = {
    "fact_user_risk_weekly": [
        (
            1,
            FIRST_WEEK,
            2,
            Decimal("140.01"),
            1,
            20,
            Decimal("59.99"),
            2,
            0.29995,
            1,
            3,
            50.0,
            1,
        ),
        (2, SECOND_WEEK, 1, 20, 0, 0, 30, 1, 0.6, 1, 2, 45.0, 0),
    ],
    "weekly_risk_trends": [
        (FIRST_WEEK, 2, 1, 0.5, 0.5, 1, 2, 3, 50.0),
        (SECOND_WEEK, 2, 1, 0.5, None, 1, 1, 2, 22.5),
    ],
    "fraud_pattern_summary": [
        ("High discount + new users", 1, 70, "Tier 1"),
        ("Multiple payment failures", 1, Decimal("70.01"), "Tier 2/3"),
        ("COD orders", 2, 90, "Tier 1"),
        ("Device reuse cluster", 3, Decimal("160.01"), "Tier 2/3"),
    ],
    "pattern_tier_distribution": [
        ("High discount + new users", "Tier 1", 1, 1.0, 0.4),
        ("Multiple payment failures", "Tier 2/3", 1, 1.0, 0.6),
        ("COD orders", "Tier 1", 1, 0.5, 0.4),
        ("COD orders", "Tier 2/3", 1, 0.5, 0.6),
        ("Device reuse cluster", "Tier 1", 1, 1 / 3, 0.4),
        ("Device reuse cluster", "Tier 2/3", 2, 2 / 3, 0.6),
    ],
    "segment_rankings": [
        ("net_amount", "shipping_city_tier", "Tier 1", 1, 2, 270, 25.0),
        (
            "net_amount",
            "shipping_city_tier",
            "Tier 2/3",
            2,
            3,
            Decimal("90.01"),
            95 / 3,
        ),
        ("net_amount", "new_user_flag", "0", 1, 3, 220, 15.0),
        ("net_amount", "new_user_flag", "1", 2, 2, Decimal("140.01"), 50.0),
        ("net_amount", "cod_flag", "0", 1, 3, Decimal("270.01"), 50 / 3),
        ("net_amount", "cod_flag", "1", 2, 2, 90, 47.5),
        (
            "avg_risk_score",
            "shipping_city_tier",
            "Tier 2/3",
            1,
            3,
            Decimal("90.01"),
            95 / 3,
        ),
        ("avg_risk_score", "shipping_city_tier", "Tier 1", 2, 2, 270, 25.0),
        ("avg_risk_score", "new_user_flag", "1", 1, 2, Decimal("140.01"), 50.0),
        ("avg_risk_score", "new_user_flag", "0", 2, 3, 220, 15.0),
    ],
    "segment_deep_dive": [
        ("channel", "app", 3, Decimal("70.01"), 145 / 3, 1, 3),
        ("new_user_flag", "1", 2, Decimal("70.01"), 50.0, 2, 1),
        ("payment_method", "card", 1, Decimal("70.01"), 50.0, 3, 2),
        ("shipping_city_tier", "Tier 2/3", 3, Decimal("70.01"), 95 / 3, 4, 5),
        ("new_user_flag", "0", 3, 0, 15.0, 5, 7),
        ("payment_method", "cod", 2, 0, 47.5, 6, 4),
        ("payment_method", "unknown", 1, 0, 0.0, 7, 8),
        ("shipping_city_tier", "Tier 1", 2, 0, 25.0, 8, 6),
    ],
    "coupon_risk_ranking": [
        ("NEW", 3, 1, 1 / 3, 2, Decimal("89.99"), 90, 1),
        ("GHOST", 1, 0, 0.0, 0, 0, 200, 2),
    ],
    "cod_rto_rate": [(FIRST_WEEK, 2, 1, 0.5, 1, 1, 1.0)],
    "new_user_loss_share": [
        ("new", 2, 2, 90, 1.0, 0.4, 9 / 29),
        ("returning", 3, 2, 200, 2 / 3, 0.6, 20 / 29),
    ],
    "order_kpis_by_period": [
        ("week", "2024-01-01", 2, 0.5, 20, 1.0, 0.29995, 1.0, 0.5, 70.005),
        ("week", "2024-01-08", 2, 0.5, 0, 0.5, 0.3, 0.0, 0.5, 20.0),
        ("month", "2024-01", 4, 0.5, 20, 0.75, 1.1999 / 4, 0.5, 0.5, 160.01 / 3),
        ("all", "all", 5, 0.4, 20, 0.8, 1.1999 / 5, 0.4, 0.4, 360.01 / 4),
    ],
    "payment_failure_by_method": [
        ("cod", 2, 0, 0.0, 2, 47.5),
        ("card", 5, 5, 1.0, 2, 47.5),
        ("unknown", 1, 0, 0.0, 1, 0.0),
        ("upi ", 1, 1, 1.0, 0, None),
    ],
    "payment_failure_by_session": [
        (1, 2, 4, 3, 0.75, 2, 1.0),
        (2, 1, 3, 2, 2 / 3, 2, 2 / 3),
        (5, 1, 1, 0, 0.0, 1, 0.0),
    ],
    "payment_failure_by_order": [
        (1, 1, 0, 0.0, True, 0, 50),
        (2, 3, 3, 1.0, False, None, 50),
        (3, 3, 2, 2 / 3, True, 2, 45),
        (5, 1, 0, 0.0, True, 0, 0),
    ],
    "coupon_rule_violations": [
        (3, "NEW", 30, False, True, True, True, False, False),
        (5, "GHOST", 0, True, False, False, False, False, False),
    ],
    "multi_account_coupon_abuse": [
        ("shared", "NEW", 2, 3, Decimal("89.99"), 2, datetime(2020, 1, 1), NOON)
    ],
    "control_coupon_cap": [(3, "NEW", 3, 2, 30, 20, 0)],
    "account_refund_history": [(1, 0, 0, None), (2, 1, 0, 0.0), (3, 0, 0, None)],
    "return_history_at_checkout": [
        (1, 0, 0, None, 0, 0, None),
        (2, 1, 0, 0.0, 0, 0, None),
        (3, 0, 0, None, 0, 0, None),
        (4, None, None, None, None, None, None),
    ],
    "loss_maturity_forecast": [
        *((FIRST_WEEK, lag, 2, None if lag else 1, 1.0) for lag in range(9)),
        *((SECOND_WEEK, lag, 2, None, None) for lag in range(9)),
    ],
    "review_backlog_daily": [
        (date(2024, 1, 1), 1, 0, 1, 1, 70, None, 0),
        (date(2024, 1, 2), 2, 2, 1, 1, 70, 12.5, 40),
        (date(2024, 1, 3), 1, 1, 1, 0, 0, 24.0, 20),
    ],
    "confirmed_fraud_precision": [
        ("first", "High", 2, 2, 1, 0.5, 1, 0, 1, 70),
        ("first", "Medium", 1, 0, 0, None, 0, 0, 0, 0),
        ("first", "Low", 2, 0, 0, None, 0, 0, 0, 0),
        ("second", "High", 2, 2, 1, 0.5, 1, 0, 1, 70),
        ("second", "Medium", 0, 0, 0, None, 0, 0, 0, 0),
        ("second", "Low", 3, 0, 0, None, 0, 0, 0, 0),
    ],
    "experiment_complaint_guardrails": [
        ("cod_otp", "control", 2, 1, 0, 1, 1.0, None),
        ("cod_otp", "treatment", 1, 1, 1, 1, 2.0, None),
    ],
    "score_threshold_curve": [
        (0, 5, 4, 290, 100, 0.8, 1.0, 1.0),
        *((threshold, 3, 2, 90, 60, 2 / 3, 0.5, 1.0) for threshold in range(5, 50, 5)),
        (50, 2, 2, 90, 40, 1.0, 0.5, 0.0),
        *((threshold, 0, 0, 0, 0, None, 0.0, 0.0) for threshold in range(55, 110, 5)),
    ],
    "monthly_loss_prevented": [
        (FIRST_WEEK, Decimal("70.01"), Decimal("140.01"), 56, 2, 40, 16)
    ],
    "device_reuse_frequency": [(1, 1, 1, 2), (4, 1, 4, 3)],
    "control_hold_high_risk": [
        ("2024-01-01", 2, Decimal("140.01"), 90, 0, 1.0, 1.0),
        ("2024-01-08", 0, 0, 0, 0, 0.0, None),
        ("missing", 0, 0, 0, 0, 0.0, 0.0),
    ],
    "point_in_time_reuse": [
        (1, 0, 1, 1),
        (2, 0, 1, 1),
        (3, 0, 2, 1),
        (4, 0, None, None),
    ],
    "spike_weeks": [
        (FIRST_WEEK, "refund_rate", 0.5, 0.0, False),
        (SECOND_WEEK, "refund_rate", 0.5, 0.0, False),
        (FIRST_WEEK, "rto_rate", 0.5, 0.0, False),
        (FIRST_WEEK, "coupon_rate", 1.0, 0.5**0.5, False),
        (SECOND_WEEK, "coupon_rate", 0.5, -(0.5**0.5), False),
        (FIRST_WEEK, "failures_per_order", 1.5, 0.5**0.5, False),
        (SECOND_WEEK, "failures_per_order", 1.0, -(0.5**0.5), False),
    ],
    "label_spelling_audit": [
        ("shop_sessions", "channel", "App", "app", 4, 1.0, True),
        ("shop_payments", "payment_method", "COD", "cod", 1, 0.5, True),
        ("shop_payments", "payment_method", "cod", "cod", 1, 0.5, False),
        ("shop_payments", "payment_method", "card", "card", 5, 1.0, True),
        ("shop_payments", "payment_method", "upi ", "upi", 1, 1.0, True),
        ("shop_payments", "payment_status", "success", "success", 3, 1.0, True),
        ("shop_payments", "payment_status", "failed", "failed", 5, 5 / 6, True),
        ("shop_payments", "payment_status", "FAILED", "failed", 1, 1 / 6, False),
        ("shop_shipments", "shipment_status", "RTO", "rto", 1, 0.5, True),
        ("shop_shipments", "shipment_status", "rto", "rto", 1, 0.5, False),
        ("shop_shipments", "shipment_status", "delivered", "delivered", 1, 1.0, True),
    ],
    "orphan_reference_check": [
        ("shop_sessions", "user_id", 5, 0, 2, 2),
        ("shop_orders", "user_id", 5, 1, 0, 0),
        ("shop_orders", "session_id", 5, 0, 0, 0),
        ("shop_orders", "coupon_id", 5, 1, 1, 1),
        ("shop_order_items", "product_id", 0, 0, 0, 0),
        ("shop_order_items", "order_id", 0, 0, 0, 0),
        ("shop_payments", "order_id", 9, 0, 1, 1),
        ("shop_shipments", "order_id", 3, 0, 0, 0),
        ("shop_refunds", "order_id", 2, 0, 0, 0),
    ],
    "fraud_rings": [(1, 2, 4, 4, 3, Decimal("360.01"), 290)],
    "investigation_case_files": [
        (1, 1, NOON, "order", 1, 1, True),
        (1, 2, LAST_SECOND, "order", 2, 2, True),
        (1, 3, datetime(2024, 1, 10), "refund", 1, 2, True),
        (1, 4, None, "session", 1, None, False),
        *((1, 3 + n, None, "payment_failed", n, 2, True) for n in (2, 3, 4)),
        *((1, 7 + n, None, "shipment", n, n, True) for n in (1, 2)),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    shop_dir = write_shop(tmp_path_factory.mktemp("five-orders"), **SHOP_TABLES)
    queries = find_queries()
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda name: queries[name](spark, shop_dir).collect(), name
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_risk_propagates_only_between_accounts_sharing_a_device(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        sessions=make_records(
            "session_id user_id device_id",
            (1, 1, "a"),
            (2, 2, "a"),
            (3, 3, "A"),
            (4, 4, None),
        ),
        orders=make_records("order_id user_id", (1, 1), (2, 3), (3, 3), (4, 4)),
        refunds=make_records("refund_id order_id", (1, 1), (2, 2), (3, 4)),
    )
    assert sorted(loss_risk_propagation(spark, shop_dir).collect()) == [
        (1, 1, 0.75),
        (2, 0, 0.25),
        (3, 0.5, 0.5),
    ]


def test_control_recommendations_ignore_small_segments_and_single_order_outliers(spark):
    column_exprs = {
        **dict.fromkeys(DEEP_DIVE_DIMENSIONS, "NULL"),
        **dict.fromkeys(CONTROLS, "0"),
        "payment_method": "CASE WHEN id < 3 THEN 'card ' WHEN id < 300 THEN 'cod' ELSE 'upi' END",
        "risk_score": "CASE WHEN id < 3 THEN 80 WHEN id < 300 THEN 40 ELSE 10 END",
        "cod_otp": "int(id BETWEEN 10 AND 200)",
        "coupon_cap": "int(id = 5)",
        "net_amount": "IF(id = 5, 900, 100)",
        "loss_amount": "IF(id = 5, 900, 100)",
        "loss_flag": "1",
        "refund_flag": "int(id < 300)",
    }
    orders_df = spark.range(1000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    assert collect_by_key(
        recommend_controls(orders_df, top=1), "segment", "control"
    ) == {"cod": "cod_otp"}
