"""Generate a small synthetic shop dataset with frequent edge cases and data quality problems.

Keys are skewed: one account, device, pincode, session and order each cover about a third of their rows.
Timestamps include ties, boundary values and times in the daylight saving gap. Duplicate keys have conflicting values.
"""

import random
from datetime import datetime, timedelta

from cartwarden.controls.experiments import TRIALS

_BASE_TIMESTAMPS = (
    datetime(2024, 1, 28, 23),
    datetime(2024, 1, 31, 23),
    datetime(2024, 2, 8, 5),
    datetime(2024, 3, 10, 2),
)
_OFFSET_SECONDS = (0, 0, 1, 599, 600, 1199, 1800, 3599, 3600, 3601, 86399, 86400, 86401)
_INVALID_TIMESTAMPS = (
    "",
    "pending",
    "2024-02-30 10:00:00",
    "2024-02-01 24:00:00",
    "2024-02-01T10:00:00",
    "2024-2-1 10:00:00",
    "2024-02-01",
    " 2024-02-01 10:00:00",
    "2024-02-01 10:00:00\n",
    "2024-02-01 10:00:00.5",
    "0000-01-01 00:00:00",
)
_EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "पार्सल 📦",
    "x" * 3000,
)
_AMOUNTS = (
    "0",
    "0.01",
    "-40",
    "100",
    "100",
    "299.99",
    "300",
    "1000",
    "2000",
    "2000.01",
    "2300",
    "45999.5",
)
_COUPONS = (
    "NEW",
    "NEW",
    "NEW",
    "TOYS",
    "DATED",
    "new",
    " NEW",
    "",
    "GHOST",
    "NO_COUPON",
    None,
    None,
)
_PINCODES = (
    "400001",
    "400001",
    "400001",
    "400001",
    "302001",
    "302001",
    "110002",
    "011000",
    "",
    " 400001",
    "5600,1",
)


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def key(self, num_ids):
        """Return hot key 1 a third of the time, otherwise a random id that may be null or have no parent row."""
        return 1 if self.random() < 1 / 3 else self.maybe(range(1, num_ids + 3))

    def time(self):
        return self.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS)
        )

    def exact_time(self):
        return self.maybe([self.time(), self.time() - timedelta(microseconds=1)])

    def time_text(self):
        return (
            self.maybe(_INVALID_TIMESTAMPS)
            if self.random() < 0.15
            else str(self.time())
        )

    def table(self, ids, make_row):
        """Return shuffled rows: one per id, plus about 10% repeated ids with new values and 10% exact duplicates."""
        ids = list(ids)
        rows = [make_row(key) for key in ids + self.sample(ids, len(ids) // 10 + 1)]
        rows += self.sample(rows, len(rows) // 10 + 1)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(
    seed=7, num_users=40, num_sessions=300, num_orders=240, num_products=8
):
    """Return rows for every raw table, in the format expected by :func:`tests.support.shops.write_shop`."""
    rng = _RandomDataGenerator(seed)
    devices = [*(f"d{i}" for i in range(110)), *_EDGE_CASE_STRINGS, "D1"]

    def make_user(key):
        signup_ts = rng.time() - timedelta(
            days=rng.choice((0, 7, 8, 400)), microseconds=rng.choice((0, 1))
        )
        return {
            "user_id": key,
            "user_created_ts": rng.maybe([signup_ts]),
            "home_pincode": rng.maybe(_PINCODES),
        }

    def make_session(key):
        return {
            "session_id": key,
            "user_id": rng.key(num_users),
            "device_id": "stock" if rng.random() < 1 / 3 else rng.maybe(devices),
            "session_ts": rng.time_text(),
            "channel": rng.maybe(("app", "App", " app", "ÉMAIL", "missing", "")),
        }

    def make_order(key):
        return {
            "order_id": key,
            "user_id": rng.key(num_users),
            "session_id": rng.key(num_sessions),
            "order_ts": rng.time_text(),
            "coupon_id": rng.choice(_COUPONS),
            "gross_amount": rng.maybe(_AMOUNTS),
            "discount_amount": rng.maybe(("0", "0", "0", "12.5", "30", "300", "-300")),
            "net_amount": rng.maybe(_AMOUNTS),
            "shipping_pincode": rng.maybe(_PINCODES),
        }

    def make_order_item(_):
        return {
            "order_id": rng.key(num_orders),
            "product_id": rng.key(num_products),
            "quantity": rng.maybe((1, 1, 2, 3, 0, -1, 40)),
            "unit_price": rng.maybe(("10", "99")),
        }

    def make_payment(key):
        return {
            "payment_id": key,
            "order_id": rng.key(num_orders),
            "payment_ts": rng.exact_time(),
            "payment_method": rng.maybe(
                ("card", "card", "CARD", "cod", "cod", "COD", "cod ", "upi", "all")
            ),
            "payment_status": rng.maybe(
                (
                    "failed",
                    "failed",
                    "failed",
                    "FAILED",
                    " failed",
                    "success",
                    "pending",
                )
            ),
        }

    def make_shipment(key):
        return {
            "shipment_id": key,
            "order_id": rng.key(num_orders),
            "shipment_ts": rng.time_text(),
            "shipment_status": rng.maybe(
                ("delivered", "delivered", "delivered", "lost", "rto", "RTO", "rto ")
            ),
            "shipping_city": rng.maybe(("Nuvé, East", "NUVÉ, EAST", " Ārnu")),
            "shipping_pincode": rng.maybe(_PINCODES),
        }

    def make_refund(key):
        return {
            "refund_id": key,
            "order_id": rng.key(num_orders),
            "refund_ts": rng.exact_time(),
            "refund_amount": rng.maybe(_AMOUNTS),
            "refund_reason": rng.maybe(_EDGE_CASE_STRINGS),
            "refund_status": rng.maybe(("approved", "APPROVED", "rejected")),
        }

    def make_coupon(key):
        return {
            "coupon_id": key,
            "coupon_type": rng.maybe(("PCT", "FLAT")),
            "discount_value": rng.maybe(("0.3", "300")),
            "max_discount": rng.choice(("30", None)),
            "min_cart_value": rng.choice(("300", None)),
            "new_user_only": int(key == "NEW"),
            "allowed_category": "Toys, Games" if key == "TOYS" else None,
            "start_date": rng.choice(("2024-01-29", None)),
            "end_date": rng.choice(("2024-02-08", None)),
        }

    def make_product(key):
        category = rng.maybe(("Toys, Games", "toys, games", "Éclair", "Zinc", ""))
        return {
            "product_id": key,
            "category": category,
            "description": rng.maybe(_EDGE_CASE_STRINGS),
        }

    def make_arm_assignment(key):
        return {
            "experiment": key[0],
            "user_id": key[1],
            "arm": rng.maybe(
                ("control", "treatment", "Control", "TREATMENT", "control ")
            ),
            "start_date": rng.maybe(("2024-01-29",)),
            "end_date": rng.maybe(("2024-02-08", "2024-03-10")),
        }

    def make_scan(_):
        scan_type = rng.maybe(
            ("attempted", "delivered", "DELIVERED", "returned", "Returned", "returned ")
        )
        return {
            "shipment_id": rng.key(2 * num_orders),
            "scan_ts": rng.exact_time(),
            "scan_type": scan_type,
        }

    def make_review(key):
        return {
            "review_id": key,
            "order_id": rng.key(num_orders),
            "queued_ts": rng.exact_time(),
            "decided_ts": rng.choice((None, rng.exact_time(), rng.exact_time())),
            "verdict": rng.maybe(("fraud", "FRAUD", "genuine", "genuine ", "unsure")),
        }

    def make_ticket(key):
        return {
            "ticket_id": key,
            "user_id": rng.choice((None, rng.key(num_users))),
            "order_id": rng.key(num_orders),
            "opened_ts": rng.exact_time(),
            "topic": rng.maybe(("payment", "Payment", " payment", "refund")),
        }

    return {
        "users": rng.table(range(1, num_users + 1), make_user),
        "sessions": rng.table([*range(1, num_sessions + 1), *[1] * 30], make_session),
        "orders": rng.table(range(1, num_orders + 1), make_order),
        "order_items": rng.table(range(3 * num_orders), make_order_item),
        "payments": rng.table(range(4 * num_orders), make_payment),
        "shipments": rng.table(range(2 * num_orders), make_shipment),
        "refunds": rng.table(range(num_orders // 3), make_refund),
        "coupons": rng.table(("NEW", "TOYS", "DATED", "UNUSED"), make_coupon),
        "products": rng.table(range(1, num_products + 1), make_product),
        "experiment_arms": rng.table(
            [(name, key) for name in TRIALS for key in range(1, num_users + 1)],
            make_arm_assignment,
        ),
        "order_export_lines": _generate_export_lines(rng, num_orders),
        "parcel_scans": rng.table(range(3 * num_orders), make_scan),
        "order_reviews": rng.table(range(2 * num_orders), make_review),
        "support_tickets": rng.table(range(num_orders), make_ticket),
    }


def _generate_export_lines(rng, num_orders):
    field_generators = {
        "order_id": lambda: rng.choice(
            (rng.key(num_orders + 40), rng.key(num_orders + 40), "007", "-1", "1" * 19)
        ),
        "order_ts": rng.time_text,
        "coupon_id": lambda: rng.choice(
            ("NEW", '"A,""B"""', '""', " x", None, None, 'stray"quote')
        ),
        "gross_amount": lambda: rng.maybe((*_AMOUNTS, '"12.50"', "1.234", "1e3")),
        "order_amount": lambda: rng.maybe(_AMOUNTS),
        "note": lambda: '"' + 'long, ""quoted"" ' * 2000 + '"',
    }
    headers = (
        "order_id,user_id,session_id,order_ts,coupon_id,gross_amount,discount_amount,shipping_pincode",
        "order_ts,order_id,shipping_pincode,order_amount,coupon_id,session_id,user_id",
        '"order_id",user_id,session_id,note,order_ts,coupon_id,order_amount,gross_amount,shipping_pincode,user_id',
        "order_id,user_id,session_id,order_ts,coupon_id,total,shipping_pincode",
        'order_id,user_id,session_id,order_ts,coupon_id,gross_amount,shipping_pincode,"open',
    )
    lines = []
    for file_index, header in enumerate(headers):
        for _ in range(50):
            fields = [
                field_generators.get(name.strip('"'), lambda: rng.key(30))()
                for name in header.split(",")
            ]
            line = ",".join("" if field is None else str(field) for field in fields)
            text = (
                line
                if rng.random() < 0.85
                else rng.choice(("", header, line[:-9], f"{line},extra"))
            )
            lines.append({"file_name": f"{file_index}.csv", "line_text": text})
    rng.shuffle(lines)
    return [
        *(
            {"file_name": f"{file_index}.csv", "line_text": header}
            for file_index, header in enumerate(headers)
        ),
        *lines,
    ]
