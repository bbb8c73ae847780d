"""Raw table definitions: columns, grain and tolerated schema drift."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_NO = "row_no"
"""A row's position in its source, used to order versions of the same record."""

MONEY = "decimal(18,2)"

ID_COLUMNS = frozenset(
    {
        "user_id",
        "session_id",
        "order_id",
        "product_id",
        "payment_id",
        "shipment_id",
        "refund_id",
    }
)
"""ID columns that are numeric by default, but strings in some shops."""

TIME_COLUMNS = frozenset(
    {
        "user_created_ts",
        "session_ts",
        "order_ts",
        "payment_ts",
        "shipment_ts",
        "refund_ts",
    }
)

_ABSENT_METADATA_KEY = "absent_from_source"


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns and has no accepted alias for them."""


@dataclass(frozen=True)
class Table:
    """A table's schema definition.

    Attributes:
        columns: Spark SQL type of each column, in order.
        key: Columns that should uniquely identify a row; raw data may violate this.
        optional: Columns that are read as null when missing from the source.
        stand_ins: Maps a column to an alias that is accepted when the column itself is missing.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def type_of(self, column: str, text_ids: bool = False) -> str:
        """Return the type to read a source column as; undeclared columns default to string."""
        if text_ids and column in ID_COLUMNS:
            return "string"
        canonical_name = {alias: name for name, alias in self.stand_ins.items()}.get(
            column, column
        )
        return self.columns.get(canonical_name, "string")

    def with_times_of(self, source_dtypes: Mapping[str, str]) -> "Table":
        """Return a copy that uses ``timestamp_ntz`` for time columns the source stores as timestamps or dates."""
        time_columns = TIME_COLUMNS.intersection(self.columns, source_dtypes)
        typed_columns = (
            name
            for name in time_columns
            if source_dtypes[name].startswith(("timestamp", "date"))
        )
        return replace(
            self,
            columns={**self.columns, **dict.fromkeys(typed_columns, "timestamp_ntz")},
        )

    def require(self, present: Collection[str]) -> None:
        """Raise :class:`MissingColumnsError` unless every required column, or its alias, is in ``present``."""
        missing = [
            column
            for column in self.columns
            if column not in present
            and column not in self.optional
            and self.stand_ins.get(column) not in present
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with every declared column present and cast to its declared type.

        Undeclared columns are kept, since they may be all that distinguishes two rows. String IDs remain strings,
        and timestamp or date columns are not cast back to strings.
        """
        if df.dtypes == list(self.columns.items()):
            return df
        source_dtypes = dict(df.dtypes)
        self.require(source_dtypes)
        source_columns = {
            column: next(
                (
                    name
                    for name in (column, self.stand_ins.get(column))
                    if name in source_dtypes
                ),
                None,
            )
            for column in self.columns
        }

        def conform_column(column: str, source: str | None) -> Column:
            if source is None:
                return (
                    F.lit(None)
                    .cast(self.columns[column])
                    .alias(column, metadata={_ABSENT_METADATA_KEY: True})
                )
            dtype = self.with_times_of(source_dtypes).type_of(
                column, text_ids=source_dtypes[source] == "string"
            )
            return (
                F.col(source)
                .cast(dtype)
                .alias(column, metadata=df.schema[source].metadata)
            )

        extra_columns = (
            quoted(name)
            for name in source_dtypes
            if name not in source_columns.values()
        )
        return df.select(
            *starmap(conform_column, source_columns.items()), *extra_columns
        )

    def undeclared(self, df: DataFrame) -> list[str]:
        """Return the names of the columns in ``df`` that are not in the declared schema."""
        return [name for name in df.columns if name not in self.columns]


def is_absent(df: DataFrame, column: str) -> bool:
    """Return whether an optional column was filled with nulls because it is missing from the source."""
    return _ABSENT_METADATA_KEY in df.schema[column].metadata


def quoted(name: str) -> str:
    """Escape a source column name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


USERS = Table(
    "shop_users",
    {
        ROW_NO: "bigint",
        "user_id": "bigint",
        "user_created_ts": "timestamp_ntz",
        "home_pincode": "string",
    },
    key=("user_id",),
    optional=("user_created_ts", "home_pincode"),
)

SESSIONS = Table(
    "shop_sessions",
    {
        ROW_NO: "bigint",
        "session_id": "bigint",
        "user_id": "bigint",
        "device_id": "string",
        "session_ts": "string",
        "channel": "string",
    },
    key=("session_id",),
    optional=("session_ts", "channel"),
)

ORDERS = Table(
    "shop_orders",
    {
        ROW_NO: "bigint",
        "order_id": "bigint",
        "user_id": "bigint",
        "session_id": "bigint",
        "order_ts": "string",
        "coupon_id": "string",
        "gross_amount": MONEY,
        "discount_amount": MONEY,
        "net_amount": MONEY,
        "shipping_pincode": "string",
    },
    key=("order_id",),
    optional=("discount_amount", "net_amount"),
    stand_ins={"gross_amount": "order_amount"},
)

ORDER_ITEMS = Table(
    "shop_order_items",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": MONEY,
    },
    key=("order_id", "product_id"),
    optional=("unit_price",),
)

PAYMENTS = Table(
    "shop_payments",
    {
        ROW_NO: "bigint",
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_ts": "timestamp_ntz",
        "payment_method": "string",
        "payment_status": "string",
    },
    key=("payment_id",),
    optional=("payment_id", "payment_ts", "payment_method"),
)

SHIPMENTS = Table(
    "shop_shipments",
    {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "shipment_ts": "string",
        "shipment_status": "string",
        "shipping_city": "string",
        "shipping_pincode": "string",
    },
    key=("shipment_id",),
    optional=(
        "shipment_id",
        "shipment_ts",
        "shipment_status",
        "shipping_city",
        "shipping_pincode",
    ),
)

REFUNDS = Table(
    "shop_refunds",
    {
        "refund_id": "bigint",
        "order_id": "bigint",
        "refund_ts": "timestamp_ntz",
        "refund_amount": MONEY,
        "refund_reason": "string",
        "refund_status": "string",
    },
    key=("refund_id",),
    optional=(
        "refund_id",
        "refund_ts",
        "refund_amount",
        "refund_reason",
        "refund_status",
    ),
)

COUPON_TERMS = {
    "coupon_type": "string",
    "discount_value": MONEY,
    "max_discount": MONEY,
    "min_cart_value": MONEY,
    "new_user_only": "int",
    "allowed_category": "string",
    "start_date": "date",
    "end_date": "date",
}

COUPONS = Table(
    "shop_coupons",
    {ROW_NO: "bigint", "coupon_id": "string", **COUPON_TERMS},
    key=("coupon_id",),
    optional=tuple(COUPON_TERMS),
)

PRODUCTS = Table(
    "shop_products",
    {
        ROW_NO: "bigint",
        "product_id": "bigint",
        "category": "string",
        "product_name": "string",
        "description": "string",
    },
    key=("product_id",),
    optional=("product_name", "description"),
)

SHOP_TABLES = (
    USERS,
    SESSIONS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    REFUNDS,
    COUPONS,
    PRODUCTS,
)

EXPORT_LINES = Table(
    "order_export_lines",
    {ROW_NO: "bigint", "file_name": "string", "line_text": "string"},
    key=(ROW_NO,),
)

EXPERIMENT_ARMS = Table(
    "experiment_arms",
    {
        ROW_NO: "bigint",
        "experiment": "string",
        "user_id": "bigint",
        "arm": "string",
        "start_date": "date",
        "end_date": "date",
    },
    key=("experiment", "user_id"),
)

PARCEL_SCANS = Table(
    "parcel_scans",
    {
        ROW_NO: "bigint",
        "shipment_id": "bigint",
        "scan_ts": "timestamp_ntz",
        "scan_type": "string",
    },
    key=(ROW_NO,),
)

ORDER_REVIEWS = Table(
    "order_reviews",
    {
        ROW_NO: "bigint",
        "review_id": "bigint",
        "order_id": "bigint",
        "reviewer_id": "bigint",
        "queued_ts": "timestamp_ntz",
        "decided_ts": "timestamp_ntz",
        "verdict": "string",
    },
    key=("review_id",),
    optional=("reviewer_id",),
)

SUPPORT_TICKETS = Table(
    "support_tickets",
    {
        ROW_NO: "bigint",
        "ticket_id": "bigint",
        "user_id": "bigint",
        "order_id": "bigint",
        "opened_ts": "timestamp_ntz",
        "topic": "string",
    },
    key=("ticket_id",),
)
