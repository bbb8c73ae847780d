"""Enrich orders with basket, payment, outcome, session, account and coupon data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.times import parse_timestamp
from cartwarden.operators.dedup import (
    deduplicate_rows,
    first_per_key,
    first_values_per_key,
)
from cartwarden.operators.joins import lookup_join, pruned_semi_join
from cartwarden.plans import rollups
from cartwarden.plans.carried import COUPON_EXTRAS, USER_EXTRAS
from cartwarden.plans.cleaning import prepare_payments
from cartwarden.session import run_concurrently
from cartwarden.sources.schemas import COUPON_TERMS
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_ZERO_FILL_COLUMNS = (
    "payment_fail_count_before_success",
    "shipped_flag",
    "rto_flag",
    "refund_flag",
    "refund_amount",
)


class SideTable(NamedTuple):
    """A lookup table for enriching orders, with one row per value of the join key ``key``."""

    key: str
    rows: DataFrame

    def stored(self) -> SideTable:
        """Materialize the table sorted by key, for reuse across calls to :meth:`only_for`."""
        return SideTable(
            self.key, materialize(self.rows.orderBy(self.key), "side-table")
        )

    def only_for(self, orders: DataFrame) -> SideTable:
        """Filter the materialized table to the keys in a batch of orders.

        A left join cannot broadcast its left side. This semi join can broadcast the batch to avoid shuffling a large table.
        """
        return SideTable(self.key, pruned_semi_join(self.rows, orders.select(self.key)))


def fact_sessions(shop: Shop, columns: Collection[str]) -> DataFrame:
    """Return the cleaned sessions exactly as a fact table with ``columns`` reads them.

    ``user_id`` is included only if ``device_reuse_count`` is requested. A query that uses both this result and
    that fact table shuffles the session log only once.
    """
    value_cols = [
        "device_id",
        *(column for column in ("channel", "session_ts") if column in columns),
    ]
    if "device_reuse_count" in columns:
        value_cols.append("user_id")
    normalized = shop.sessions.withColumns(
        {"channel": F.lower("channel"), "session_ts": parse_timestamp("session_ts")}
    )
    return first_values_per_key(normalized, "session_id", value_cols)


def _order_sessions(
    shop: Shop, columns: Collection[str], orders: DataFrame | None
) -> DataFrame:
    needs_reuse_count = "device_reuse_count" in columns
    filtered = sessions = fact_sessions(shop, columns)
    if orders is not None:
        # Most sessions have no order, so filtering here shrinks the downstream shuffles. A semi join may be
        # pushed below the aggregation, which helps unless the reuse count needs the full aggregation anyway.
        order_session_ids = orders.select("session_id").distinct()
        filtered = sessions.join(
            order_session_ids,
            "session_id",
            "inner" if needs_reuse_count else "left_semi",
        )
    return (
        lookup_join(filtered, rollups.device_summary(sessions), "device_id")
        if needs_reuse_count
        else filtered
    )


def _coupon_terms(coupons: DataFrame) -> DataFrame:
    return first_per_key(coupons, ["coupon_id"]).withColumn("known_coupon", F.lit(True))


class _SideTableSpec(NamedTuple):
    key: str
    columns: tuple[str, ...]
    build: Callable[[Shop, Collection[str], DataFrame | None], DataFrame]


_SIDE_TABLE_SPECS = (
    _SideTableSpec(
        "order_id",
        ("item_count", "total_qty", "top_category"),
        lambda shop, *_: rollups.basket_summary(
            rollups.categorized_lines(shop.order_items, shop.products)
        ),
    ),
    _SideTableSpec(
        "order_id",
        ("payment_fail_count_before_success", "payment_method"),
        lambda shop, *_: rollups.payment_summary(prepare_payments(shop.payments)),
    ),
    _SideTableSpec(
        "order_id",
        ("shipped_flag", "rto_flag"),
        lambda shop, *_: rollups.shipment_summary(shop.shipments),
    ),
    _SideTableSpec(
        "order_id",
        ("refund_flag", "refund_amount"),
        lambda shop, *_: rollups.refund_summary(
            deduplicate_rows(rollups.with_hashed_reason(shop.refunds))
        ),
    ),
    _SideTableSpec(
        "session_id",
        ("device_id", "channel", "session_ts", "device_reuse_count"),
        _order_sessions,
    ),
    _SideTableSpec(
        "user_id",
        ("user_created_ts", "home_pincode", USER_EXTRAS.column),
        lambda shop, *_: first_per_key(USER_EXTRAS.bundled(shop), ["user_id"]),
    ),
    _SideTableSpec(
        "coupon_id",
        (*COUPON_TERMS, "known_coupon", COUPON_EXTRAS.column),
        lambda shop, *_: _coupon_terms(COUPON_EXTRAS.bundled(shop)),
    ),
)


def _specs_for_columns(columns: Collection[str]) -> list[_SideTableSpec]:
    return [
        spec for spec in _SIDE_TABLE_SPECS if set(spec.columns).intersection(columns)
    ]


def join_keys(columns: Collection[str]) -> set[str]:
    """Return the join keys of the side tables that provide ``columns``."""
    return {spec.key for spec in _specs_for_columns(columns)}


def build_side_tables(
    shop: Shop, columns: Collection[str], orders: DataFrame | None = None
) -> list[SideTable]:
    """Build the side tables that provide any of ``columns``. Unused sources are not opened.

    Args:
        orders: Restrict sessions to those of these orders. Pass this only if no more orders will arrive.
    """

    def build_table(spec: _SideTableSpec) -> SideTable:
        selected_cols = (column for column in spec.columns if column in columns)
        return SideTable(
            spec.key,
            spec.build(shop, columns, orders).selectExpr(spec.key, *selected_cols),
        )

    # Opening a source lists its files and reads a footer, so open the sources concurrently.
    return run_concurrently(shop.spark, build_table, _specs_for_columns(columns))


def materialize_scoring_tables(shop: Shop, columns: Collection[str]) -> list[SideTable]:
    """Materialize the side tables once, for a job that scores multiple batches of incoming orders."""
    return run_concurrently(
        shop.spark, SideTable.stored, build_side_tables(shop, columns)
    )


def materialize_shared_tables(
    shop: Shop, columns: Collection[str], orders: DataFrame
) -> list[SideTable]:
    """Materialize the side tables once, for reuse across fact tables built from subsets of ``orders``."""
    tables = build_side_tables(shop, columns, orders)
    per_order = enrich(
        orders.select("order_id").distinct(),
        (table for table in tables if table.key == "order_id"),
    )

    def materialize_table(table: SideTable) -> SideTable:
        return SideTable(table.key, materialize(table.rows, "side-table", compact=True))

    other_tables = (table for table in tables if table.key != "order_id")
    return run_concurrently(
        shop.spark, materialize_table, [SideTable("order_id", per_order), *other_tables]
    )


def enrich(orders: DataFrame, side_tables: Iterable[SideTable]) -> DataFrame:
    """Left-join each side table to distinct orders. Unmatched rows get 0 in ``_ZERO_FILL_COLUMNS`` and null elsewhere.

    Tables that share a join key are merged first. Only the orders' key columns go through the joins on skewed keys,
    which keeps the remaining columns out of those shuffles.
    """
    tables_by_key: dict[str, DataFrame] = {}
    enriched = orders
    for key, side_df in side_tables:
        if key == "order_id":
            enriched = enriched.join(side_df, key, "left")
        else:
            tables_by_key[key] = (
                tables_by_key[key].join(side_df, key, "full")
                if key in tables_by_key
                else side_df
            )
    if tables_by_key:
        attributes = orders.select("order_id", *tables_by_key)
        for key in sorted(
            tables_by_key, key=lambda key: len(tables_by_key[key].columns)
        ):
            attributes = lookup_join(attributes, tables_by_key[key], key).drop(key)
        enriched = enriched.join(attributes, "order_id", "left")
    fill_cols = [column for column in _ZERO_FILL_COLUMNS if column in enriched.columns]
    return enriched.fillna(0, fill_cols) if fill_cols else enriched
