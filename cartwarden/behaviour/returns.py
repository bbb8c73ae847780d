"""Parcel delivery and return timestamps, and point-in-time return history at checkout."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.timelines import totals_before
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.session import run_concurrently
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_HISTORY_KEYS = {"user": "user_id", "pincode": "shipping_pincode"}


def with_settlement_times(
    orders: DataFrame, raw_shipments: DataFrame, scans: DataFrame
) -> DataFrame:
    """Add ``settled_ts`` (first delivered or returned scan) and ``returned_ts`` (first returned scan) to orders.

    Orders without a timestamp are dropped. Scans that predate their order are ignored as invalid.
    """
    timestamped_orders = orders.filter("order_ts IS NOT NULL")
    shipments = raw_shipments.select("shipment_id", "order_id").distinct()
    shipments = lookup_join(
        shipments,
        timestamped_orders.select("order_id", "order_ts"),
        "order_id",
        "inner",
    )
    normalized_scans = scans.selectExpr(
        "shipment_id", "scan_ts", "lower(scan_type) AS scan_type"
    )
    settlement_times = (
        lookup_join(
            normalized_scans.filter(
                "scan_type IN ('delivered', 'returned')"
            ).distinct(),
            shipments,
            "shipment_id",
            "inner",
        )
        .filter("scan_ts >= order_ts")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                settled_ts="min(scan_ts)",
                returned_ts="min(scan_ts) FILTER (WHERE scan_type = 'returned')",
            )
        )
    )
    return timestamped_orders.join(settlement_times, "order_id", "left")


def compute_return_history(orders: DataFrame) -> DataFrame:
    """Count the orders settled and returned strictly before each order, for its account and for its pincode.

    ``orders`` is the output of :func:`with_settlement_times`.
    """
    keys = list(_HISTORY_KEYS.values())
    orders = materialize(
        orders.select("order_id", *keys, "order_ts", "settled_ts", "returned_ts"),
        "orders",
    )
    unpivot_expr = "stack(3, order_ts, 0, 0, settled_ts, 1, 0, returned_ts, 0, 1) AS (order_ts, settles, returns)"
    events = orders.selectExpr(*keys, unpivot_expr)

    def compute_prior_totals(prefix: str) -> DataFrame:
        sums = {f"{prefix}_settled": "settles", f"{prefix}_returned": "returns"}
        totals = totals_before(events, _HISTORY_KEYS[prefix], "order_ts", sums)
        return totals.selectExpr(
            "*",
            f"try_divide({prefix}_returned, {prefix}_settled) AS {prefix}_return_rate",
        )

    history = orders.select("order_id", "order_ts", *keys)
    for key, totals in zip(
        keys,
        run_concurrently(orders.sparkSession, compute_prior_totals, _HISTORY_KEYS),
        strict=True,
    ):
        history = lookup_join(history, totals, [key, "order_ts"]).drop(key)
    return history.drop("order_ts")


def return_history_at_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and pincode delivery and return history as of each checkout, to detect repeated delivery refusals."""
    shop = Shop.from_parquet(spark, data_dir)
    return compute_return_history(
        with_settlement_times(
            prepare_orders(shop.orders), shop.shipments, shop.parcel_scans
        )
    )
