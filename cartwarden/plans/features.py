"""Numeric risk features and the loss proxy.

Reuse counts and category statistics span the full history, including later orders. For point-in-time
values as of checkout, see :mod:`cartwarden.behaviour.history`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions import moments
from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.orders import discount_fraction
from cartwarden.functions.times import elapsed_days
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.enrichment import SideTable

VALUE_ZSCORE = "order_value_zscore_by_category"

FEATURE_INPUTS = {
    "loss_flag": ("refund_flag", "rto_flag"),
    "loss_amount": ("refund_flag", "refund_amount", "rto_flag", "net_amount"),
    "coupon_discount_pct": ("discount_amount", "gross_amount"),
    "account_age_days": ("user_created_ts", "order_ts"),
    "order_hour": ("order_ts",),
    "pincode_reuse_count": ("shipping_pincode", "user_id"),
    "coupon_variety": ("user_id", "coupon_id"),
    VALUE_ZSCORE: ("top_category", "net_amount"),
}

# The data has no fraud labels, so refunds and failed deliveries are used as a proxy.
_LOSS_AMOUNT = "CASE WHEN refund_flag = 1 THEN refund_amount WHEN rto_flag = 1 THEN coalesce(net_amount, 0) ELSE 0 END"

_ROW_FEATURES = {
    "loss_flag": lambda: F.expr("greatest(refund_flag, rto_flag)"),
    "loss_amount": lambda: F.expr(_LOSS_AMOUNT),
    "coupon_discount_pct": lambda: discount_fraction("discount_amount", "gross_amount"),
    "account_age_days": lambda: elapsed_days("user_created_ts", "order_ts"),
    "order_hour": lambda: F.hour("order_ts"),
}

REUSE_COUNTS = ("pincode_reuse_count", "coupon_variety")


def with_row_features(orders: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add the row-level features listed in ``columns``. Supports streaming DataFrames."""
    return orders.withColumns(
        {name: build() for name, build in _ROW_FEATURES.items() if name in columns}
    )


def count_distinct_per_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact number of distinct non-null ``value_col`` values for each non-null ``key``."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr(f"count(DISTINCT {value_col}) AS {output_col}"))
    )


def build_reuse_tables(
    history: DataFrame, columns: Collection[str] = REUSE_COUNTS
) -> list[SideTable]:
    """Build side tables of accounts per pincode and coupons per account in ``history``, if listed in ``columns``.

    Ordering without a coupon counts as one additional distinct coupon.
    """
    requested = {name: FEATURE_INPUTS[name] for name in REUSE_COUNTS if name in columns}
    return [
        SideTable(key, count_distinct_per_key(history, key, value_col, name))
        for name, (key, value_col) in requested.items()
    ]


def category_sums(orders: DataFrame, *keys: str) -> DataFrame:
    """Return the additive moment sums used for net amount statistics, grouped by category and ``keys``."""
    sums = {
        name: f"try_sum({term})"
        for name, term in moments.moment_terms("net_amount").items()
    }
    return (
        orders.dropna(subset=["top_category", "net_amount"])
        .groupBy("top_category", *keys)
        .agg(*alias_columns(**sums))
    )


def category_statistics(sums: DataFrame, *keys: str) -> DataFrame:
    """Return the mean and sample standard deviation for each row of :func:`category_sums`."""
    return sums.select(
        *keys,
        "top_category",
        *alias_columns(category_mean=moments.MEAN, category_stddev=moments.STDDEV),
    )


def with_value_zscore(
    orders: DataFrame, statistics: DataFrame, *keys: str
) -> DataFrame:
    """Add the :func:`category_statistics` of each order and its z-score against them."""
    zscore = moments.zscore("net_amount", "category_mean", "category_stddev")
    return lookup_join(orders, statistics, ["top_category", *keys]).withColumn(
        VALUE_ZSCORE, F.expr(zscore)
    )
