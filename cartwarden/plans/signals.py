"""The ten explainable risk signals. Each is derived from one feature and is 0 when that feature is null."""

from collections.abc import Collection
from dataclasses import dataclass
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import flag_sql
from cartwarden.operators.quantiles import exact_quantiles
from cartwarden.plans.cleaning import IS_COD
from cartwarden.plans.features import VALUE_ZSCORE

SIGNAL_FEATURES = {
    "high_discount_flag": "coupon_discount_pct",
    "new_user_flag": "account_age_days",
    "cod_flag": "payment_method",
    "late_night_order_flag": "order_hour",
    "qty_outlier_flag": "total_qty",
    "multi_coupon_user_flag": "coupon_variety",
    "payment_failure_flag": "payment_fail_count_before_success",
    "device_reuse_flag": "device_reuse_count",
    "value_anomaly_flag": VALUE_ZSCORE,
    "pincode_reuse_flag": "pincode_reuse_count",
}
SIGNALS = tuple(SIGNAL_FEATURES)


@dataclass(frozen=True)
class Thresholds:
    """Risk signal thresholds. The ``usual_`` thresholds are exclusive: only values above them trigger a signal."""

    high_discount_fraction: float = 0.30
    new_account_days: int = 7
    night_hours: tuple[int, ...] = (23, 0, 1, 2, 3, 4, 5)
    usual_quantity_percentile: int = 95
    usual_coupon_variety: int = 3
    usual_payment_failures: int = 2
    usual_device_accounts: int = 3
    usual_value_zscore: float = 2.0
    usual_pincode_accounts: int = 5


DEFAULT_THRESHOLDS = Thresholds()


def with_signals(
    orders: DataFrame,
    columns: Collection[str] = SIGNALS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add a 0/1 flag for each signal listed in ``columns``. Supports batch and streaming DataFrames.

    The quantity outlier signal requires a ``usual_quantity`` column.
    """
    conditions = {
        "high_discount_flag": f"coupon_discount_pct >= {thresholds.high_discount_fraction}D",
        "new_user_flag": f"account_age_days <= {thresholds.new_account_days}",
        "cod_flag": IS_COD,
        "late_night_order_flag": f"order_hour IN ({', '.join(map(str, thresholds.night_hours))})",
        "qty_outlier_flag": "total_qty > usual_quantity",
        "multi_coupon_user_flag": f"coupon_variety > {thresholds.usual_coupon_variety}",
        "payment_failure_flag": f"payment_fail_count_before_success > {thresholds.usual_payment_failures}",
        "device_reuse_flag": f"device_reuse_count > {thresholds.usual_device_accounts}",
        "value_anomaly_flag": f"abs({VALUE_ZSCORE}) > {thresholds.usual_value_zscore}D",
        "pincode_reuse_flag": f"pincode_reuse_count > {thresholds.usual_pincode_accounts}",
    }
    return orders.selectExpr(
        "*",
        *(
            f"{flag_sql(conditions[name])} AS {name}"
            for name in SIGNALS
            if name in columns
        ),
    )


def usual_quantity(
    orders: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, weight: str = "1"
) -> Column:
    """Compute the largest non-outlier quantity and return it as a literal, or null if ``orders`` has no quantities."""
    percentile = thresholds.usual_quantity_percentile
    quantiles = exact_quantiles(orders, "total_qty", [percentile], weight)
    return F.lit(floor(quantiles[percentile]) if quantiles else None)
