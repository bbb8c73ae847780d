"""Coupon abuse detection: violations of coupon terms and repeat redemptions across new accounts."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import HAS_COUPON
from cartwarden.plans.fact import fact_from_parquet, build_order_fact
from cartwarden.plans.measures import measures
from cartwarden.plans.rollups import categorized_lines
from cartwarden.plans.signals import DEFAULT_THRESHOLDS
from cartwarden.sources.schemas import COUPON_TERMS
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_VIOLATION_CONDITIONS = {
    "unknown_coupon": "known_coupon IS NULL",
    "outside_dates": "date(order_ts) < start_date OR date(order_ts) > end_date",
    "below_min_cart": "gross_amount < min_cart_value",
    "not_new_user": f"new_user_only = 1 AND account_age_days > {DEFAULT_THRESHOLDS.new_account_days}",
    "over_max_discount": "discount_amount > max_discount",
    "wrong_category": "NOT has_allowed_line",
}


def find_coupon_violations(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return redemptions that violate a coupon term, with one flag per term. Null comparisons are not violations.

    The category check passes if any line is in the allowed category or all line categories are unknown.
    """
    redemptions = materialize(orders.filter(HAS_COUPON), "redemptions")
    category_restrictions = redemptions.filter("allowed_category IS NOT NULL").select(
        "order_id", "allowed_category"
    )
    category_checks = (
        lookup_join(order_lines, category_restrictions, "order_id", "inner")
        .groupBy("order_id")
        .agg(*alias_columns(has_allowed_line="bool_or(category = allowed_category)"))
    )
    return (
        redemptions.join(category_checks, "order_id", "left")
        .select(
            "order_id",
            "coupon_id",
            "discount_amount",
            *alias_columns(
                **{
                    name: f"({condition}) IS TRUE"
                    for name, condition in _VIOLATION_CONDITIONS.items()
                }
            ),
        )
        .filter(" OR ".join(_VIOLATION_CONDITIONS))
    )


def find_shared_welcome_coupons(orders: DataFrame, min_users: int = 2) -> DataFrame:
    """Return the devices on which at least ``min_users`` accounts redeemed the same new-user coupon."""
    return (
        orders.filter(
            "new_user_only = 1 AND device_id IS NOT NULL AND user_id IS NOT NULL"
        )
        .groupBy("device_id", "coupon_id")
        .agg(
            *measures("users", "orders", "discount_total"),
            *alias_columns(
                pincodes="count(DISTINCT shipping_pincode)",
                first_signup_ts="min(user_created_ts)",
                last_signup_ts="max(user_created_ts)",
            ),
        )
        .filter(f"users >= {min_users}")
    )


def coupon_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redemptions that violate a coupon's validity dates, minimum cart, eligibility, category or maximum discount."""
    shop = Shop.from_parquet(spark, data_dir)
    order_columns = (
        "order_id",
        "order_ts",
        "coupon_id",
        "gross_amount",
        "discount_amount",
        "account_age_days",
    )
    orders = build_order_fact(shop, [*order_columns, "known_coupon", *COUPON_TERMS])
    return find_coupon_violations(
        orders, categorized_lines(shop.order_items, shop.products)
    )


def multi_account_coupon_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new-user coupons redeemed by multiple accounts on one device, a sign of fake accounts."""
    account_columns = ("user_id", "user_created_ts", "device_id", "shipping_pincode")
    coupon_columns = ("coupon_id", "new_user_only", "discount_amount")
    return find_shared_welcome_coupons(
        fact_from_parquet(spark, data_dir, *account_columns, *coupon_columns)
    )
