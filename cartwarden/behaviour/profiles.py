"""Account profiles covering the four known abuse types: coupons, card testing, refused deliveries and refunds."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.plans.cleaning import prepare_sessions
from cartwarden.plans.fact import build_order_fact
from cartwarden.plans.measures import MEASURES, measures
from cartwarden.sources.shop import Shop

# The denominator of all four rates is the account's order count, including unshipped orders.
ABUSE_RATES = {
    "coupon_order_rate": MEASURES["coupon_rate"],
    "failures_per_order": MEASURES["failures_per_order"],
    "rto_rate": f"{MEASURES['rto_orders']} / count(*)",
    "refund_rate": MEASURES["refund_rate"],
}


def build_order_profiles(shop: Shop) -> DataFrame:
    """Return every known account with its order count, losses and :data:`ABUSE_RATES` (null if it has no orders)."""
    columns = (
        "user_id",
        "coupon_id",
        "payment_fail_count_before_success",
        "rto_flag",
        "refund_flag",
        "loss_amount",
    )
    aggregates = [*measures("orders", "loss_amount"), *alias_columns(**ABUSE_RATES)]
    user_metrics = build_order_fact(shop, columns).groupBy("user_id").agg(*aggregates)
    accounts = shop.users.select("user_id").distinct()
    return accounts.join(user_metrics, "user_id", "left").fillna(
        0, ["orders", "loss_amount"]
    )


def build_account_profiles(shop: Shop) -> DataFrame:
    """Extend :func:`build_order_profiles` with each account's session and distinct device counts."""
    session_metrics = (
        prepare_sessions(shop.sessions)
        .groupBy("user_id")
        .agg(*alias_columns(sessions="count(*)", devices="count(DISTINCT device_id)"))
    )
    return (
        build_order_profiles(shop)
        .join(session_metrics, "user_id", "left")
        .fillna(0, ["sessions", "devices"])
        .select("user_id", "sessions", "devices", "orders", "loss_amount", *ABUSE_RATES)
    )


def user_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, losses and abuse rates for every account, including inactive ones."""
    return build_account_profiles(Shop.from_parquet(spark, data_dir))
