"""Select orders for manual review: the highest-risk orders per day and a stratified audit sample by risk band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.operators.dedup import top_per_key
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures
from cartwarden.plans.scoring import FIRST_MODEL


def daily_worklist(fact: DataFrame, per_day: int = 20) -> DataFrame:
    """Return each day's top ``per_day`` orders by risk score, breaking ties by highest net amount."""
    dated_orders = fact.filter("order_ts IS NOT NULL").selectExpr(
        "*", "date(order_ts) AS order_date"
    )
    priority_order = [F.desc("risk_score"), F.desc_nulls_last("net_amount"), "order_id"]
    return (
        top_per_key(dated_orders, ["order_date"], priority_order, per_day, "priority")
        .join(
            dated_orders.groupBy("order_date").agg(*measures(day_orders="orders")),
            "order_date",
        )
        .select(
            "order_date",
            "priority",
            "order_id",
            "risk_score",
            "risk_band",
            "net_amount",
            "day_orders",
        )
    )


def audit_sample(fact: DataFrame, per_band: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``per_band`` orders from each risk band, with weights that sum to the total order count.

    Sampling uses a hash of the order ID, so it is deterministic across reruns and task retries.
    """
    hash_order = [F.xxhash64(F.lit(seed), "order_id"), "order_id"]
    return (
        top_per_key(fact, ["risk_band"], hash_order, per_band, "draw")
        .join(
            fact.groupBy("risk_band").agg(*measures(band_orders="orders")), "risk_band"
        )
        .select("order_id", "risk_band", "risk_score", "band_orders")
        .selectExpr("*", f"band_orders / least(band_orders, {per_band}) AS weight")
    )


def daily_review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 highest-risk orders under ``FIRST_MODEL``, for a review team with limited capacity."""
    columns = ("order_id", "order_ts", "net_amount", "risk_score", "risk_band")
    return daily_worklist(
        fact_from_parquet(spark, data_dir, *columns, model=FIRST_MODEL)
    )


def review_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted random sample of each risk band, which also supports estimating undetected fraud."""
    return audit_sample(
        fact_from_parquet(spark, data_dir, "order_id", "risk_score", "risk_band")
    )
