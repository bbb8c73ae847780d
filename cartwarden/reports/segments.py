"""Rankings of customer, payment, product and coupon segments. Ties are broken by name in ascending order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName
from cartwarden.operators.dedup import top_per_key
from cartwarden.operators.ordered import with_global_row_number
from cartwarden.operators.summaries import explode_segments
from cartwarden.plans.cleaning import HAS_COUPON
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures

# Maps each measure to the dimensions ranked by it.
RANKINGS = {
    "net_amount": ("shipping_city_tier", "new_user_flag", "cod_flag"),
    "avg_risk_score": ("shipping_city_tier", "new_user_flag", "top_category"),
}
DEEP_DIVE_DIMENSIONS = (
    "payment_method",
    "shipping_city_tier",
    "new_user_flag",
    "channel",
    "top_category",
)


def _distinct_dimensions(rankings: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted(
        {dimension for dimensions in rankings.values() for dimension in dimensions}
    )


def _with_rank(df: DataFrame, rank_column: str, *order_by: ColumnOrName) -> DataFrame:
    """Add a global rank. Labels and coupon codes are free text, so their cardinality is unbounded."""
    return with_global_row_number(df, order_by, rank_column).withColumn(
        rank_column, F.expr(f"int({rank_column})")
    )


def rank_segments(
    fact: DataFrame, rankings: Mapping[str, Sequence[str]] = RANKINGS, top: int = 3
) -> DataFrame:
    """Return the ``top`` segments for each measure and dimension pair in ``rankings``."""
    totals = (
        explode_segments(fact, _distinct_dimensions(rankings))
        .groupBy("dimension", "segment")
        .agg(*measures("orders", *rankings))
    )
    applicable_measures = (
        F.when(F.col("dimension").isin(*dimensions), measure)
        for measure, dimensions in rankings.items()
    )
    candidates = totals.withColumn(
        "ranked_by", F.explode(F.array_compact(F.array(*applicable_measures)))
    )
    order_by = [
        *(
            F.expr(f"IF(ranked_by = '{measure}', {measure}, NULL)").desc()
            for measure in rankings
        ),
        "segment",
    ]
    return top_per_key(
        candidates, ["ranked_by", "dimension"], order_by, top, "segment_rank"
    ).select("ranked_by", "dimension", "segment", "segment_rank", "orders", *rankings)


def compare_segments(
    fact: DataFrame,
    dimensions: Sequence[str] = DEEP_DIVE_DIMENSIONS,
    risk: ColumnOrName = "avg_risk_score",
) -> DataFrame:
    """Rank segments across all ``dimensions``, once by refund loss and once by ``risk``, their mean risk score."""
    totals = (
        explode_segments(fact, dimensions)
        .groupBy("dimension", "segment")
        .agg(*measures("orders", "refund_loss", "avg_risk_score"))
    )
    ranked_by_loss = _with_rank(
        totals, "loss_rank", F.desc("refund_loss"), "dimension", "segment"
    )
    return _with_rank(ranked_by_loss, "risk_rank", F.desc(risk), "dimension", "segment")


def rank_coupons(fact: DataFrame) -> DataFrame:
    """Rank all used coupon codes, including unknown ones, by refunded order count."""
    totals = (
        fact.filter(HAS_COUPON)
        .groupBy("coupon_id")
        .agg(
            *measures(
                "orders",
                "refunds",
                "refund_rate",
                "flagged_orders",
                "discount_total",
                "loss_amount",
            )
        )
    )
    return _with_rank(totals, "refund_rank", F.desc("refunds"), "coupon_id")


def segment_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three city tiers, user types, payment types and categories by order value and mean risk."""
    return rank_segments(
        fact_from_parquet(
            spark, data_dir, *_distinct_dimensions(RANKINGS), "net_amount", "risk_score"
        )
    )


def segment_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare refund loss and mean risk across the segments of five dimensions."""
    columns = (*DEEP_DIVE_DIMENSIONS, "net_amount", "refund_flag", "risk_score")
    return compare_segments(fact_from_parquet(spark, data_dir, *columns))


def coupon_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupons ranked by refund count, with their flagged orders, discounts and losses."""
    columns = (
        "coupon_id",
        "discount_amount",
        "refund_flag",
        "loss_amount",
        "risk_band",
    )
    return rank_coupons(fact_from_parquet(spark, data_dir, *columns))
