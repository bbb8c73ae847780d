"""Estimated savings and costs of manually reviewing high-risk orders."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession

from cartwarden.functions.expressions import MONEY_TOTAL, alias_columns
from cartwarden.functions.times import period_start
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures

# Planning assumptions: the share of high-risk exposure that review prevents, and the cost per review in rupees.
PREVENTION_RATES = {
    "worst_case": Decimal("0.20"),
    "base_case": Decimal("0.40"),
    "best_case": Decimal("0.60"),
}
COST_PER_REVIEW = Decimal(20)

_INPUTS = ("net_amount", "refund_flag", "risk_band")


def review_cost(
    review_count_sql: str, cost_per_review: Decimal = COST_PER_REVIEW
) -> str:
    """Return a SQL expression for the total cost of manual reviews, given an expression for their count."""
    return f"CAST({review_count_sql} * {cost_per_review}BD AS {MONEY_TOTAL})"


def _prevented_loss_sql(rate: Decimal) -> str:
    return f"CAST(high_risk_exposure * {rate}BD AS {MONEY_TOTAL})"


def _exposure_measures() -> list[Column]:
    return measures(
        "refund_loss", "high_risk_exposure", manual_reviews="flagged_orders"
    )


def estimate_impact(
    fact: DataFrame,
    rates: Mapping[str, Decimal] = PREVENTION_RATES,
    cost_per_review: Decimal = COST_PER_REVIEW,
) -> DataFrame:
    """Return one row for the whole period: refund loss, exposure, loss prevented per scenario, and review cost."""
    return fact.agg(*_exposure_measures()).select(
        "refund_loss",
        "high_risk_exposure",
        *alias_columns(
            **{scenario: _prevented_loss_sql(rate) for scenario, rate in rates.items()}
        ),
        "manual_reviews",
        *alias_columns(operational_cost=review_cost("manual_reviews", cost_per_review)),
    )


def impact_by_month(
    fact: DataFrame,
    rate: Decimal = PREVENTION_RATES["base_case"],
    cost_per_review: Decimal = COST_PER_REVIEW,
) -> DataFrame:
    """Return the loss prevented in each calendar month, before and after review costs."""
    return (
        fact.filter("order_ts IS NOT NULL")
        .groupBy(period_start("order_ts", "month").alias("month_start"))
        .agg(*_exposure_measures())
        .selectExpr(
            "month_start",
            "refund_loss",
            "high_risk_exposure",
            f"{_prevented_loss_sql(rate)} AS loss_prevented",
            "manual_reviews",
            f"{review_cost('manual_reviews', cost_per_review)} AS review_cost",
        )
        .selectExpr(
            "*", f"CAST(loss_prevented - review_cost AS {MONEY_TOTAL}) AS net_benefit"
        )
    )


def impact_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refund loss, high-risk exposure, three prevention scenarios and review cost."""
    return estimate_impact(fact_from_parquet(spark, data_dir, *_INPUTS))


def monthly_loss_prevented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary KPI: estimated fraud loss prevented per month."""
    return impact_by_month(fact_from_parquet(spark, data_dir, "order_ts", *_INPUTS))
