"""Loss development by weekly order cohort, with chain-ladder projections for immature cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.behaviour.returns import with_settlement_times
from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.summaries import with_grand_totals
from cartwarden.plans.cleaning import prepare_orders
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

MAX_LAG_WEEKS = 8


def with_loss_lag(orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """Add ``loss_lag``: whole weeks from ``week_start`` to the first refund request or return, or null if none."""
    first_refunds = (
        lookup_join(
            raw_refunds, orders.select("order_id", "order_ts"), "order_id", "inner"
        )
        .filter("refund_ts >= order_ts")
        .groupBy("order_id")
        .agg(*alias_columns(refund_ts="min(refund_ts)"))
    )
    lag_sql = "datediff(date(least(refund_ts, returned_ts)), week_start) div 7"
    return orders.join(first_refunds, "order_id", "left").select(
        "*", *alias_columns(loss_lag=lag_sql)
    )


def loss_triangle(orders: DataFrame, max_lag: int = MAX_LAG_WEEKS) -> DataFrame:
    """Return cumulative losses by week and lag: observed if the lag ended before the latest week, otherwise projected.

    Each development factor is the ratio of total losses at consecutive lags, over the weeks observed at both lags.
    """
    lags = range(max_lag + 1)
    losses_sql = ", ".join(f"count_if(loss_lag <= {lag})" for lag in lags)
    cohorts = materialize(
        orders.groupBy("week_start").agg(
            *alias_columns(orders="count(*)", losses=f"array({losses_sql})")
        ),
        "weeks",
    )
    cohorts = with_grand_totals(cohorts, latest="max(week_start)")
    cohorts = materialize(
        cohorts.select(
            "*", *alias_columns(known_lags="int(datediff(latest, week_start) div 7)")
        ),
        "weeks",
    )

    def development_factor_sql(lag: int) -> str:
        current_sum, previous_sum = (
            f"sum(IF({lag} < known_lags, losses[{index}], 0))"
            for index in (lag, lag - 1)
        )
        return f"coalesce(try_divide({current_sum}, {previous_sum}), 1D)"

    factors_sql = f"array({', '.join(['1D', *map(development_factor_sql, lags[1:])])})"
    factor_slice = "slice(factors, known_lags + 1, lag_weeks - known_lags + 1)"
    projection = f"aggregate({factor_slice}, double(get(losses, known_lags - 1)), (so_far, factor) -> so_far * factor)"
    return (
        with_grand_totals(cohorts, factors=factors_sql)
        .selectExpr("*", "posexplode(losses) AS (lag_weeks, lost)")
        .select(
            "week_start",
            "lag_weeks",
            "orders",
            *alias_columns(
                known_losses="IF(lag_weeks < known_lags, lost, NULL)",
                projected_losses=f"IF(lag_weeks < known_lags, double(lost), {projection})",
            ),
        )
    )


def loss_maturity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative refunds and returns per order week, with projections where losses are still incomplete."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = materialize(
        prepare_orders(shop.orders).select("order_id", "order_ts", "week_start"),
        "orders",
    )
    return loss_triangle(
        with_loss_lag(
            with_settlement_times(orders, shop.shipments, shop.parcel_scans),
            shop.refunds,
        )
    )
