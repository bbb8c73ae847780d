"""Order KPIs for the dashboard. Rates are unrounded fractions, or null when the denominator is zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.times import Period, period_start
from cartwarden.operators.joins import union_all
from cartwarden.operators.summaries import explode_segments, subset_totals
from cartwarden.plans.cleaning import IS_COD
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import MEASURES, measure_sql, measures
from cartwarden.sources.outputs import publish_parquet
from cartwarden.sources.scratch import scratch_path

_ORDER_MONTH = "date_format(date(order_ts), 'yyyy-MM')"

PERIODS = {"week": "string(week_start)", "month": _ORDER_MONTH, "all": "'all'"}

EXTRACT_DIMENSIONS = {
    "order_month": _ORDER_MONTH,
    "risk_band": "risk_band",
    "shipping_city_tier": "shipping_city_tier",
    "payment_method": "payment_method",
}


def kpis_by_period(fact: DataFrame) -> DataFrame:
    """Return weekly, monthly and overall order KPIs. Orders with a null timestamp count only in the overall row."""
    return (
        explode_segments(fact.select("*", *alias_columns(**PERIODS)), list(PERIODS))
        .groupBy(*alias_columns(period_type="dimension", period="segment"))
        .agg(
            *measures(
                "orders",
                "refund_rate",
                "refund_amount",
                coupon_usage_rate="coupon_rate",
            ),
            *measures("avg_discount_pct"),
            *alias_columns(
                suspicious_rate=f"{MEASURES['flagged_orders']} / count(*)",
                late_night_ratio="count_if(late_night_order_flag = 1) / count(*)",
                avg_order_value="try_divide(double(sum(net_amount)), count(net_amount))",
            ),
        )
    )


def return_rates(fact: DataFrame, period: Period = "week") -> DataFrame:
    """Return the overall and COD return-to-origin (RTO) rates of shipped orders, by order period."""
    cod_rto_count_sql = f"count_if({IS_COD} AND rto_flag = 1)"
    return (
        fact.filter("shipped_flag = 1 AND order_ts IS NOT NULL")
        .groupBy(period_start("order_ts", period).alias(f"{period}_start"))
        .agg(
            *measures(shipped_orders="orders"),
            *measures("rto_orders", "rto_rate"),
            *alias_columns(
                cod_shipped_orders=f"count_if({IS_COD})",
                cod_rto_orders=cod_rto_count_sql,
                cod_rto_rate=f"try_divide({cod_rto_count_sql}, count_if({IS_COD}))",
            ),
        )
    )


def losses_by_user_type(fact: DataFrame) -> DataFrame:
    """Compare order and loss shares of new and returning users. Accounts of unknown age count as returning."""
    user_type_filters = {"new": "new_user_flag = 1", "returning": "new_user_flag = 0"}
    agg_exprs = measure_sql("orders", "loss_orders", "loss_amount")
    return (
        subset_totals(fact, "user_type", user_type_filters, **agg_exprs)
        .filter("orders > 0")
        .select(
            "user_type",
            *agg_exprs,
            *alias_columns(
                loss_order_rate="loss_orders / orders",
                order_share="orders / all_orders",
                loss_share="try_divide(double(loss_amount), double(all_loss_amount))",
            ),
        )
    )


def dashboard_extract(fact: DataFrame) -> DataFrame:
    """Return a cube of totals by month, risk band, city tier and payment method.

    Rolled-up dimensions are labeled ``all`` and set their bit in ``rolled_up``; nulls are labeled
    ``missing``. Distinct user counts are not additive, so every grouping set is precomputed for the dashboard.
    """
    dims = {
        name: f"coalesce({expr}, 'missing')"
        for name, expr in EXTRACT_DIMENSIONS.items()
    }
    orders = fact.withColumns({name: F.expr(expr) for name, expr in dims.items()})
    metric_cols = ("net_amount", "loss_amount", "refunds", "rto_orders")
    additive_cols = ("orders", *metric_cols)
    base_totals = orders.groupBy(*dims).agg(
        *measures(*additive_cols), *alias_columns(score_total="sum(risk_score)")
    )

    # Repartition by user first so that distinct users are counted without shuffling the 16x exploded rows.
    # Deduplication leaves at most one row per user and dimension combination, regardless of order count.
    user_dims = (
        orders.filter("user_id IS NOT NULL")
        .select("user_id", *dims)
        .distinct()
        .repartition("user_id")
    )
    user_counts = (
        _explode_grouping_sets(user_dims, list(dims))
        .distinct()
        .groupBy("rolled_up", *dims)
        .count()
    )

    sums = {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in base_totals.dtypes
        if name in additive_cols
    }
    return (
        union_all([_explode_grouping_sets(base_totals, list(dims)), user_counts])
        .groupBy("rolled_up", *dims)
        .agg(
            *alias_columns(
                **sums,
                users="coalesce(sum(count), 0)",
                avg_risk_score="sum(score_total) / sum(orders)",
            )
        )
        .select("rolled_up", *dims, "orders", "users", *metric_cols, "avg_risk_score")
    )


def _explode_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row once per grouping set of ``dimensions``. Unlike ``cube``, this preserves partitioning."""
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS rolled_up"
    )
    dimension_bits = enumerate(reversed(dimensions))
    dimension_cols = {
        name: F.expr(f"IF(getbit(rolled_up, {bit}) = 1, 'all', {name})")
        for bit, name in dimension_bits
    }
    return exploded.withColumns(dimension_cols)


def order_kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly, monthly and overall refund, coupon, discount, risk, late-night and order value KPIs."""
    time_cols = ("order_ts", "week_start", "late_night_order_flag")
    financial_cols = (
        "coupon_id",
        "coupon_discount_pct",
        "net_amount",
        "refund_flag",
        "refund_amount",
    )
    return kpis_by_period(
        fact_from_parquet(spark, data_dir, *time_cols, *financial_cols, "risk_band")
    )


def cod_rto_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly RTO rate of cash-on-delivery orders with the overall rate."""
    columns = ("order_ts", "payment_method", "shipped_flag", "rto_flag")
    return return_rates(fact_from_parquet(spark, data_dir, *columns))


def new_user_loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loss share with order share for new and returning users."""
    return losses_by_user_type(
        fact_from_parquet(spark, data_dir, "new_user_flag", "loss_flag", "loss_amount")
    )


def dashboard_extract_refresh(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract at ``output_path`` (a scratch path by default) and return it."""
    dimension_cols = ("order_ts", "risk_band", "shipping_city_tier", "payment_method")
    metric_cols = (
        "user_id",
        "net_amount",
        "loss_amount",
        "refund_flag",
        "rto_flag",
        "risk_score",
    )
    extract = dashboard_extract(
        fact_from_parquet(spark, data_dir, *dimension_cols, *metric_cols)
    )
    return publish_parquet(extract, output_path or scratch_path(spark, "dashboard"))
