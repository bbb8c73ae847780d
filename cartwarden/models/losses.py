"""Models that predict refunds and returns for later orders from historical outcomes."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.functions.orders import METRO_TIER
from cartwarden.models.logistic import (
    TRAINING_END,
    fit_logistic,
    split_by_time,
    with_probability,
)
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import HAS_COUPON, IS_COD
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures
from cartwarden.plans.signals import SIGNALS
from cartwarden.sources.outputs import VersionedFolder, published_folder
from cartwarden.sources.scratch import materialize, scratch_path

_ORDER_FEATURES = (
    f"shipping_city_tier = '{METRO_TIER}'",
    "log1p(greatest(net_amount, 0))",
    "log1p(greatest(account_age_days, 0))",
    "account_age_days IS NULL",
)
_ORDER_INPUTS = (
    "order_id",
    "order_ts",
    "shipping_city_tier",
    "net_amount",
    "account_age_days",
)

LOSS_FEATURES = (
    *SIGNALS,
    *_ORDER_FEATURES,
    HAS_COUPON,
    "least(greatest(coupon_discount_pct, 0), 1)",
    "log1p(payment_fail_count_before_success)",
)
_LOSS_INPUTS = (
    *_ORDER_INPUTS,
    *SIGNALS,
    "coupon_id",
    "coupon_discount_pct",
    "payment_fail_count_before_success",
)

PRIOR_ORDERS = 5
"""Smoothing weight, in orders, used to shrink a pincode's return rate towards the global rate."""

_NUM_FOLDS = 10


def train_loss_model(train_df: DataFrame, model_path: str) -> None:
    """Fit a model of refund or return probability and save it as the current version at ``model_path``."""
    model = fit_logistic(train_df, "loss_flag", LOSS_FEATURES)
    VersionedFolder(train_df.sparkSession, model_path).commit(model.save)


def score_loss_model(orders_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``loss_probability`` using the saved model, which needs no shipment or refund data."""
    model = PipelineModel.load(published_folder(orders_df.sparkSession, model_path))
    return with_probability(orders_df, model, "loss_probability")


def predict_cod_returns(
    orders_df: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the return-to-origin (RTO) probability of each shipped COD order from ``training_end`` onwards.

    Training uses out-of-fold target encoding for the pincode. Otherwise each order's label would leak into
    the feature and the model would overfit to low-volume pincodes.
    """
    shipped_df = materialize(
        orders_df.filter(f"{IS_COD} AND shipped_flag = 1"), "cod-orders"
    )
    train_df, test_df = split_by_time(shipped_df, training_end)
    (global_rate,) = train_df.selectExpr("coalesce(avg(rto_flag), 0.5D)").first()
    smoothed_rate = f"(coalesce(rto_orders, 0) + {PRIOR_ORDERS * global_rate}D) / (coalesce(orders, 0) + {PRIOR_ORDERS})"

    history_df = train_df.groupBy("shipping_pincode").agg(
        *measures("orders", "rto_orders")
    )
    with_fold_df = train_df.select(
        "*", *alias_columns(fold=f"pmod(xxhash64(order_id), {_NUM_FOLDS})")
    )
    fold_stats_df = with_fold_df.groupBy("shipping_pincode", "fold").agg(
        *measures(own_orders="orders", own_rto="rto_orders")
    )
    out_of_fold_df = lookup_join(
        fold_stats_df, history_df, "shipping_pincode"
    ).selectExpr(
        "shipping_pincode",
        "fold",
        "orders - own_orders AS orders",
        "rto_orders - own_rto AS rto_orders",
    )
    examples_df = materialize(
        lookup_join(with_fold_df, out_of_fold_df, ["shipping_pincode", "fold"]),
        "examples",
    )
    model = fit_logistic(
        examples_df,
        "rto_flag",
        (f"ln({smoothed_rate}) - ln(1 - {smoothed_rate})", *_ORDER_FEATURES),
    )

    return with_probability(
        lookup_join(test_df, history_df, "shipping_pincode"), model, "rto_probability"
    ).selectExpr(
        "order_id",
        "rto_flag",
        f"coalesce(rto_orders / orders, {global_rate}D) AS pincode_rto_rate",
        "rto_probability",
    )


def loss_probability_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on earlier orders, save the model (to scratch storage by default) and score later orders."""
    model_path = model_path or scratch_path(spark, "loss-model")
    fact_df = materialize(
        fact_from_parquet(spark, data_dir, *_LOSS_INPUTS, "loss_flag", "risk_score"),
        "examples",
    )
    train_df, test_df = split_by_time(fact_df, training_end)
    train_loss_model(train_df, model_path)
    return score_loss_model(test_df, model_path).select(
        "order_id", "loss_flag", "risk_score", "loss_probability"
    )


def cod_rto_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RTO for later cash-on-delivery orders from pincode history, city tier, amount and account age."""
    columns = (
        *_ORDER_INPUTS,
        "shipping_pincode",
        "payment_method",
        "shipped_flag",
        "rto_flag",
    )
    return predict_cod_returns(fact_from_parquet(spark, data_dir, *columns))
