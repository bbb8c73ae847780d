"""Propagate loss rates across shared devices to identify accounts closely linked to loss-making ones."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import prepare_sessions
from cartwarden.plans.fact import build_order_fact
from cartwarden.rings.links import device_links, shared_links
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

_CHECKPOINT_INTERVAL = 2


def propagate_risk(
    links: DataFrame, orders: DataFrame, iterations: int = 10, self_weight: float = 0.5
) -> DataFrame:
    """Return the loss rate of every account that has a device, before and after propagation.

    Each iteration sets a device's risk to the mean risk of its accounts, then sets an account's risk to a weighted
    average of its own loss rate (with weight ``self_weight``) and the mean risk of its devices. An unshared device
    has the same risk as its account, so accounts with no shared devices keep their own rate and are skipped.
    """
    loss_rates = orders.groupBy("user_id").agg(
        *alias_columns(own_loss_rate="avg(loss_flag)")
    )
    accounts = (
        links.filter("device_id IS NOT NULL")
        .select("user_id")
        .distinct()
        .join(loss_rates, "user_id", "left")
    )
    accounts = materialize(accounts.fillna(0, ["own_loss_rate"]), "accounts")
    edges = materialize(
        lookup_join(_weighted_edges(shared_links(links)), accounts, "user_id"), "edges"
    )

    weighted_risk_sql = f"sum(weight * ({self_weight}D * own_loss_rate + {1 - self_weight}D * device_risk)) / sum(weight)"
    account_risk = accounts.selectExpr("user_id", "own_loss_rate AS risk")
    for iteration in range(1, iterations + 1):
        device_risk = (
            lookup_join(edges, account_risk, "user_id")
            .groupBy("device")
            .agg(*alias_columns(device_risk="avg(risk)"))
        )
        account_risk = (
            lookup_join(edges, device_risk, "device")
            .groupBy("user_id")
            .agg(*alias_columns(risk=weighted_risk_sql))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            account_risk = materialize(account_risk, "risk")

    return accounts.join(account_risk, "user_id", "left").selectExpr(
        "user_id", "own_loss_rate", "coalesce(risk, own_loss_rate) AS propagated_risk"
    )


def _weighted_edges(shared_edges: DataFrame) -> DataFrame:
    """Return an edge per account and shared device, plus one weighted edge for all of an account's unshared devices."""
    unshared_weights = (
        shared_edges.groupBy("user_id")
        .agg(*alias_columns(weight="max(all_devices) - count(*)"))
        .filter("weight > 0")
    )
    return shared_edges.selectExpr(
        "user_id", "concat('d', device_id) AS device", "1L AS weight"
    ).union(
        unshared_weights.selectExpr(
            "user_id", "concat('u', user_id) AS device", "weight"
        )
    )


def loss_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's loss rate after ten iterations of propagation across shared devices."""
    shop = Shop.from_parquet(spark, data_dir)
    return propagate_risk(
        device_links(prepare_sessions(shop.sessions)),
        build_order_fact(shop, ["user_id", "loss_flag"]),
    )
