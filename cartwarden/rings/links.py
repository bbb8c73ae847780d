"""The account-device graph: connected components, the 2-core and account pairs with overlapping devices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.graph import (
    connected_components,
    find_overlapping_pairs,
    two_core,
)
from cartwarden.operators.joins import lookup_join
from cartwarden.plans.cleaning import prepare_sessions
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.measures import measures
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop


def device_links(sessions: DataFrame) -> DataFrame:
    """Materialize the distinct account-device pairs in ``sessions``, including those with a null device."""
    return materialize(
        sessions.filter("user_id IS NOT NULL")
        .select("user_id", "device_id")
        .distinct(),
        "links",
    )


def shared_links(links: DataFrame) -> DataFrame:
    """Materialize links to shared devices, with device degree (``all_users``) and account degree (``all_devices``).

    Most devices have one account, so this is a small part of the graph.
    """
    links = links.filter("device_id IS NOT NULL")
    device_degrees = (
        links.groupBy("device_id")
        .agg(*alias_columns(all_users="count(*)"))
        .filter("all_users >= 2")
    )
    user_degrees = links.groupBy("user_id").agg(*alias_columns(all_devices="count(*)"))
    return materialize(
        lookup_join(
            lookup_join(links, device_degrees, "device_id", "inner"),
            user_degrees,
            "user_id",
        ),
        "shared-links",
    )


def with_cluster(df: DataFrame, link_keys: Sequence[str]) -> DataFrame:
    """Add ``cluster``, the connected component of accounts linked by matching on all ``link_keys``.

    Each account is linked to the minimum user ID with the same key values, which avoids generating all pairs.
    """
    user_keys = df.select("user_id", *link_keys).dropna()
    representatives = user_keys.groupBy(*link_keys).agg(
        *alias_columns(b="min(user_id)", is_shared="min(user_id) < max(user_id)")
    )
    edges = lookup_join(
        user_keys, representatives.filter("is_shared"), link_keys, "inner"
    ).selectExpr("user_id AS a", "b")
    labels = materialize(connected_components(edges), "clusters").withColumnRenamed(
        "vertex", "user_id"
    )
    return lookup_join(df, labels, "user_id").selectExpr(
        *df.columns, "coalesce(component, user_id) AS cluster"
    )


def device_clusters(links: DataFrame) -> DataFrame:
    """Return every account with its cluster's minimum user ID, account count and device count."""
    clustered = with_cluster(links, ["device_id"])
    clusters = clustered.groupBy("cluster").agg(
        *alias_columns(cluster_id="min(user_id)"),
        *measures(cluster_users="users"),
        *alias_columns(cluster_devices="count(DISTINCT device_id)"),
    )
    return lookup_join(
        clustered.select("user_id", "cluster").distinct(), clusters, "cluster"
    ).drop("cluster")


def order_rings(orders: DataFrame) -> DataFrame:
    """Return account groups linked by orders with the same device and pincode, with totals over all their orders."""
    return (
        with_cluster(
            materialize(orders.filter("user_id IS NOT NULL"), "orders"),
            ["device_id", "shipping_pincode"],
        )
        .groupBy("cluster")
        .agg(
            *alias_columns(ring_id="min(user_id)"),
            *measures(
                "users",
                "orders",
                "coupon_orders",
                "loss_orders",
                "net_amount",
                "loss_amount",
            ),
        )
        .filter("users >= 2")
        .drop("cluster")
    )


def dense_core(links: DataFrame) -> DataFrame:
    """Return the accounts in the 2-core, the maximal subgraph where every account and device has degree >= 2."""
    shared_edges = shared_links(links)
    multi_device_users = shared_edges.groupBy("user_id").count().filter("count >= 2")
    edges = lookup_join(
        shared_edges, multi_device_users, "user_id", "left_semi"
    ).selectExpr(
        "user_id",
        "all_devices",
        "concat('u', user_id) AS a",
        "concat('d', device_id) AS b",
    )
    edges = materialize(edges, "edges")
    core_vertices = materialize(two_core(edges), "core")
    core_edges = lookup_join(
        lookup_join(edges, core_vertices.toDF("a"), "a", "left_semi"),
        core_vertices.toDF("b"),
        "b",
        "left_semi",
    )
    return core_edges.groupBy("user_id").agg(
        *alias_columns(core_devices="count(*)", all_devices="max(all_devices)")
    )


def account_pairs(links: DataFrame) -> DataFrame:
    """Return account pairs that share two or more devices, with the Jaccard similarity of their device sets."""
    edges = shared_links(links).selectExpr(
        "user_id AS member",
        "device_id AS item",
        "all_devices AS member_degree",
        "all_users AS item_degree",
    )
    pairs = find_overlapping_pairs(edges)
    degrees = edges.select("member", "member_degree").distinct()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, degrees.toDF(side, f"{side}_devices"), side)
    return pairs.selectExpr(
        "a AS user_a",
        "b AS user_b",
        "shared AS shared_devices",
        "shared / (a_devices + b_devices - shared) AS overlap",
    )


def _load_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_links(prepare_sessions(Shop.from_parquet(spark, data_dir).sessions))


def linked_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that share two or more devices, which is strong evidence of a common owner."""
    return account_pairs(_load_device_links(spark, data_dir))


def device_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of accounts connected directly or transitively through shared devices."""
    return device_clusters(_load_device_links(spark, data_dir))


def dense_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in the 2-core of the account-device graph, which excludes incidental device sharing."""
    return dense_core(_load_device_links(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of accounts that share both device and pincode, with their order and loss totals."""
    columns = (
        "user_id",
        "device_id",
        "shipping_pincode",
        "coupon_id",
        "net_amount",
        "loss_flag",
        "loss_amount",
    )
    return order_rings(fact_from_parquet(spark, data_dir, *columns))
