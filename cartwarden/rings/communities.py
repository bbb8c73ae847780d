"""Community detection that splits clusters connected by high-degree devices and pincodes into reviewable cases.

Each device and pincode is an identifier (the ``clue`` column). An identifier shared by k accounts adds an edge weight
(``tie``) of 1 / (k - 1) to each pair of them. Starting from farms and single accounts, two groups merge only if the
mean edge weight between them exceeds the resolution, as in the constant Potts model of Traag, Van Dooren and
Nesterov (2011). A generic browser fingerprint therefore causes no merges, while a ring that shares a few devices and
orders to one address remains one community.

Edge weights decrease as a ring grows, so farms are detected first with a size-independent metric: see :mod:`.farms`.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import money_total_sql, alias_columns
from cartwarden.operators.dedup import first_per_key, top_per_key
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.plans.cleaning import prepare_orders, prepare_sessions
from cartwarden.plans.measures import measures
from cartwarden.rings.farms import device_farms
from cartwarden.rings.links import device_links
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

RESOLUTION = 1 / 80
"""Mean edge weight a merge must exceed. A single device with over 1 / RESOLUTION accounts is treated as generic."""

_IDENTIFIER_KEYS = ["is_device", "clue"]


def find_shared_identifiers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's shared devices and pincodes, with the edge weight of each in ``tie``."""
    devices = sessions.selectExpr("user_id", "true AS is_device", "device_id AS clue")
    pincodes = orders.selectExpr(
        "user_id", "false AS is_device", "shipping_pincode AS clue"
    )
    identifiers = materialize(devices.union(pincodes).dropna().distinct(), "clues")
    # Decimal sums are order-independent, so the choice between near-equal merges is deterministic.
    weights = (
        identifiers.groupBy(*_IDENTIFIER_KEYS)
        .agg(*alias_columns(tie="CAST(try_divide(1, count(*) - 1) AS decimal(13,12))"))
        .dropna()
    )
    return lookup_join(identifiers, weights, _IDENTIFIER_KEYS, "inner")


def merge_groups(
    identifiers: DataFrame, farms: DataFrame, resolution: float = RESOLUTION
) -> DataFrame:
    """Merge groups until convergence and return ``identifiers`` with each account's group ``label``.

    Unrelated neighbours can share a pincode, so a merge also requires shared devices whose edge weights sum to more
    than the resolution.
    """
    initial_labels = lookup_join(identifiers, farms, "user_id").selectExpr(
        *identifiers.columns,
        "coalesce(farm_id, user_id) AS label",
        "coalesce(farm_users, 1) AS members",
    )
    labelled = materialize(initial_labels, "labelled-clues")
    while not (
        merge_candidates := materialize(
            _find_best_merges(labelled, resolution), "merges"
        )
    ).isEmpty():
        labelled = materialize(
            _apply_merges(labelled, merge_candidates, resolution), "labelled-clues"
        )
    return labelled.drop("members")


def _find_best_merges(labelled: DataFrame, resolution: float) -> DataFrame:
    """Return the merge target (``host``) with the highest gain for each group.

    Only the largest group per identifier is considered as a target, which avoids generating all pairs.
    """
    group_counts = labelled.groupBy(*_IDENTIFIER_KEYS, "tie", "label", "members").agg(
        *alias_columns(holders="count(*)")
    )
    targets = first_per_key(
        group_counts,
        _IDENTIFIER_KEYS,
        [F.desc("members"), F.xxhash64("label"), "label"],
    ).selectExpr(
        *_IDENTIFIER_KEYS,
        "label AS host",
        "members AS host_members",
        "holders AS host_holders",
    )
    gain_sql = (
        f"sum(tie * (holders * host_holders)) - {resolution}D * members * host_members"
    )
    merge_candidates = (
        lookup_join(group_counts, targets, _IDENTIFIER_KEYS)
        .filter("label <> host")
        .groupBy("label", "members", "host", "host_members")
        .agg(
            *alias_columns(
                gain=gain_sql,
                is_linked=f"sum(tie) FILTER (WHERE is_device) > {resolution}D",
            )
        )
    )
    return first_per_key(
        merge_candidates.filter("is_linked AND gain > 0"),
        ["label"],
        [F.desc("gain"), "host"],
    )


def _apply_merges(
    labelled: DataFrame, merge_candidates: DataFrame, resolution: float
) -> DataFrame:
    """Merge groups, highest gain first, into targets that have no pending merge of their own.

    Deferred groups are re-evaluated against the enlarged target. Candidates are scored independently, so once a
    target exceeds the size that a single device can link, a group is merged only if its gain stays positive assuming
    it has no edges to the groups ranked before it.
    """
    size_threshold = ceil(1 / resolution)
    eligible_merges = lookup_join(
        merge_candidates,
        merge_candidates.selectExpr("label AS host"),
        "host",
        "left_anti",
    )
    accepted_merges = (
        top_per_key(
            eligible_merges,
            ["host"],
            [F.desc("gain"), "label"],
            size_threshold,
            "place",
        )
        .selectExpr(
            "*", "sum(members) OVER (PARTITION BY host ORDER BY place) AS arrived"
        )
        .filter(
            f"host_members + arrived <= {size_threshold} OR gain > {resolution}D * members * (arrived - members)"
        )
    )
    label_mapping = (
        accepted_merges.groupBy("host", "host_members")
        .agg(
            *alias_columns(
                guests="collect_list(label)", new_members="host_members + sum(members)"
            )
        )
        .selectExpr(
            "explode(array_append(guests, host)) AS label", "host", "new_members"
        )
    )
    updates = {
        "label": F.coalesce("host", "label"),
        "members": F.coalesce("new_members", "members"),
    }
    return (
        lookup_join(labelled, label_mapping, "label")
        .withColumns(updates)
        .drop("host", "new_members")
    )


def describe_communities(labelled: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per account in a community of two or more, with community metrics for triage.

    ``cohesion`` is the mean edge weight between members: 1 for two accounts that are the only users of one device.
    """
    labels = labelled.select("user_id", "label").distinct()
    order_totals = orders.groupBy("user_id").agg(
        *measures("orders", "coupon_orders", "net_amount")
    )
    internal_weights = (
        labelled.groupBy("label", *_IDENTIFIER_KEYS, "tie")
        .count()
        .filter("count > 1")
        .selectExpr("label", "is_device", "tie * (count * (count - 1)) AS ties")
    )
    aggregates = alias_columns(
        community_id="min(user_id)",
        community_users="count(user_id)",
        shared_devices="count_if(is_device)",
        shared_pincodes="count_if(NOT is_device)",
        cohesion="try_divide(double(sum(ties)), count(user_id) * (count(user_id) - 1))",
        community_orders="coalesce(sum(orders), 0)",
        community_coupon_orders="coalesce(sum(coupon_orders), 0)",
        community_net_amount=money_total_sql("net_amount"),
    )
    communities = (
        union_all([labels.join(order_totals, "user_id", "left"), internal_weights])
        .groupBy("label")
        .agg(*aggregates)
    )
    return lookup_join(
        labels, communities.filter("community_users > 1"), "label", "inner"
    ).drop("label")


def find_communities(
    sessions: DataFrame, orders: DataFrame, resolution: float = RESOLUTION
) -> DataFrame:
    """Detect communities in cleaned sessions and orders. See :func:`describe_communities` for the output."""
    links = device_links(sessions)
    return describe_communities(
        merge_groups(
            find_shared_identifiers(links, orders), device_farms(links), resolution
        ),
        orders,
    )


def ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return densely connected account communities for investigation."""
    shop = Shop.from_parquet(spark, data_dir)
    return find_communities(
        prepare_sessions(shop.sessions), prepare_orders(shop.orders)
    )
