"""Detect account farms of any size: many accounts operated from one fleet of devices.

A generic fingerprint also has many accounts, but they share no second device. Fleets are therefore identified by the
fraction of accounts that two devices have in common, which is independent of the number of accounts.
"""

from pyspark.sql import DataFrame

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.graph import connected_components
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import with_preceding_aggregates
from cartwarden.rings.links import shared_links
from cartwarden.sources.scratch import materialize

# Two devices belong to the same fleet if their overlap, as a fraction of the higher-degree device's accounts, reaches
# HIGH_CONFIDENCE_OVERLAP or is at least OVERLAP_MARGIN above twice the overlap expected by chance.
HIGH_CONFIDENCE_OVERLAP = 0.5
OVERLAP_MARGIN = 0.1


def _find_overlapping_devices(
    shared_edges: DataFrame, total_accounts: int
) -> DataFrame:
    """Return device pairs ``a`` and ``b`` whose account overlap meets the threshold.

    Candidates are adjacent pairs in each account's devices sorted by degree, which is enough to connect a fleet.
    """
    degree_order = ["all_users", "device_id"]
    candidate_pairs = (
        with_preceding_aggregates(
            shared_edges,
            ["user_id"],
            degree_order,
            maxima={"smaller": f"struct({', '.join(degree_order)})"},
        )
        .filter(f"smaller.all_users >= {OVERLAP_MARGIN} * all_users")
        .selectExpr("smaller.device_id AS a", "device_id AS b", "all_users AS b_users")
        .distinct()
    )
    users_on_a = lookup_join(
        shared_edges.selectExpr("user_id", "device_id AS a", "all_users AS a_users"),
        candidate_pairs,
        "a",
        "inner",
    )
    users_on_both = lookup_join(
        users_on_a,
        shared_edges.selectExpr("user_id", "device_id AS b"),
        ["user_id", "b"],
        "left_semi",
    )
    min_overlap_sql = f"least({HIGH_CONFIDENCE_OVERLAP}, {OVERLAP_MARGIN} + 2 * a_users / {total_accounts})"
    overlaps = users_on_both.groupBy("a", "b", "a_users", "b_users").count()
    return overlaps.filter(
        f"count >= 2 AND count / b_users >= {min_overlap_sql}"
    ).select("a", "b")


def device_farms(links: DataFrame) -> DataFrame:
    """Return accounts that use multiple devices in a fleet, with their farm's minimum user ID and account count.

    ``links`` must contain distinct ``user_id`` and ``device_id`` pairs. An account in several fleets is assigned to
    the one in which it uses the most devices.
    """
    shared_edges = shared_links(links).filter("all_devices >= 2")
    fleets = connected_components(
        _find_overlapping_devices(
            shared_edges, links.select("user_id").distinct().count()
        )
    )
    members = (
        lookup_join(
            shared_edges, fleets.toDF("device_id", "fleet"), "device_id", "inner"
        )
        .groupBy("user_id", "fleet")
        .count()
        .filter("count >= 2")
        .groupBy("user_id")
        .agg(*alias_columns(fleet="max(struct(count, fleet)).fleet"))
    )
    members = materialize(members, "farm-members")
    farms = members.groupBy("fleet").agg(
        *alias_columns(farm_id="min(user_id)", farm_users="count(*)")
    )
    return lookup_join(members, farms, "fleet").drop("fleet")
