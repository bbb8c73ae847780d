"""Tests that check graph operators and community detection against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest

from cartwarden.operators import graph
from cartwarden.rings.communities import ring_communities
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.shops import write_shop

pytestmark = pytest.mark.slow


def make_chain_edges(first, last):
    return list(pairwise(range(first, last + 1)))


def group_by_component(labels):
    groups = defaultdict(set)
    for member, label in labels.items():
        groups[label].add(member)
    return sorted(map(sorted, groups.values()))


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(3)
    sparse = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(130)}
    long_chain = make_chain_edges(1000, 2000)
    star = [(3000, leaf) for leaf in range(3001, 3200)]
    cycle_with_tail = [*make_chain_edges(4000, 4300), (4000, 4200)]
    bridged_cycles = [*make_chain_edges(5000, 5100), (5000, 5003), (5097, 5100)]
    return [*sparse, *long_chain, *star, *cycle_with_tail, *bridged_cycles]


@pytest.fixture
def writes(monkeypatch):
    """Record the tables materialized by the graph operators, one per iteration."""
    materialized, materialize = [], graph.materialize

    def materialize_spy(df, purpose):
        materialized.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return materialized


def test_connected_components_converges_quickly_on_long_chain(spark, edges, writes):
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_with_duplicates = spark.createDataFrame(
        [*edges, (1001, 1000), (7, 7)], "a long, b long"
    )
    labels = collect_by_key(
        graph.connected_components(edges_with_duplicates), "vertex", "component"
    )
    assert group_by_component(labels) == group_by_component(
        {vertex: min(members) for vertex, members in components.items()}
    )
    assert len(writes) < 20


def test_two_core_keeps_cycles_and_bridges_and_prunes_long_tails_in_few_iterations(
    spark, edges, writes
):
    remaining_edges = edges
    while (
        1
        in (
            degree := Counter(vertex for edge in remaining_edges for vertex in edge)
        ).values()
    ):
        remaining_edges = [
            (a, b) for a, b in remaining_edges if degree[a] > 1 and degree[b] > 1
        ]

    core = graph.two_core(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(vertex for (vertex,) in core.collect()) == sorted(degree)
    assert len(writes) < 25


def test_overlapping_pairs_with_skewed_item_and_member_degrees(scattered, monkeypatch):
    monkeypatch.setattr(graph, "_MEMBERS_PER_TILE", 4)
    rng = random.Random(5)
    item_sets = {
        key: {rng.randrange(3), rng.randrange(6), *rng.sample(range(60), key % 4)}
        for key in range(80)
    }
    item_sets[80], item_sets[81] = set(range(50)), set(range(30, 60))
    item_degrees = Counter(item for items in item_sets.values() for item in items)
    links = [
        (member, item, len(items), item_degrees[item])
        for member, items in item_sets.items()
        for item in items
    ]

    columns = ["member", "item", "member_degree", "item_degree"]
    pairs = graph.find_overlapping_pairs(scattered.createDataFrame(links, columns))
    overlaps = (
        (a, b, len(item_sets[a] & item_sets[b])) for a, b in combinations(item_sets, 2)
    )
    assert_same_rows(pairs.collect(), [pair for pair in overlaps if pair[2] >= 2])


def test_communities_separate_rings_connected_by_high_degree_identifiers(
    spark, tmp_path
):
    all_users = range(1, 301)
    big_ring = range(1, 41)
    small_ring = range(41, 53)
    household = range(53, 55)
    visits = (
        [(user, "stock") for user in all_users]
        + [(user, "home") for user in household]
        + [(None, "home"), (60, None)]
    )
    for name, ring in (("big", big_ring), ("small", small_ring)):
        visits += [
            (user, f"{name}-{(user - ring[0]) // 4 + offset}")
            for user in ring
            for offset in (0, 1)
        ]
    addresses = [(user, "400001") for user in all_users] + [
        (70, "302009"),
        (71, "302009"),
        (None, "302001"),
    ]
    addresses += [(user, "302001") for user in big_ring] + [
        (user, "302002") for user in small_ring
    ]
    data_dir = write_shop(
        tmp_path,
        sessions=[
            {"session_id": key, "user_id": user, "device_id": name}
            for key, (user, name) in enumerate(visits)
        ],
        orders=[
            {
                "order_id": key,
                "user_id": user,
                "shipping_pincode": pincode,
                "gross_amount": 10,
            }
            for key, (user, pincode) in enumerate(addresses)
        ],
    )

    members = ring_communities(spark, data_dir).collect()
    labels = {row.user_id: row.community_id for row in members}
    assert group_by_component(labels) == [
        list(big_ring),
        list(small_ring),
        list(household),
    ]
    member = next(row for row in members if row.user_id == 54)
    assert (
        member.community_id,
        member.community_users,
        member.shared_devices,
        member.community_net_amount,
    ) == (53, 2, 2, 20)


def test_high_degree_account_does_not_merge_all_users_into_one_community(
    spark, tmp_path
):
    visits = [
        (user, f"device-{owner}") for owner in range(1, 400) for user in (0, owner)
    ]
    sessions = [
        {"session_id": key, "user_id": user, "device_id": name}
        for key, (user, name) in enumerate(visits)
    ]
    sizes = collect_by_key(
        ring_communities(spark, write_shop(tmp_path, sessions=sessions)),
        "user_id",
        "community_users",
    )
    assert max(sizes.values()) <= 81


def test_communities_detect_account_farms_of_any_size_and_ignore_generic_devices(
    spark, tmp_path
):
    rng = random.Random(7)
    boundaries = list(accumulate([80, 81, 200, 1000, 700], initial=1))
    farms = [range(start, end) for start, end in pairwise(boundaries)]
    visits = [
        (user, device)
        for user in range(1, 6000)
        for device in ("stock", "kiosk")
        if rng.random() < 1 / 3
    ]
    for farm in farms:
        # Each account in the last farm uses only half of the farm's devices.
        device_count = 3 if farm is farms[-1] else 6
        visits += [
            (user, f"{farm[0]}-{device}")
            for user in farm
            for device in rng.sample(range(6), device_count)
        ]
    data_dir = write_shop(
        tmp_path,
        sessions=[
            {"session_id": key, "user_id": user, "device_id": name}
            for key, (user, name) in enumerate(visits)
        ],
        orders=[
            {"order_id": user, "user_id": user, "shipping_pincode": farm[0]}
            for farm in farms
            for user in farm
        ],
    )
    assert group_by_component(
        collect_by_key(ring_communities(spark, data_dir), "user_id", "community_id")
    ) == list(map(list, farms))


def test_candidate_pair_count_grows_linearly_with_shared_items(spark, monkeypatch):
    pair_counts = []
    pairs_per_item = graph._pairs_per_item

    def pairs_per_item_spy(links):
        pair_counts.append(pairs_per_item(links).count())
        return pairs_per_item(links)

    monkeypatch.setattr(graph, "_pairs_per_item", pairs_per_item_spy)
    links = spark.range(200 * 60).selectExpr(
        "id div 60 AS member", "id % 60 AS item", "200 AS item_degree"
    )
    assert graph.find_overlapping_pairs(links).groupBy("shared").count().collect() == [
        (60, 19_900)
    ]
    assert pair_counts == [59 * 19_900]
