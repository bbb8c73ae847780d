"""Graph algorithms on an edge DataFrame with the columns ``a`` and ``b``.

The iterative algorithms contract the graph in each iteration, so a path of length n takes about log n iterations.
Each iteration is materialized to scratch storage, so losing an executor recomputes at most that iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join, union_all
from cartwarden.sources.scratch import materialize

_MEMBERS_PER_TILE = 500


def _edge_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("explode(array(a, b)) AS vertex")


def _join_vertex_attribute(
    edges_df: DataFrame, vertices_df: DataFrame, column: str
) -> DataFrame:
    """Add ``a_<column>`` and ``b_<column>`` from a DataFrame keyed by ``vertex``."""
    for side in ("a", "b"):
        edges_df = lookup_join(
            edges_df,
            vertices_df.selectExpr(f"vertex AS {side}", f"{column} AS {side}_{column}"),
            side,
        )
    return edges_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``vertex`` with its ``component``, identified by a representative vertex.

    Each iteration merges every vertex into the highest-degree vertex among itself and its neighbours, so a star
    contracts in one step. Ties are broken by hash, so a path roughly halves regardless of its vertex IDs.
    """
    mappings = []
    edges_df = materialize(_canonicalize_edges(edges_df, "a", "b"), "edges")
    while not edges_df.isEmpty():
        mappings.append(_best_neighbours(edges_df, seed=len(mappings)))
        labelled_df = _join_vertex_attribute(edges_df, mappings[-1], "component")
        edges_df = materialize(
            _canonicalize_edges(labelled_df, "a_component", "b_component"), "edges"
        )

    labels_df = (
        mappings.pop()
        if mappings
        else edges_df.selectExpr("a AS vertex", "b AS component")
    )
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.selectExpr(
            "vertex AS component", "component AS final"
        )
        labels_df = lookup_join(mapping_df, final_labels_df, "component").selectExpr(
            "vertex", "coalesce(final, component) AS component"
        )
    return labels_df


def _canonicalize_edges(edges_df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges_df.filter(f"{a} <> {b}")
        .selectExpr(f"least({a}, {b}) AS a", f"greatest({a}, {b}) AS b")
        .distinct()
    )


def _best_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    degrees_df = (
        _edge_endpoints(edges_df)
        .groupBy(*alias_columns(candidate="vertex"))
        .agg(*alias_columns(degree="count(*)"))
    )
    neighbours_df = lookup_join(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (vertex, candidate)"),
        degrees_df,
        "candidate",
    )
    best_candidate = (
        f"max(struct(degree, xxhash64({seed}, candidate), candidate)).candidate"
    )
    self_loops_df = degrees_df.withColumn("vertex", F.col("candidate"))
    return (
        neighbours_df.unionByName(self_loops_df)
        .groupBy("vertex")
        .agg(*alias_columns(component=best_candidate))
    )


def two_core(edges_df: DataFrame) -> DataFrame:
    """Return each ``vertex`` in the 2-core, the subgraph left after repeatedly removing degree-1 vertices.

    Pruning leaves only shortens a path by two per iteration, so each iteration also contracts degree-2 vertices.
    Their two edges are replaced by one, which records the vertex in ``via`` and the replaced edges' ``via``
    vertices in ``inner``. A contracted vertex is in the core if the edge that replaced it is.
    """
    edges_df = edges_df.selectExpr("a", "b", "IF(false, a, NULL) AS via")
    snapshots = []
    while True:
        low_degree_df = (
            _edge_endpoints(edges_df)
            .groupBy("vertex")
            .agg(*alias_columns(degree="count(*)"))
            .filter("degree <= 2")
        )
        if low_degree_df.filter("degree = 1").isEmpty():
            break
        pruned_df = _join_vertex_attribute(edges_df, low_degree_df, "degree").filter(
            "(a_degree = 1 OR b_degree = 1) IS NOT TRUE"
        )
        edges_df = materialize(
            _contract_degree_two_vertices(pruned_df, seed=len(snapshots)), "edges"
        )
        snapshots.append(edges_df)

    contracted_df = edges_df.select("via").dropna()
    for snapshot_df in reversed(snapshots):
        inner_vertices_df = snapshot_df.filter("inner IS NOT NULL").select(
            "via", "inner"
        )
        expand_expr = (
            "explode(array_compact(array(via, get(inner, 0), get(inner, 1)))) AS via"
        )
        contracted_df = contracted_df.join(inner_vertices_df, "via", "left").selectExpr(
            expand_expr
        )
    return _edge_endpoints(edges_df).distinct().union(contracted_df)


def _contract_degree_two_vertices(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each edge to one of its degree-2 endpoints, then contract the vertices that own both their edges."""
    owner_expr = f"""
        CASE WHEN a = b THEN NULL
             WHEN a_degree = 2 AND (b_degree IS NULL OR xxhash64({seed}, a) < xxhash64({seed}, b)) THEN a
             WHEN b_degree = 2 THEN b END"""
    edges_df = edges_df.withColumn("owner", F.expr(owner_expr))
    contracted_df = (
        edges_df.filter("owner IS NOT NULL")
        .groupBy("owner")
        .agg(
            *alias_columns(
                pair="collect_list(struct(IF(owner = a, b, a) AS far, via))",
                has_both="count(*) = 2",
            )
        )
        .selectExpr(
            "pair[0].far AS a",
            "IF(has_both, get(pair, 1).far, owner) AS b",
            "IF(has_both, owner, pair[0].via) AS via",
            "IF(has_both, pair.via, NULL) AS inner",
        )
    )
    return union_all(
        [edges_df.filter("owner IS NULL").select("a", "b", "via"), contracted_df]
    )


def find_overlapping_pairs(links: DataFrame) -> DataFrame:
    """Return member pairs ``a < b`` that share at least two items, with the item count in ``shared``.

    ``links`` holds distinct ``member`` and ``item`` pairs with ``item_degree``, and is read several times. This uses
    prefix filtering: the rarer of two shared items is neither member's most frequent item. Each member's most frequent
    item is therefore excluded from the self-join and counted afterwards, so sharing only a hot item yields no pair.
    """
    top_items_df = links.groupBy("member").agg(
        *alias_columns(top="max(struct(item_degree, item)).item")
    )
    prefix_df = materialize(
        lookup_join(links.select("member", "item"), top_items_df, "member").filter(
            "item <> top"
        ),
        "lesser-links",
    )
    pairs_df = (
        _pairs_per_item(prefix_df)
        .groupBy("a", "b", "a_top", "b_top")
        .agg(*alias_columns(shared="count(*)"))
    )
    for side, other_side in ("ab", "ba"):
        member_items_df = links.selectExpr(
            f"member AS {other_side}", f"item AS {side}_top", f"1 AS shares_{side}_top"
        )
        pairs_df = lookup_join(pairs_df, member_items_df, [other_side, f"{side}_top"])
    shared_expr = "shared + coalesce(shares_a_top, 0) + IF(a_top = b_top, 0, coalesce(shares_b_top, 0))"
    return pairs_df.select("a", "b", *alias_columns(shared=shared_expr)).filter(
        "shared >= 2"
    )


def _pairs_per_item(links: DataFrame) -> DataFrame:
    """Pair each item's members using a tiled self-join, which spreads high-degree items and members across tasks."""
    tile_counts_df = links.groupBy("item").agg(
        *alias_columns(tiles=f"ceil(count(*) / {_MEMBERS_PER_TILE})")
    )
    tiled_df = lookup_join(links, tile_counts_df, "item").selectExpr(
        "item",
        "member",
        "top",
        "pmod(xxhash64(member), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    left_df = tiled_df.toDF("item", "a", "a_top", "row", "column")
    right_df = tiled_df.toDF("item", "b", "b_top", "column", "row")
    # A fixed partition count stops AQE from coalescing tiles, which have small inputs but large join outputs.
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["item", "row", "column"]
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df, join_keys)
        .filter("a < b")
    )
