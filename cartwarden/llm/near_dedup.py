"""Near-duplicate detection with bottom-k MinHash sketches, without materializing candidate document pairs.

1. Sketch each document and collapse documents with identical shingle sets into one node.
2. Build an inverted index with prefix filtering. Similar nodes differ in a bounded number of sketch values, so they
   must share one of their rarest. Indexing only those values keeps boilerplate from creating long posting lists.
3. Assign each posting list to its most representative member, its hub. The lists of a near-duplicate group mostly
   share a hub, so a node's full shingle set is shuffled a few times rather than once per list.
4. Cluster each hub's nodes in tiles of bounded size with :func:`cartwarden.llm.bottom_k.cluster_similar_sets`. The
   first pass compares each block with the hub, which is linear. The second compares only the nodes still disconnected
   from the hub with the other blocks. That is superlinear if they span several blocks, so nodes that share too few
   shingles with any other group are pruned first. This exact filter rules out documents that only share a template.
5. Compute connected components over the resulting spanning edges to get the duplicate groups.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cartwarden.llm.bottom_k import (
    SetComparer,
    SimilarityConfig,
    cluster_similar_sets,
    shingle_sets,
)
from cartwarden.llm.corpus import (
    materialize_with_cleanup,
    make_unique_column_name,
    repartition_without_coalescing,
    staged,
    with_text_columns,
    deduplicate_documents,
)
from cartwarden.operators.graph import connected_components
from cartwarden.operators.joins import lookup_join

BLOCK_SHINGLES = 500_000
BLOCK_NODES = 1_000


def _with_bottom_k_sketch(
    docs: DataFrame, shingle_words: int, sketch_size: int | None
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a ``fingerprint`` of the full shingle set, and its smallest ``hashes``."""

    def compute_sketches(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(texts, shingle_words)
        set_sizes = np.diff(offsets)
        sketch_lengths = (
            set_sizes if sketch_size is None else np.minimum(set_sizes, sketch_size)
        )
        fingerprints = [
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        sketches = to_list_array(
            hashes[concat_ranges(offsets[:-1], sketch_lengths)],
            lengths_to_offsets(sketch_lengths),
        )
        return [pa.array(set_sizes), pa.array(fingerprints, pa.binary()), sketches]

    return with_text_columns(
        docs,
        compute_sketches,
        "n_shingles long, fingerprint binary, hashes array<long>",
        keep_text=False,
    )


def _build_inverted_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node by its rarest sketch values. Unique values count toward the prefix length but are not indexed."""
    sketch_values = nodes.selectExpr("node", "explode(hashes) AS value")
    frequencies = (
        sketch_values.groupBy("value")
        .agg(*alias_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    shared_values = (
        lookup_join(sketch_values, frequencies, "value", "inner")
        .groupBy("node")
        .agg(
            *alias_columns(
                rarest_first="sort_array(collect_list(struct(holders, value)))"
            )
        )
    )
    hub_score = "aggregate(rarest_first, 0L, (total, each) -> total + bigint(1000 * ln(each.holders)))"
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_mismatches = f"least({similarity.slack}, n_shingles * {denominator - numerator} DIV {numerator})"
    n_unique = f"least(n_shingles, {similarity.sketch_size}) - size(rarest_first)"
    return shared_values.join(nodes.select("node", "n_shingles"), "node").select(
        "node",
        "n_shingles",
        *alias_columns(typicality=hub_score),
        *alias_columns(
            value=f"explode(slice(rarest_first.value, 1, int(greatest(0, {max_mismatches} + 1 - ({n_unique})))))"
        ),
    )


def _assign_nodes_to_hubs(
    entries: DataFrame, block_shingles: int, block_nodes: int
) -> DataFrame:
    """Return one row per ``hub`` and ``node``, with the node's index values assigned to that hub and its ``load``."""
    hubs = entries.groupBy("value").agg(
        *alias_columns(hub="max(struct(typicality, node)).node", size="count(*)")
    )
    # Decimal sums are order-independent, so a retried task computes the same block count.
    load = f"CAST(least(1, greatest(n_shingles / {block_shingles}, 1 / {block_nodes})) AS decimal(8,7))"
    return (
        lookup_join(entries, hubs.filter("size > 1"), "value", "inner")
        .groupBy("hub", "node", "n_shingles")
        .agg(*alias_columns(listed="collect_list(value)", load=load))
    )


def _block_count_sql(members: str) -> str:
    return f"bigint(ceil(sum(IF({members}, load, 0))))"


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the shingle sets of the candidate nodes, which is cheaper than storing them for every document."""
    # The candidates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    candidates = candidates.selectExpr(
        "doc_id", "node", "fingerprint AS expected"
    ).hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(candidates, "doc_id")
    return (
        _with_bottom_k_sketch(texts, shingle_words, None)
        .filter("fingerprint = expected")
        .select("node", "hashes")
    )


def _find_links_in_tiles(
    tiles: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile and return edges from each node's ``label`` to the root label of its cluster."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_apart", "ascending"), ("node", "ascending")])
        comparer = SetComparer(*flatten_lists(tile["hashes"]), similarity)
        roots = cluster_similar_sets(
            comparer, tile["listed"].to_pylist(), tile["label"].to_pylist()
        )
        return pa.table({"a": list(roots), "b": list(roots.values())})

    tiles_with_shingles = lookup_join(
        tiles.select("hub", "tile", "node", "label", "listed", "is_apart"),
        node_shingles,
        "node",
    )
    return (
        repartition_without_coalescing(tiles_with_shingles, "hub", "tile")
        .groupBy("hub", "tile")
        .applyInArrow(cluster_tile, "a long, b long")
    )


def _build_hub_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    tile_expr = "explode(IF(node = hub, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks))))"
    with_block_counts = lookup_join(members, blocks, "hub").fillna(1, ["blocks"])
    return with_block_counts.select(
        "*", *alias_columns(label="node", is_apart="node <> hub", tile=tile_expr)
    )


def _find_unresolved_members(
    members: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-block hubs that still have disconnected nodes, each with its component ``label``.

    ``is_apart`` flags nodes disconnected from the hub, and ``is_crowded`` flags hubs where they exceed one block.
    """
    multi_block_members = lookup_join(members, blocks, "hub", "left_semi").selectExpr(
        "*", "node AS label", "hub AS hub_label"
    )
    labelled = _relabel_by_component(
        _relabel_by_component(multi_block_members, "label", components),
        "hub_label",
        components,
    )
    labelled = labelled.withColumn("is_apart", F.expr("label <> hub_label"))
    hubs = (
        labelled.filter("is_apart")
        .groupBy("hub")
        .agg(*alias_columns(is_crowded="sum(load) > 1"))
    )
    return lookup_join(labelled, hubs, "hub", "inner")


def _filter_link_candidates(
    labelled: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still link two components.

    Such an edge requires shingles that occur in multiple components. Their count in a disconnected node gives an upper
    bound (``reach``) on the set size of any match. A disconnected node is kept if some member of its hub is within that
    bound. A connected node is kept if it is within the bound of some disconnected node.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    nodes = labelled.groupBy("node", "label").agg(
        *alias_columns(is_apart="bool_or(is_apart)")
    )
    exploded = node_shingles.join(nodes, "node").selectExpr(
        "node", "label", "is_apart", "explode(hashes) AS shingle"
    )
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(*alias_columns(bridges="min(label) < max(label)"))
        .filter("bridges")
    )
    shared_counts = (
        lookup_join(
            exploded.filter("is_apart"), shared_shingles, "shingle", "left_semi"
        )
        .groupBy("node")
        .count()
    )

    has_min_overlap = f"is_apart AND count * {denominator} >= n_shingles * {numerator}"
    max_match_size = F.expr(
        f"IF({has_min_overlap}, count * {denominator + numerator} DIV {numerator} - n_shingles, 0)"
    )
    with_bounds = lookup_join(
        labelled, staged(shared_counts, "bridging-shingles"), "node"
    ).withColumn("reach", max_match_size)
    hub_bounds = with_bounds.groupBy("hub").agg(
        *alias_columns(smallest="min(n_shingles)", farthest="max(reach)")
    )
    candidates = lookup_join(with_bounds, hub_bounds, "hub").filter(
        "IF(is_apart, smallest <= reach, n_shingles <= farthest)"
    )
    return candidates.select(labelled.columns)


def _tiles_of_the_rest(labelled: DataFrame) -> DataFrame:
    """Pair each block of disconnected nodes with every later block. Blocks connected to the hub are ordered last."""
    # Always count one connected block, even if empty, so that a single disconnected block still gets a tile.
    n_connected_blocks = f"greatest(1, {_block_count_sql('NOT is_apart')})"
    block_counts = labelled.groupBy("hub").agg(
        *alias_columns(apart=_block_count_sql("is_apart"), joined=n_connected_blocks)
    )
    block_expr = "IF(is_apart, pmod(xxhash64(node), apart), apart + pmod(xxhash64(node), joined))"
    return (
        lookup_join(labelled, block_counts.filter("apart > 0"), "hub", "inner")
        .select("*", *alias_columns(block=block_expr))
        .select(
            "*",
            *alias_columns(
                other="explode(sequence(0, IF(is_apart, apart + joined, apart) - 1))"
            ),
        )
        .filter("other <> block")
        .select(
            "*",
            *alias_columns(
                tile="least(block, other) * (apart + joined) + greatest(block, other)"
            ),
        )
    )


def _relabel_by_component(
    df: DataFrame, label: str, components: DataFrame
) -> DataFrame:
    joined = lookup_join(df, components.toDF(label, "component"), label)
    return joined.withColumn(label, F.coalesce("component", label)).drop("component")


def _compute_components(edges: DataFrame) -> DataFrame:
    return staged(
        connected_components(edges).select("vertex", "component"), "components"
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int, block_nodes: int
) -> DataFrame:
    shingle_words = similarity.shingle_words
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text")
    sketches = staged(
        _with_bottom_k_sketch(texts, shingle_words, similarity.sketch_size), "sketches"
    )
    nodes = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            *alias_columns(
                doc_id="min(doc_id)",
                hashes="first(hashes)",
                first_row="min(struct(doc_id, version))",
            )
        )
    )
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    entries = staged(_build_inverted_index(nodes, similarity), "inverted-lists")
    members = staged(
        _assign_nodes_to_hubs(entries, block_shingles, block_nodes), "around-hubs"
    )
    node_shingles = staged(
        _compute_shingle_sets(
            docs, nodes.join(members, "node", "left_semi"), shingle_words
        ),
        "shingle-sets",
    )
    blocks = staged(
        members.groupBy("hub")
        .agg(*alias_columns(blocks=_block_count_sql("true")))
        .filter("blocks > 1"),
        "divided-hubs",
    )
    first_pass = _compute_components(
        _find_links_in_tiles(
            _build_hub_tiles(members, blocks), node_shingles, similarity
        )
    )
    unresolved = staged(
        _find_unresolved_members(members, blocks, first_pass), "unsettled"
    )
    candidates = unresolved.filter("NOT is_crowded").union(
        _filter_link_candidates(
            unresolved.filter("is_crowded"), node_shingles, similarity
        )
    )
    second_pass = _compute_components(
        _find_links_in_tiles(
            _tiles_of_the_rest(staged(candidates, "within-reach")),
            node_shingles,
            similarity,
        )
    )

    labelled = nodes.selectExpr("fingerprint", "first_row", "node AS label")
    labelled = staged(
        _relabel_by_component(
            _relabel_by_component(labelled, "label", first_pass), "label", second_pass
        ),
        "labelled-nodes",
    )
    canonical_rows = labelled.groupBy("label").agg(
        *alias_columns(original="min(first_row)")
    )
    dedup_columns = alias_columns(
        component_id="coalesce(original.doc_id, doc_id)",
        is_copy="struct(doc_id, version) <> original",
    )
    with_canonical = lookup_join(
        sketches, lookup_join(labelled, canonical_rows, "label"), "fingerprint"
    )
    return with_canonical.select("doc_id", "version", "n_shingles", *dedup_columns)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's near-duplicate group, and ``kept`` flags the rows with that id.
    Null texts and texts without words match nothing. Rows that share an id are each compared by their own text. Rows
    with a null id never link other rows and are never kept. Empty input returns no rows. A task holds two blocks, each
    of about ``block_shingles`` shingles or ``block_nodes`` documents; these settings affect only performance.
    """
    groups = materialize_with_cleanup(
        docs,
        "near-copies",
        lambda: _compute_duplicate_groups(
            docs, similarity, block_shingles, block_nodes
        ),
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        *alias_columns(kept="(doc_id = component_id) IS TRUE"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    One row is kept per group, even if several share its smallest id. Repeated rows without words are also deduplicated.
    """
    groups = materialize_with_cleanup(
        docs,
        "near-copies",
        lambda: _compute_duplicate_groups(
            docs, similarity, BLOCK_SHINGLES, BLOCK_NODES
        ),
    )
    duplicate_id_col = make_unique_column_name(docs, "copy_id")
    version_col = make_unique_column_name(docs, "version")
    duplicates = (
        groups.filter("is_copy")
        .select("doc_id", "version")
        .toDF(duplicate_id_col, version_col)
    )
    is_duplicate = (F.col("doc_id") == F.col(duplicate_id_col)) & (
        F.hash("text") == F.col(version_col)
    )
    return deduplicate_documents(
        docs.join(staged(duplicates, "copies"), is_duplicate, "left_anti"),
        groups,
        F.col("text"),
    )
