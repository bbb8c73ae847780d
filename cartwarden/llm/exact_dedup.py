"""Skew-aware exact deduplication that avoids shuffling heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them, and the ids to keep are
broadcast so their duplicates are resolved map-side. Only the remaining digests are shuffled, and none of them
accounts for more than ``1 / (counters + 1)`` of the rows. Only built-in DataFrame operations are used.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as the empty string. Each group
keeps its largest ``doc_id``. Every row counts towards its group's size, but rows with a null id are never kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.corpus import (
    make_unique_column_name,
    staged,
    text_or_empty,
    deduplicate_documents,
)
from cartwarden.operators.joins import lookup_join

COUNTERS = 999
BLOCK_ROWS = 1 << 20
MERGE_FAN_IN = 1000


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text."""
    text = text_or_empty()
    # For pure ASCII text, lower() is equivalent to translate() and much faster.
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(F.when(is_ascii, F.lower(text)).otherwise(translated), 256))


def find_heavy_hitter_candidates(
    digests_df: DataFrame,
    num_rows: int,
    counters: int,
    block_rows: int = BLOCK_ROWS,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return up to ``counters`` (``digest``, ``weight``) rows, including all with a count above ``num_rows / (counters + 1)``.

    Each block of rows is summarized independently, and the summaries are merged by tree reduction (Agarwal et al.,
    Mergeable Summaries, 2012). A weight never exceeds the true count and underestimates it by at most that bound.
    """
    num_blocks = num_rows // block_rows + 1
    # Assign blocks by row position rather than by digest, so a hot digest is spread across all blocks.
    block_id = F.pmod(
        F.xxhash64(F.expr(f"monotonically_increasing_id() DIV {block_rows}")),
        num_blocks * fan_in,
    )
    summaries_df = _merge_and_prune_counters(
        digests_df.select("digest", *alias_columns(block=block_id, weight="1L")),
        counters,
    )
    while True:
        summaries_df = _merge_and_prune_counters(
            summaries_df.withColumn("block", F.pmod("block", F.lit(num_blocks))),
            counters,
        )
        if num_blocks == 1:
            return summaries_df.drop("block")
        num_blocks = -(-num_blocks // fan_in)


def _merge_and_prune_counters(weighted_df: DataFrame, counters: int) -> DataFrame:
    """Sum each block's weights by digest, subtract the weight ranked ``counters + 1``, and keep positive results."""
    rank_window = Window.partitionBy("block").orderBy(F.desc("weight"))
    cutoff_weight = F.max(F.expr(f"IF(place > {counters}, weight, 0)")).over(
        Window.partitionBy("block")
    )
    return (
        weighted_df.groupBy("block", "digest")
        .agg(*alias_columns(weight="sum(weight)"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {counters + 1}")
        .select(
            "block", "digest", *alias_columns(weight=F.col("weight") - cutoff_weight)
        )
        .filter("weight > 0")
    )


def _aggregate_by_digest(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        *alias_columns(keep_id="max(doc_id)", group_size="count(*)")
    )


def find_heavy_hitter_groups(
    digests_df: DataFrame, counters: int = COUNTERS
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for groups with more than ``1 / (counters + 1)`` of all rows.

    The result has at most ``counters`` rows, regardless of corpus size.
    """
    num_rows = digests_df.count()
    candidates_df = find_heavy_hitter_candidates(digests_df, num_rows, counters).select(
        "digest"
    )
    exact_counts_df = _aggregate_by_digest(
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
    )
    return staged(
        exact_counts_df.filter(F.col("group_size") > num_rows // (counters + 1)),
        "heavy-digests",
    )


def _assign_non_skewed_groups(
    digests_df: DataFrame, heavy_hitters_df: DataFrame
) -> DataFrame:
    non_skewed_df = digests_df.join(
        F.broadcast(heavy_hitters_df), "digest", "left_anti"
    )
    return lookup_join(
        non_skewed_df,
        _aggregate_by_digest(non_skewed_df).filter("group_size > 1"),
        "digest",
    ).select(
        "digest",
        "doc_id",
        *alias_columns(
            keep_id="coalesce(keep_id, doc_id)", group_size="coalesce(group_size, 1)"
        ),
    )


def _compute_digests(docs_df: DataFrame) -> DataFrame:
    return staged(
        docs_df.select("doc_id", *alias_columns(digest=text_digest())), "digests"
    )


def find_exact_duplicate_groups(
    docs_df: DataFrame, counters: int = COUNTERS
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Identical input rows produce identical output rows, and an empty input produces an empty result.
    """
    digests_df = _compute_digests(docs_df)
    heavy_hitters_df = find_heavy_hitter_groups(digests_df, counters)
    groups_df = digests_df.join(F.broadcast(heavy_hitters_df), "digest").unionByName(
        _assign_non_skewed_groups(digests_df, heavy_hitters_df)
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        *alias_columns(kept="(doc_id = keep_id) IS TRUE"),
        "digest",
    )


def drop_exact_duplicates(docs_df: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Drop exact duplicates, preserving all columns. If several duplicates share the largest id, keep only one."""
    digests_df = _compute_digests(docs_df)
    heavy_hitters_df = find_heavy_hitter_groups(digests_df, counters)
    digest_col = make_unique_column_name(docs_df, "digest")
    other_id_col = make_unique_column_name(docs_df, "other_id")
    digest_matches = text_digest() == F.col(digest_col)

    keep_ids_df = heavy_hitters_df.select("digest", "keep_id").toDF(
        digest_col, other_id_col
    )
    drop_ids_df = (
        _assign_non_skewed_groups(digests_df, heavy_hitters_df)
        .filter("doc_id < keep_id")
        .select("digest", "doc_id")
        .toDF(digest_col, other_id_col)
    )
    filtered_df = docs_df.join(
        F.broadcast(keep_ids_df),
        digest_matches & (F.col("doc_id") != F.col(other_id_col)),
        "left_anti",
    )
    retained_df = filtered_df.join(
        staged(drop_ids_df, "copies"),
        digest_matches & (F.col("doc_id") == F.col(other_id_col)),
        "left_anti",
    )
    return deduplicate_documents(retained_df, digests_df, text_digest())
