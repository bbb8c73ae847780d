"""Exact substring deduplication with sharded suffix arrays: remove long substrings found in an earlier document.

1. :mod:`cartwarden.llm.anchors` filters out the windows that cannot be duplicates, which is most of them.
2. The remaining candidates are extracted as short segments, one per run of windows with the same anchor. Regions and
   segments are deduplicated before the shuffle, so a passage that occurs in a billion documents is sorted once.
3. Segments are sharded by anchor, which co-locates all equal windows. The windows of a skewed anchor, one with too
   many distinct segments, are sharded by their content instead.
4. Each shard builds its suffix array block by block. Equal windows are adjacent in it, and those in the earliest
   document are the first occurrences.
5. A candidate window that is not a first occurrence is a duplicate, and its bytes are removed.

Documents are ordered by ``doc_id``; different texts with the same id are ordered by their hash, ``version``. Sets of
positions are stored as ``bounds``, an ascending list of alternating start and end offsets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.anchors import compute_anchor_runs, find_candidate_runs
from cartwarden.llm.arrays import (
    to_binary_array,
    assign_dense_ids,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    releasing_memory,
    run_starts_to_offsets,
    mark_run_starts,
    slice_batches,
)
from cartwarden.llm.corpus import (
    materialize_with_cleanup,
    make_unique_column_name,
    repartition_without_coalescing,
    staged,
    text_or_empty,
)
from cartwarden.llm.suffix_sort import BlockwiseSuffixSorter
from cartwarden.operators.joins import lookup_join

MIN_LENGTH = 50
SHARD_BYTES = 2 << 20

_DOCUMENT_KEYS = ["doc_id", "version"]
_SEGMENT_BATCH_BYTES = 1 << 17


def _symmetric_difference_sql(left: str, right: str) -> str:
    return f"sort_array(concat(array_except({left}, {right}), array_except({right}, {left})))"


def _merge_runs_to_bounds(runs: DataFrame, output_col: str) -> DataFrame:
    """Merge disjoint or identical runs into bounds, dropping positions where one run ends and another starts."""
    bounds_sql = _symmetric_difference_sql("collect_list(start)", "collect_list(stop)")
    return runs.groupBy(*_DOCUMENT_KEYS).agg(F.expr(bounds_sql).alias(output_col))


def _extract_distinct_regions(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract candidate regions as ``starts``, ``sizes`` and ``bytes``, keeping each only in its earliest document.

    This deduplicates exact copies and boilerplate before they are split into many overlapping segments.
    """
    region_sql = f"string(substring(data, suspect[at] + 1, suspect[at + 1] - suspect[at] + {window_size - 1}))"
    regions_sql = f"transform(sequence(0, size(suspect) - 2, 2), at -> struct(suspect[at] AS start, {region_sql} AS region))"
    # Bind the bytes to a lambda argument, because every read of a binary column copies it.
    regions_sql = f"transform(array(bytes), data -> {regions_sql})[0]"
    regions = texts.join(candidates, _DOCUMENT_KEYS).selectExpr(
        *_DOCUMENT_KEYS, f"inline({regions_sql})"
    )
    return (
        _keep_earliest_occurrence(
            regions.groupBy(*_DOCUMENT_KEYS, "region").agg(
                *alias_columns(starts="collect_list(start)")
            ),
            "region",
        )
        .selectExpr(*_DOCUMENT_KEYS, "region", "explode(starts) AS start")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            *alias_columns(
                kept="collect_list(struct(start, octet_length(region) AS size, region))"
            )
        )
        .select(
            *_DOCUMENT_KEYS,
            *alias_columns(
                starts="kept.start",
                sizes="kept.size",
                bytes="binary(array_join(kept.region, ''))",
            ),
        )
    )


def _segments(regions: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the distinct segments of each document's regions, with all their start offsets in that document."""
    data, _ = flatten_bytes(regions["bytes"])
    region_starts, row_offsets = flatten_lists(regions["starts"])
    region_offsets = lengths_to_offsets(flatten_lists(regions["sizes"])[0])

    runs = compute_anchor_runs(data, region_offsets, window_size)
    row_ids = offsets_to_segment_ids(row_offsets)[runs.row]
    starts = region_starts[runs.row] + runs.start
    sizes = runs.count + window_size - 1
    segments = to_binary_array(
        data[concat_ranges(region_offsets[runs.row] + runs.start, sizes)],
        lengths_to_offsets(sizes),
    )
    group_ids = assign_dense_ids(
        assign_dense_ids(segments) * regions.num_rows + row_ids
    )
    order = np.argsort(group_ids, kind="stable")
    group_offsets = run_starts_to_offsets(mark_run_starts(group_ids[order]))
    first_indices = order[group_offsets[:-1]]
    return pa.record_batch(
        {
            "anchor": runs.anchor[first_indices].view(np.int64),
            "segment": segments.take(first_indices),
            "doc_id": regions["doc_id"].take(row_ids[first_indices]),
            "version": regions["version"].take(row_ids[first_indices]),
            "starts": to_list_array(starts[order].astype(np.int32), group_offsets),
        }
    )


def _keep_earliest_occurrence(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the earliest document. Later copies cannot contain a first occurrence."""
    earliest = df.groupBy(*key_cols).agg(
        *alias_columns(first="min(struct(doc_id, version, starts))")
    )
    return earliest.select(*key_cols, "first.*")


def _extract_distinct_segments(regions: DataFrame, window_size: int) -> DataFrame:
    @releasing_memory
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _segments(batch, window_size)
            for batch in slice_batches(batches, "bytes", _SEGMENT_BATCH_BYTES)
        )

    schema = "anchor long, segment binary, doc_id long, version int, starts array<int>"
    return _keep_earliest_occurrence(
        regions.mapInArrow(extract_segments, schema), "anchor", "segment"
    )


def _assign_shards(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    size_aggs = alias_columns(
        size="sum(length(segment))",
        as_windows=f"sum(length(segment) - {window_size - 1}) * {window_size}",
    )
    skewed_anchors = staged(
        segments.groupBy("anchor").agg(*size_aggs).filter(F.col("size") > shard_bytes),
        "crowded-anchors",
    )
    windows = (
        lookup_join(segments, skewed_anchors, "anchor", "left_semi")
        .selectExpr(
            "*", f"explode(sequence(0, length(segment) - {window_size})) AS shift"
        )
        .groupBy(
            *_DOCUMENT_KEYS,
            *alias_columns(segment=f"substring(segment, shift + 1, {window_size})"),
        )
        .agg(
            *alias_columns(
                starts="flatten(collect_list(transform(starts, start -> start + shift)))"
            )
        )
        .withColumn("anchor", F.xxhash64("segment"))
    )
    byte_counts = segments.selectExpr("length(segment) AS size").union(
        skewed_anchors.selectExpr("as_windows - size")
    )
    n_shards = (byte_counts.select(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    non_skewed = lookup_join(segments, skewed_anchors, "anchor", "left_anti")
    combined = non_skewed.unionByName(
        _keep_earliest_occurrence(windows, "anchor", "segment")
    )
    return combined.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    ).drop("anchor")


def _find_first_occurrence_runs(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of windows that do not occur in any earlier document."""
    shard = shard.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    doc_ranks = np.cumsum(
        mark_run_starts(*(shard[name].to_numpy() for name in _DOCUMENT_KEYS))
    )
    data, offsets = flatten_bytes(shard["segment"].combine_chunks())
    segment_ids = offsets_to_segment_ids(offsets)

    sorter = BlockwiseSuffixSorter(data)
    blocks, is_group_start, last_suffix = [], [], None
    for block in sorter.sorted_blocks(
        concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    ):
        predecessors = np.append(
            block[0] if last_suffix is None else last_suffix, block[:-1]
        )
        blocks.append(block)
        is_group_start.append(
            ~sorter.share_prefix(predecessors, block, window_size)
            | (predecessors == block)
        )
        last_suffix = block[-1]
    suffixes = np.concatenate(blocks)
    group_offsets = run_starts_to_offsets(np.concatenate(is_group_start))

    suffix_doc_ranks = doc_ranks[segment_ids[suffixes]]
    is_first = np.zeros(len(data), bool)
    is_first[suffixes] = suffix_doc_ranks == np.minimum.reduceat(
        suffix_doc_ranks, group_offsets[:-1]
    ).repeat(np.diff(group_offsets))
    run_offsets = run_starts_to_offsets(mark_run_starts(is_first, segment_ids))
    run_starts, run_lengths = (
        values[is_first[run_offsets[:-1]]]
        for values in (run_offsets[:-1], np.diff(run_offsets))
    )

    starts, start_offsets = flatten_lists(shard["starts"].take(segment_ids[run_starts]))
    run_ids = offsets_to_segment_ids(start_offsets)
    run_segment_ids = segment_ids[run_starts][run_ids]
    starts = (starts + run_starts[run_ids] - offsets[run_segment_ids]).astype(np.int32)
    doc_keys = {name: shard[name].take(run_segment_ids) for name in _DOCUMENT_KEYS}
    return pa.table(
        {
            **doc_keys,
            "start": starts,
            "stop": starts + run_lengths[run_ids].astype(np.int32),
        }
    )


def _find_repeated_bounds(
    docs: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        *alias_columns(version=F.hash("text"), bytes=text_or_empty().cast("binary")),
    )
    candidates = staged(
        _merge_runs_to_bounds(
            find_candidate_runs(texts, window_size, 4 * shard_bytes), "suspect"
        ),
        "suspect-windows",
    )
    regions = staged(
        _extract_distinct_regions(texts, candidates, window_size), "suspect-regions"
    )
    segments = staged(_extract_distinct_segments(regions, window_size), "segments")
    first_occurrences = (
        repartition_without_coalescing(
            _assign_shards(segments, window_size, shard_bytes), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_first_occurrence_runs(shard, window_size),
            "doc_id long, version int, start int, stop int",
        )
    )
    # The bytes of a run extend window_size - 1 past its end bound, so it may touch or overlap the next run.
    has_gap = (
        "IF(i % 2 = 0, get(wide, i - 1) < bound, bound < get(wide, i + 1)) IS NOT FALSE"
    )
    return (
        candidates.join(
            _merge_runs_to_bounds(first_occurrences, "original"), _DOCUMENT_KEYS, "left"
        )
        .select(
            *_DOCUMENT_KEYS,
            *alias_columns(
                repeated=_symmetric_difference_sql(
                    "suspect", "coalesce(original, array())"
                )
            ),
        )
        .select(
            *_DOCUMENT_KEYS,
            *alias_columns(
                wide=f"transform(repeated, (bound, i) -> bound + i % 2 * {window_size - 1})"
            ),
        )
        .select(
            *_DOCUMENT_KEYS,
            *alias_columns(bounds=f"filter(wide, (bound, i) -> {has_gap})"),
        )
    )


def with_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges, ``begin`` to ``end``, duplicated from earlier documents.

    A byte of the UTF-8 text is in a span if it is part of a ``min_length``-byte substring that also occurs in a
    document with a smaller ``doc_id``. Repeats within one document are ignored, and matches never cross document
    boundaries. Null, empty and short texts have no spans. Rows with a null id have no spans and are never matched
    against. Identical rows get identical results, and empty input returns no rows. Each task sorts about
    ``shard_bytes`` of text at a time.
    """
    repeated_bounds = materialize_with_cleanup(
        docs,
        "repeated-spans",
        lambda: _find_repeated_bounds(docs, min_length, shard_bytes),
    )
    id_col, version_col, bounds_col = temp_cols = [
        make_unique_column_name(docs, name)
        for name in ("other_id", "version", "bounds")
    ]
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.hash("text") == F.col(version_col)
    )

    def select_bounds(parity: int) -> Column:
        return F.filter(
            F.coalesce(bounds_col, F.array()), lambda _, index: index % 2 == parity
        )

    spans = F.zip_with(
        select_bounds(0),
        select_bounds(1),
        lambda begin, end: F.struct(*alias_columns(begin=begin, end=end)),
    )
    return (
        docs.join(repeated_bounds.toDF(*temp_cols), join_condition, "left")
        .withColumn("repeated_spans", spans)
        .drop(*temp_cols)
    )


def _remove_spans(get_spans: Callable[[Column], tuple[Column, Column]]) -> Column:
    """Return the text with spans removed. ``get_spans`` maps the text's bytes to the spans' begin and end offsets."""

    def concat_gaps(data: Column) -> Column:
        begins, ends = get_spans(data)
        gaps = F.array_prepend(ends, 0), F.array_append(begins, F.length(data))
        # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
        return F.array_join(
            F.zip_with(
                *gaps,
                lambda begin, end: F.substring(data, begin + 1, end - begin).cast(
                    "string"
                ),
            ),
            "",
        )

    # Bind the bytes to a lambda argument to avoid copying them for every span.
    return F.transform(F.array(text_or_empty().cast("binary")), concat_gaps)[0]


def with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the exact bytes outside ``repeated_spans``. Multi-byte characters may be split."""
    spans = F.col("repeated_spans")
    return docs.withColumn(
        "kept_bytes",
        _remove_spans(lambda _: (spans["begin"], spans["end"])).cast("binary"),
    )


def _align_spans_to_characters(data: Column) -> tuple[Column, Column]:
    """Shrink each span to UTF-8 character boundaries."""

    def align(position: Column, direction: int) -> Column:
        is_continuation = [
            F.substring(data, position + direction * step + 1, 1).between(
                b"\x80", b"\xbf"
            )
            for step in range(3)
        ]
        return position + direction * F.when(~is_continuation[0], 0).when(
            ~is_continuation[1], 1
        ).when(~is_continuation[2], 2).otherwise(3)

    begins = F.transform("repeated_spans", lambda span: align(span["begin"], 1))
    return begins, F.zip_with(
        begins,
        "repeated_spans",
        lambda begin, span: F.greatest(begin, align(span["end"], -1)),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return every row with its ``repeated_spans`` removed from ``text``. Partially covered characters are kept."""
    deduped_text = F.when(
        F.size("repeated_spans") > 0, _remove_spans(_align_spans_to_characters)
    ).otherwise(F.col("text"))
    return with_repeated_spans(docs, min_length).withColumn("text", deduped_text)
