"""Find candidate spans for long duplicate substrings without shuffling any text.

A window is a substring of the minimum duplicate length. Its anchor is the minimum hash among its substrings of about
half that length (winnowing; Schleimer et al., 2003). Equal windows have equal anchors, so a window whose anchor
occurs in no other document cannot be duplicated there. Adjacent windows usually share an anchor, and each such
run is shuffled as one compact entry.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.llm.arrays import (
    read_uint64_windows,
    flatten_bytes,
    mix64,
    concat_ranges,
    releasing_memory,
    mark_run_starts,
    slice_batches,
)
from cartwarden.llm.corpus import repartition_without_coalescing

BUCKET_TEXT_BYTES = 8 << 20

_MAX_RUN_LENGTH = 4096
_HASH_BATCH_BYTES = 1 << 17
_PACK_BATCH_BYTES = 8 << 20
_ENTRY_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("count", "<i2"),
    ]
)


class AnchorRuns(NamedTuple):
    """Runs of ``count`` consecutive windows with the same ``anchor``, beginning at offset ``start`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group all windows of ``window_size`` bytes in the flattened texts into runs that share an anchor."""
    ngram_size = max(1, window_size // 2 - 1)
    words = read_uint64_windows(data, padding=window_size).astype(np.uint64) >> 8 * max(
        0, 8 - ngram_size
    )
    shifts = [*range(0, ngram_size - 8, 8), max(0, ngram_size - 8)]
    anchors = np.zeros(len(data) + window_size - ngram_size, np.uint64)
    for shift, multiplier in zip(
        shifts, mix64(np.arange(1, len(shifts) + 1)) | 1, strict=True
    ):
        anchors += words[shift : shift + len(anchors)] * multiplier
    width = 1
    while len(anchors) > len(data):
        step = min(width, len(anchors) - len(data))
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[offsets] = is_boundary[start_limits] = True
    num_splits = (start_limits - offsets[:-1]) // _MAX_RUN_LENGTH
    is_boundary[
        offsets[:-1].repeat(num_splits)
        + concat_ranges(np.ones_like(num_splits), num_splits) * _MAX_RUN_LENGTH
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    is_full_window = boundaries[:-1] < start_limits[row]
    run_starts = boundaries[:-1][is_full_window]
    row = row[is_full_window]
    return AnchorRuns(
        row,
        run_starts - offsets[row],
        np.diff(boundaries)[is_full_window],
        anchors[run_starts],
    )


def _build_entries(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    runs = compute_anchor_runs(*flatten_bytes(batch["bytes"]), window_size)
    doc_id, version = (
        batch[name].to_numpy()[runs.row] for name in ("doc_id", "version")
    )
    return np.rec.fromarrays(
        [runs.anchor, doc_id, version, runs.start, runs.count], dtype=_ENTRY_DTYPE
    ).view(np.ndarray)


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[np.ndarray]:
    """Yield entries for about ``_PACK_BATCH_BYTES`` of text at a time, regardless of the input batch size."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "bytes", _HASH_BATCH_BYTES):
        buffer.append(_build_entries(batch, window_size))
        buffered_bytes += batch["bytes"].nbytes
        if buffered_bytes >= _PACK_BATCH_BYTES:
            entries = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield entries
    if buffer:
        yield np.concatenate(buffer)


def _find_shared_anchors(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose anchor occurs in multiple documents, and one entry index per shared anchor."""
    order = np.argsort(entries["anchor"].copy())
    anchors = entries["anchor"][order]
    is_group_start = mark_run_starts(anchors)
    group_ids = np.cumsum(is_group_start) - 1
    is_new_document = (
        mark_run_starts(entries["doc_id"][order], entries["version"][order])
        & ~is_group_start
    )
    has_multiple_docs = (
        np.bincount(group_ids[is_new_document], minlength=is_group_start.sum()) > 0
    )
    is_shared = np.empty(len(entries), bool)
    is_shared[order] = has_multiple_docs[group_ids]
    return is_shared, order[is_group_start][has_multiple_docs]


def _pack_entries(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack entries into one compressed row per bucket.

    Entries whose anchor is shared within this batch are already known candidates. They are grouped under a salted
    anchor, and only one representative is copied to the unsalted bucket. This prevents skew from hot anchors.
    """
    is_shared, representative_indices = _find_shared_anchors(entries)
    entries = np.concatenate([entries, entries[representative_indices]])
    entries["anchor"][np.flatnonzero(is_shared)] ^= mix64(entries["doc_id"][:1] + 1)
    bucket_ids = (mix64(entries["anchor"].copy()) % num_buckets).astype(np.int64)
    order = np.sort(bucket_ids << 32 | np.arange(len(entries))) & 0xFFFFFFFF
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    chunks = np.split(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).take(order, axis=0),
        bucket_starts[1:],
    )
    # Transpose into byte planes so low-entropy bytes are adjacent and compress better.
    compressed = [
        pa.compress(chunk.T.tobytes(), "zstd", asbytes=True) for chunk in chunks
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]],
            "size": list(map(len, chunks)),
            "entries": compressed,
        }
    )


def _unpack_entries(packed: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(
            pa.decompress(compressed, size * _ENTRY_DTYPE.itemsize, "zstd"), np.uint8
        ).reshape(-1, size)
        for size, compressed in zip(
            packed["size"].to_pylist(), packed["entries"].to_pylist(), strict=True
        )
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(_ENTRY_DTYPE).ravel()


def find_candidate_runs(
    texts_df: DataFrame, window_size: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``start`` and ``stop`` for runs whose anchor occurs in multiple documents.

    ``texts_df`` must have non-null ``doc_id``, ``version`` and ``bytes`` columns. The result may contain duplicates.
    Each task holds the anchors for about ``bucket_text_bytes`` of text in memory at a time.
    """
    num_buckets = (
        texts_df.select(F.sum(F.length("bytes"))).first()[0] or 0
    ) // bucket_text_bytes + 1

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_entries(entries, num_buckets)
            for entries in _iter_entry_batches(batches, window_size)
            if len(entries)
        )

    def find_bucket_candidates(packed: pa.Table) -> pa.Table:
        entries = _unpack_entries(packed)
        entries = entries[_find_shared_anchors(entries)[0]]
        columns = {
            name: entries[name].copy() for name in ("doc_id", "version", "start")
        }
        return pa.table({**columns, "stop": entries["start"] + entries["count"]})

    # The salt depends on which rows share a batch, so row order must be deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "version")
    packed_df = repartition_without_coalescing(
        sorted_df.mapInArrow(pack_partition, "bucket long, size long, entries binary"),
        "bucket",
    )
    return packed_df.groupBy("bucket").applyInArrow(
        find_bucket_candidates, "doc_id long, version int, start int, stop int"
    )
