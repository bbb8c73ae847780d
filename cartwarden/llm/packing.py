"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit in one.

Bin packing shuffles only the lengths. They are hash-partitioned into pools of bounded size, and each pool is packed by
:mod:`cartwarden.llm.bins`. Local search concentrates a pool's unused capacity in a few sequences. A second pass repacks
the underfull sequences from all pools, so that wasted capacity does not grow with the number of pools.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    releasing_memory,
    run_starts_to_offsets,
    mark_run_starts,
    slice_batches,
)
from cartwarden.llm.bins import Bin, best_fit_decreasing, improve_by_swaps
from cartwarden.llm.corpus import repartition_without_coalescing, staged, text_or_empty
from cartwarden.llm.word_encoder import WordEncoder

CAPACITY = 2048
POOL_PIECES = 50_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, fill long, n_pieces long"
)
_SLICE_BYTES = 1_600_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the result into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, ``length`` and
    ``token_ids``. Null or empty text yields only the EOS token. Every row is encoded, including those with null or
    duplicate ids. Empty input returns no rows, and other columns are dropped. ``tokenizer_file`` is read on the driver.
    With ``as_bytes``, ``token_ids`` is a binary value of little-endian 32-bit integers instead of an array.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(tokenizer_json)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            piece_tokens = (
                to_binary_array(ids.astype("<u4").view(np.uint8), 4 * bounds)
                if as_bytes
                else to_list_array(ids, bounds)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": piece_tokens,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(text=F.make_valid_utf8(text_or_empty())),
    )
    return texts.mapInArrow(
        tokenize_batches,
        f"{_PIECE_SCHEMA}, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, starting from its existing sequences, if any. Each sequence takes the id of its first item."""
    is_packed = "sequence_id" in pool.column_names
    pool = pool.sort_by(
        [
            (key, "ascending")
            for key in (["sequence_id", "item"] if is_packed else ["item"])
        ]
    )
    items = pool["item"].to_numpy()
    lengths = pool["length"].to_numpy()
    sizes = lengths.tolist()
    if is_packed:
        bounds = run_starts_to_offsets(mark_run_starts(pool["sequence_id"].to_numpy()))
        bins: list[Bin] = [list(range(start, end)) for start, end in pairwise(bounds)]
    else:
        bins = best_fit_decreasing(sizes, capacity)
    bins = improve_by_swaps(bins, sizes, capacity)

    order = np.concatenate(bins)
    bounds = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_indices = offsets_to_segment_ids(bounds)
    token_offsets = lengths_to_offsets(lengths[order])
    return pa.table(
        {
            "item": items[order],
            "length": lengths[order],
            "sequence_id": items[order][bounds[bin_indices]],
            "offset": token_offsets[:-1] - token_offsets[bounds[bin_indices]],
            "fill": np.diff(token_offsets[bounds])[bin_indices],
            "n_pieces": np.diff(bounds)[bin_indices],
        }
    )


def _pack_in_pools(
    df: DataFrame, partition_key: str, capacity: int, pool_pieces: int
) -> DataFrame:
    n_pools = df.count() // pool_pieces + 1
    pooled = repartition_without_coalescing(
        df.withColumn(
            "pool",
            F.pmod(F.xxhash64(F.lit(partition_key), partition_key), F.lit(n_pools)),
        ),
        "pool",
    )
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), _PLACEMENT_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, with the pieces of a sequence laid out contiguously.

    Rows without a ``length`` between 1 and ``capacity`` get nulls. Duplicate rows are packed independently, and
    empty input returns no rows. A task packs about ``pool_pieces`` pieces at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = pieces.select(
        *alias_columns(
            item="monotonically_increasing_id()",
            length="bigint(length)",
            row="struct(*)",
        )
    )
    indexed = staged(indexed, "pieces")
    lengths = indexed.select("item", "length")

    short_pieces = lengths.filter(F.col("length").between(1, capacity - 1))
    packed = staged(
        _pack_in_pools(short_pieces, "item", capacity, pool_pieces), "packed"
    )
    underfull = packed.filter(F.col("fill") < capacity).select(
        "item", "length", "sequence_id"
    )
    placements = (
        _pack_in_pools(underfull, "sequence_id", capacity, pool_pieces)
        .union(packed.filter(F.col("fill") == capacity))
        .select("item", "sequence_id", "offset")
        .union(
            lengths.filter(F.col("length") == capacity).selectExpr("item", "item", "0L")
        )
    )
    return indexed.join(staged(placements, "places"), "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``token_ids`` and each piece's document and span."""
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, token_ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*alias_columns(n_tokens="sum(length)", pieces=sorted_pieces))
        .select(
            "sequence_id",
            "n_tokens",
            *alias_columns(
                doc_ids="pieces.doc_id", starts="pieces.start", lengths="pieces.length"
            ),
            *alias_columns(token_ids="flatten(pieces.token_ids)"),
        )
    )
