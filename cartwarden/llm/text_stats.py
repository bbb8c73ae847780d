"""Exact counts over full texts, used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartwarden.llm.arrays import (
    mark_window_coverage,
    assign_dense_ids,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from cartwarden.llm.corpus import with_text_columns
from cartwarden.llm.words import Words, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3


def with_text_counts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add the columns in ``COUNT_COLUMNS``, which are all 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    ``n_upper_words`` counts uppercase words, and ``n_letterless_words`` counts words with no letters.
    """
    return with_text_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        keep_text,
    )


def _compute_text_counts(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return segment_sums(np.asarray(vocab_values)[words.codes], words.offsets)

    vocab_bytes, word_offsets = flatten_bytes(words.vocabulary)
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            segment_sums(np.isin(vocab_bytes, list(_SYMBOLS)), word_offsets)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_mark_repeated_words(words), words.offsets),
        "n_lines": n_lines,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.flatten(), line_lists.offsets.to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.vocabulary)).to_numpy() > 0
    )[lines.codes]
    text_ids = offsets_to_segment_ids(lines.offsets)[has_word]
    distinct_line_text_ids = np.unique(
        lines.codes[has_word] * len(texts) + text_ids
    ) % len(texts)
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _mark_repeated_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + _REPEAT_WINDOW <= words.offsets[1:][text_ids]
    )
    ngram_ids = text_ids[starts]
    for step in range(_REPEAT_WINDOW):
        ngram_ids = assign_dense_ids(
            ngram_ids * len(words.vocabulary) + words.codes[starts + step]
        )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts] = np.bincount(ngram_ids)[ngram_ids] > 1
    return mark_window_coverage(is_repeated, _REPEAT_WINDOW)
