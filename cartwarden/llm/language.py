"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Spark counts the byte n-grams of every labelled text. Each language's counts are pruned to a static context tree of
bounded size, which :mod:`cartwarden.llm.ppm` uses to compute the code length of every byte of every text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.arrays import segment_sums, slice_batches
from cartwarden.llm.corpus import staged, with_text_columns
from cartwarden.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from cartwarden.operators.joins import lookup_join

UNDETERMINED = "und"
ORDER = 4
MAX_NODES = 1_000_000

_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one static context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length of each text in bits, with one column per language."""
        ngrams, offsets = extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        codes = encoded.indices.to_numpy()
        bits_by_language = (
            tree.code_lengths(unique_ngrams)[inverse] for tree in self.trees.values()
        )
        return np.column_stack(
            [
                segment_sums(ngram_bits.take(codes), offsets)
                for ngram_bits in bits_by_language
            ]
        )

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's most likely language, its posterior probability, and the bits per byte under its model."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores, bits_per_byte = np.zeros((2, len(texts)))
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.trees
        )
        if is_classifiable.any():
            texts = texts.filter(is_classifiable)
            bits = self.code_lengths(texts)
            min_bits = bits.min(axis=1)
            languages[is_classifiable] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[is_classifiable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_classifiable] = (
                min_bits / pc.binary_length(texts).to_numpy()
            )
        return [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_classifiable),
        ]


def count_ngrams(labelled_docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Return the ``count`` of each ``lang`` and ``gram`` over all texts, for every context of up to ``order`` bytes."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))],
                    "text",
                    _COUNT_BATCH_BYTES,
                ):
                    ngrams, counts = np.unique(
                        extract_ngrams(chunk["text"], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    length_markers = [1 << 8 * (length + 1) for length in range(order + 1)]
    suffixes = ", ".join(
        f"gram & {marker - 1}L | {marker}L" for marker in length_markers
    )
    return (
        labelled_docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(count_batch_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(*alias_columns(count="sum(count)"))
        .selectExpr("lang", f"explode(array({suffixes})) AS gram", "count")
        .groupBy("lang", "gram")
        .agg(*alias_columns(count="sum(count)"))
    )


def _prune_ngrams(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's most frequent n-grams. Their suffixes are at least as frequent, so they are kept too."""
    nodes_per_language = max_nodes // max(1, counts.select("lang").distinct().count())
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    histogram = (
        counts.groupBy("lang", "count")
        .agg(*alias_columns(nodes="count(*)"))
        .withColumn("nodes", cumulative_nodes)
    )
    min_counts = (
        histogram.filter(F.col("nodes") <= nodes_per_language)
        .groupBy("lang")
        .agg(*alias_columns(least="min(count)"))
    )
    return (
        lookup_join(counts, min_counts, "lang", "inner")
        .filter("count >= least")
        .drop("least")
    )


def train_language_model(
    labelled_docs: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    ``max_nodes`` caps the model size, and thus the data collected to the driver and sent to tasks, at under 50 bytes
    per node. This budget is split equally between languages. A byte whose context was pruned is encoded with a PPM
    escape, like any unseen byte.
    """
    nodes = _prune_ngrams(
        staged(count_ngrams(labelled_docs, order), "gram-counts"), max_nodes
    ).toArrow()
    trees = {}
    for lang in sorted(nodes["lang"].unique().to_pylist()):
        lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang))
        trees[lang] = ContextTree(
            lang_nodes["gram"].to_numpy(), lang_nodes["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and ``bits_per_byte`` to every row.

    Only ``text`` is read, without truncation. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first.
    """
    return with_text_columns(
        docs,
        model.predict,
        "lang_pred string, score double, bits_per_byte double",
        keep_text,
    )
