"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions can capture that an insult is more toxic when a group is also mentioned, which a linear model
cannot. Spark counts every term in every training text and selects those associated with the label, so the thousands of
neutral words in a long text add no noise. Training uses iterative parameter mixing (McDonald et al., 2010): the current
model is trained on each bounded-size shard, and Spark averages the results. No examples are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.arrays import (
    find_in_sorted,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    sorted_unique_per_segment,
)
from cartwarden.llm.corpus import staged, with_text_columns
from cartwarden.llm.factorization import FactorizationMachine, TrainingConfig
from cartwarden.llm.words import split_words, word_hashes
from cartwarden.sources.scratch import scratch_scope

STEM_LETTERS = 5
MAX_EXAMPLES = 2_000_000
MAX_TERMS = 20_000
MIN_G_STATISTIC = 12.0
RANK = 8
PASSES = 4
SHARD_EXAMPLES = 25_000


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit hashes of each text's terms, and the per-text offsets.

    The terms are the lowercased alphanumeric tokens and their first ``STEM_LETTERS`` characters. These prefixes act
    as stems, so unseen inflections of a known word still match.
    """
    words = split_words(texts)
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+"
    )
    is_nonempty = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    tokens = token_lists.flatten().filter(is_nonempty)
    hashes = np.column_stack(
        [
            word_hashes(tokens),
            word_hashes(pc.utf8_slice_codeunits(tokens, 0, STEM_LETTERS)),
        ]
    )
    terms_per_word = to_list_array(
        hashes.ravel().astype(np.int32),
        2 * lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )
    terms, word_offsets = flatten_lists(terms_per_word.take(words.codes))
    return sorted_unique_per_segment(terms, word_offsets[words.offsets])


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms, and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def features(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map term hashes to feature indices, dropping out-of-vocabulary terms."""
        in_vocab, features = find_in_sorted(self.terms, terms)
        return features, lengths_to_offsets(in_vocab)[offsets]

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Return the probability that each text is toxic."""
        return [
            pa.array(self.machine.probabilities(*self.features(*hash_terms(texts))))
        ]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the label and terms of each training text. The label sample is bounded in size, so it is broadcast."""

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*hash_terms(texts))]

    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(toxic="int(max(toxic))"))
    )
    sampled_labels = doc_labels.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(doc_labels.count() or 1))
        < max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return with_text_columns(
        labelled_docs, extract_terms, "terms array<int>", keep_text=False
    )


def _select_informative_terms(
    examples: DataFrame,
    n_total: int,
    n_toxic: int,
    max_terms: int,
    min_g_statistic: float,
) -> np.ndarray:
    """Return the terms most associated with the label, using a G-test on each term's 2x2 contingency table."""
    n_clean = n_total - n_toxic
    contingency_cells = {
        "in_toxic": f"present * {n_toxic}D",
        "(present - in_toxic)": f"present * {n_clean}D",
        f"({n_toxic} - in_toxic)": f"({n_total} - present) * {n_toxic}D",
        f"({n_clean} - present + in_toxic)": f"({n_total} - present) * {n_clean}D",
    }
    g_statistic_sql = " + ".join(
        f"IF({observed} > 0, 2 * {observed} * ln({observed} * {n_total}D / ({expected})), 0)"
        for observed, expected in contingency_cells.items()
    )
    top_terms = (
        examples.selectExpr("explode(terms) AS term", "toxic")
        .groupBy("term")
        .agg(*alias_columns(present="count(*)", in_toxic="sum(toxic)"))
        .select("term", *alias_columns(evidence=g_statistic_sql))
        .filter(F.col("evidence") >= min_g_statistic)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array(
        sorted(row.term for row in staged(top_terms, "telling-terms").collect()),
        np.int32,
    )


def _build_training_shards(
    examples: DataFrame, model: ToxicityModel, n_shards: int
) -> DataFrame:
    """Return one row per shard, with the labels and the features of its examples."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_list_array(*model.features(*flatten_lists(batch["terms"])))
            yield batch.drop_columns("terms").append_column("features", features)

    return (
        examples.selectExpr("bigint(doc_id) AS doc_id", "toxic", "terms")
        .mapInArrow(featurize, "doc_id long, toxic int, features array<long>")
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)))
        .agg(
            *alias_columns(
                examples="sort_array(collect_list(struct(doc_id, toxic, features)))"
            )
        )
        .selectExpr("examples.toxic", "examples.features")
    )


def _train_and_average(
    shards: DataFrame, machine: FactorizationMachine, config: TrainingConfig, seed: int
) -> FactorizationMachine:
    """Train ``machine`` on each shard and average the resulting parameters, weighted by shard size."""
    columns = [
        "weight",
        *(f"factor_{index}" for index in range(1, machine.table.shape[1])),
    ]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, features in zip(batch["toxic"], batch["features"], strict=True):
                params = machine.fitted(
                    *flatten_lists(features.values),
                    labels.values.to_numpy(),
                    config,
                    seed,
                ).table
                metadata = {
                    "feature": np.arange(len(params)),
                    "size": np.full(len(params), len(labels)),
                }
                yield pa.record_batch(
                    metadata | dict(zip(columns, params.T, strict=True))
                )

    shard_params = shards.mapInArrow(
        fit,
        ", ".join(
            ["feature long", "size long", *(f"{name} double" for name in columns)]
        ),
    )
    mean_params = shard_params.groupBy("feature").agg(
        *alias_columns(**{name: f"sum({name} * size) / sum(size)" for name in columns})
    )
    return FactorizationMachine(
        np.column_stack(
            mean_params.toArrow().sort_by("feature").select(columns).columns
        )
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = RANK,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    min_g_statistic: float = MIN_G_STATISTIC,
    passes: int = PASSES,
    shard_examples: int = SHARD_EXAMPLES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    If more than ``max_examples`` documents are labelled, about that many are sampled by hashing the id. The model has
    at most ``max_terms`` terms with ``rank + 1`` parameters each, and is linear when ``rank`` is 0. Terms scoring below
    ``min_g_statistic`` are dropped. Null labels and null ids are ignored, a document with conflicting labels counts as
    toxic, and duplicate documents count once per row. With no labels, every text scores 0.25.
    """
    with scratch_scope(docs.sparkSession):
        examples = staged(
            _build_training_examples(docs, labels, max_examples), "toxicity-examples"
        )
        n_total, n_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic = 1)"
        ).first()
        terms = _select_informative_terms(
            examples, n_total, n_toxic, max_terms, min_g_statistic
        )
        machine = FactorizationMachine.untrained(
            len(terms), rank, bias=math.log((n_toxic + 1) / (n_total - n_toxic + 3))
        )
        if len(terms):
            shards = _build_training_shards(
                examples,
                ToxicityModel(terms, machine),
                math.ceil(n_total / shard_examples),
            )
            shards = staged(shards, "toxicity-shards")
            for seed in range(passes):
                machine = _train_and_average(shards, machine, config, seed)
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_text: bool = True
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Only ``text`` is read, and every row is scored. A null or empty text scores the same as one with no selected terms.
    """
    scored = with_text_columns(docs, model.score, "score double", keep_text)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
