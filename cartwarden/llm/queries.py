"""Queries that run each operator on a corpus directory, replacing large outputs with digests so runs can be compared.

A corpus directory contains the Parquet tables ``documents``, ``labels`` and ``pages``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.llm.bottom_k import SimilarityConfig
from cartwarden.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from cartwarden.llm.exact_dedup import find_exact_duplicate_groups
from cartwarden.llm.html_text import extract_main_text
from cartwarden.llm.language import identify_language, train_language_model
from cartwarden.llm.line_dedup import remove_boilerplate_lines
from cartwarden.llm.near_dedup import find_near_duplicate_groups
from cartwarden.llm.packing import pack_pieces, tokenize_into_pieces
from cartwarden.llm.quality import evaluate_quality
from cartwarden.llm.sentence_pieces import encode_pieces
from cartwarden.llm.substring_dedup import with_kept_bytes, with_repeated_spans
from cartwarden.llm.toxicity import score_toxicity, train_toxicity_model

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into training sequences of at most 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    # Spark can checksum binary values natively, which avoids a second Python worker and its buffers in every task.
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), as_bytes=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group, ignoring ASCII case, and which document is kept."""
    groups = find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules whose cutoffs are calibrated per language on the quality labels."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *alias_columns(failed_rules="array_join(failed_rules, ',')"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(
        docs.select("doc_id", "held_out", "text"), model, keep_text=False
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and count the source bytes covered by its token spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep_text=False, round_trip=True
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
            n_aligned_bytes="bigint(element_at(span_ends, -1) - span_begins[0])",
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are boilerplate within its source."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(
        docs.select("doc_id", held_out.alias("held_out"), "text"),
        model,
        keep_text=False,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    deduplicated = with_kept_bytes(
        with_repeated_spans(read_table(spark, data_dir, "documents"))
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return deduplicated.select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes,
            n_removed=f"{n_bytes} - length(kept_bytes)",
            n_spans="bigint(size(repeated_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )
