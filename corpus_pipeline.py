"""Build training sequences from raw documents: toxicity filtering, three deduplication stages and sequence packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last preserve the
input columns and keep ``n_chars`` up to date. Documents that a stage empties are dropped; documents that are already
null or empty pass through and are packed as an EOS token. Near-deduplication also drops duplicate rows and rows with
a null ``doc_id``. An empty table produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.llm.corpus import (
    read_table,
    materialize_with_cleanup,
    staged,
    text_or_empty,
    resolve_tokenizer_path,
)
from cartwarden.llm.line_dedup import remove_boilerplate_lines
from cartwarden.llm.near_dedup import drop_near_duplicates
from cartwarden.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from cartwarden.llm.queries import WORD_TOKENIZER
from cartwarden.llm.substring_dedup import remove_repeated_substrings
from cartwarden.llm.toxicity import score_toxicity, train_toxicity_model
from cartwarden.operators.joins import lookup_join
from cartwarden.session import build_session


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        *required_cols,
        "text",
        F.struct(
            *(_quote_identifier(name) for name in docs.drop("text").columns)
        ).alias("aside")
    )


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, recomputing ``n_chars`` if present."""
    restored = packed_df.select("text", "aside.*").select(
        *map(_quote_identifier, docs.columns)
    )
    if "n_chars" not in docs.columns:
        return restored
    length = F.coalesce(F.length("text"), "n_chars")
    return restored.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents predicted to be toxic."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    # The score depends only on the text. The id salts the join key to spread large duplicate groups across partitions.
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.hash("doc_id"), text_or_empty()), 256))
    keyed = _pack_passthrough_columns(docs, "doc_id").withColumn("digest", digest)
    # Score in a separate step so texts reach Python in small batches regardless of the downstream writer,
    # and are not sent back to the JVM.
    scored = score_toxicity(keyed.select("digest", "text"), model, keep_text=False)
    toxic_digests = staged(
        scored.filter("predicted = 1").select("digest").distinct(), "toxic-documents"
    )
    return _unpack_passthrough_columns(
        lookup_join(keyed, toxic_digests, "digest", "left_anti"), docs
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in too many documents from the same source."""
    cleaned = remove_boilerplate_lines(
        _pack_passthrough_columns(docs, "doc_id", "source")
    )
    return _unpack_passthrough_columns(
        cleaned.filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each duplicate substring of at least 50 bytes from all but the first document that contains it."""
    cleaned = remove_repeated_substrings(_pack_passthrough_columns(docs, "doc_id"))
    return _unpack_passthrough_columns(
        cleaned.filter((F.size("repeated_spans") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequences of at most 2,048 token ids, each with its source documents."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER)))
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("minhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turn a corpus folder's documents into training sequences, saving each stage as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")

    def run_stages(stages: list) -> DataFrame:
        """Run stages recursively, building each input in its stage's scratch scope so it is freed once the output is saved."""
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            docs,
            name,
            lambda: stage(spark, run_stages(upstream) if upstream else docs, sf_dir),
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
