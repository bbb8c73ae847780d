"""DataFrame helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwarden.llm.arrays import releasing_memory, slice_batches
from cartwarden.operators.joins import lookup_join
from cartwarden.session import temporary_settings
from cartwarden.sources.scratch import materialize, scratch_scope

TextFunction = Callable[[pa.Array], Sequence[pa.Array]]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the JVM and the Python worker, which can hold two at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` deterministic folds. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def staged(rows: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and read them back, cleaning up the shuffle files."""
    with temporary_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, purpose, compact=compact)


def materialize_with_cleanup(
    source_df: DataFrame, purpose: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch data it created."""
    outer_context = copy_context()
    with scratch_scope(source_df.sparkSession):
        return outer_context.run(staged, build_fn(), purpose)


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` without AQE partition coalescing, for groups that are small but expensive to process."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def deduplicate_documents(
    docs_df: DataFrame, ids_df: DataFrame, content: Column
) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``content``, and drop rows with a null id.

    ``ids_df`` is a narrow table with at least one ``doc_id`` entry per input row. Only rows with duplicate ids are shuffled.
    """
    duplicate_ids_df = staged(
        ids_df.groupBy("doc_id").count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    docs_df, key_col = docs_df.filter("doc_id IS NOT NULL"), make_unique_column_name(
        docs_df, "content"
    )
    duplicates_df = lookup_join(
        docs_df, duplicate_ids_df, "doc_id", "left_semi"
    ).withColumn(key_col, content)
    return lookup_join(docs_df, duplicate_ids_df, "doc_id", "left_anti").union(
        duplicates_df.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )


def with_text_columns(
    rows: DataFrame, compute_fn: TextFunction, schema: str, keep_text: bool = True
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to batches of about 1 MB of text.

    ``compute_fn`` receives nulls as empty strings and invalid UTF-8 as U+FFFD. Spark cannot prune columns through
    ``mapInArrow``, so select the required columns first and pass ``keep_text=False`` if ``text`` is not needed.
    """
    added_schema = StructType.fromDDL(schema)
    # The repaired column is null for valid text, to avoid sending any text to Python twice.
    repaired_col = make_unique_column_name(rows, "stand_in")
    repaired_text = F.when(
        F.try_validate_utf8("text").isNull(), F.make_valid_utf8(text_or_empty())
    )
    input_df = rows.withColumns(
        {"text": F.col("text").cast("string"), repaired_col: repaired_text}
    ).drop(*added_schema.names)
    base_schema = (
        (input_df if keep_text else input_df.drop("text")).drop(repaired_col).schema
    )

    @releasing_memory
    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            results = compute_fn(pc.coalesce(batch[repaired_col], batch["text"]))
            yield pa.record_batch(
                [*batch.select(base_schema.names).columns, *results],
                names=[*base_schema.names, *added_schema.names],
            )

    return input_df.mapInArrow(
        append_columns, StructType([*base_schema, *added_schema])
    )
