"""Deduplication operators. Each one reduces the rows per key on the map side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName
from cartwarden.sources.schemas import ROW_NO, quoted


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark first applies the limit within each input partition, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = (ROW_NO,)
) -> DataFrame:
    """Keep the first row per key, in arrival order by default."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str = ROW_NO
) -> DataFrame:
    """Keep the latest row per key by ``time_col``, breaking ties by the highest ``tiebreak_col``.

    A null timestamp is treated as the latest, and a null tiebreaker as the lowest.
    """
    return first_per_key(
        df, keys, [F.desc_nulls_first(time_col), F.desc_nulls_last(tiebreak_col)]
    )


def first_values_per_key(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str = ROW_NO
) -> DataFrame:
    """Return ``columns`` from the first row per non-null key, for reuse by several consumers in one query.

    Packing the columns into a struct prevents column pruning, so all consumers share one scan and shuffle.
    With :func:`first_per_key`, the optimizer plans a separate scan and shuffle for each.
    """
    first_values = F.min_by(F.struct(*columns), order_by).alias("first")
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(first_values)
        .select(key, "first.*")
    )


def content_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that identify duplicates: all except ``row_no``."""
    return [quoted(column) for column in df.columns if column != ROW_NO]


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_no``, keeping the lowest ``row_no`` if the column exists."""
    if ROW_NO not in df.columns:
        return df.distinct()
    return df.groupBy(*content_columns(df)).agg(F.min(ROW_NO).alias(ROW_NO))


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, flagging groups first seen in the current micro-batch with ``_is_new``.

    In update mode this emits the groups seen in each micro-batch. A replayed batch keeps its original timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new"), *aggregates
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, without ``row_no``, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate, whereas partial aggregation merges them before the shuffle.
    """
    return (
        aggregate_with_new_flag(stream_df, content_columns(stream_df))
        .filter("_is_new")
        .drop("_is_new")
    )
