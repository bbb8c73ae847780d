"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is small. Otherwise adaptive query execution (AQE) splits skewed
    partitions of ``df``, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A lookup aggregated by the join key violates the first condition and a
    downstream aggregation violates the second. Joining on expressions over temporary key columns satisfies
    both, at the cost of one extra shuffle of ``lookup_df``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_df = df.selectExpr("*", *(f"{key} AS _left_{key}" for key in keys))
    right_df = lookup_df.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = " AND ".join(
        f"{_mask_partitioning(f'_left_{key}')} = {_mask_partitioning(f'_right_{key}')}"
        for key in keys
    )
    temp_cols = [f"_{side}_{key}" for side in ("left", "right") for key in keys]
    return left_df.join(right_df, F.expr(condition), how).drop(*temp_cols)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that have a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def pruned_semi_join(
    df: DataFrame, keys_df: DataFrame, max_ranges: int = 16
) -> DataFrame:
    """Apply :func:`semi_join` to a Parquet table sorted by the first column of ``keys_df``, which is read three times.

    The keys are summarised as at most ``max_ranges`` range predicates, pushed down to skip row groups and pages.
    """
    key, dtype = keys_df.dtypes[0]
    blocks = keys_df.select(key).dropna().distinct().repartitionByRange(max_ranges, key)
    blocks = blocks.withColumn("_block", F.spark_partition_id()).groupBy("_block")
    key_ranges = blocks.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).collect()
    predicates = (
        F.col(key).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
        for _, low, high in key_ranges
    )
    return semi_join(df.filter(reduce(or_, predicates, F.lit(False))), keys_df)


def _mask_partitioning(column: str) -> str:
    """Wrap ``column`` in a no-op SQL expression so that Spark does not match it to an existing partitioning."""
    return f"greatest({column}, {column})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
