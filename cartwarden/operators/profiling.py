"""Data profiling: table shapes, null counts, value frequencies and grain checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.dedup import content_columns
from cartwarden.operators.joins import union_all
from cartwarden.sources.schemas import quoted


class GrainError(ValueError):
    """Raised when a table violates its expected grain of one row per key."""


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column count of each named table."""
    return union_all(
        df.agg(
            *alias_columns(
                table_name=F.lit(name),
                row_count="count(*)",
                column_count=str(len(df.columns)),
            )
        )
        for name, df in tables.items()
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count and total string length, plus the table's shape, in one pass."""
    stats_sql = ", ".join(
        f"named_struct('null_count', count_if({quoted(name)} IS NULL), 'text_length', {_text_length(name, dtype)})"
        for name, dtype in df.dtypes
    )
    stats_df = df.agg(
        *alias_columns(row_count="count(*)", figures=f"array({stats_sql})")
    )
    return stats_df.select(
        F.explode(F.map_from_arrays(F.lit(df.columns), "figures")).alias(
            "column_name", "figure"
        ),
        "row_count",
    ).selectExpr(
        "column_name", "row_count", f"{len(df.columns)} AS column_count", "figure.*"
    )


def _text_length(name: str, dtype: str) -> str:
    return (
        f"coalesce(sum(length({quoted(name)})), 0)"
        if dtype == "string"
        else "CAST(NULL AS bigint)"
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows for each combination of non-null values in ``columns``, most frequent first."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .count()
        .orderBy(F.desc("count"), *columns)
    )


def grain_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of rows, exact duplicates, distinct non-null keys and keys with conflicting rows."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return (
        df.groupBy(*content_columns(df))
        .agg(*alias_columns(_copies="count(*)"))
        .groupBy(*keys)
        .agg(*alias_columns(copies="sum(_copies)", versions="count(*)"))
        .agg(
            *alias_columns(
                row_count="coalesce(sum(copies), 0)",
                repeated_rows="coalesce(sum(copies - versions), 0)",
                key_count=f"count_if({keys_not_null})",
                conflicting_keys=f"count_if({keys_not_null} AND versions > 1)",
            )
        )
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`GrainError` if ``key`` has duplicates or nulls."""
    row_count, key_count = df.selectExpr("count(*)", f"count(DISTINCT {key})").first()
    if row_count != key_count:
        raise GrainError(
            f"Expected one row per {key}, found {row_count} rows for {key_count} keys"
        )
    return df
