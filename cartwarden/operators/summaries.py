"""Single-pass aggregation over multiple overlapping subsets of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import union_all


def subset_totals(
    df: DataFrame, label: str, subsets: Mapping[str | int, str], **aggregates: str
) -> DataFrame:
    """Return one row per subset, including empty subsets, with its totals and the overall totals.

    Rows are pre-aggregated by subset membership, so only the partial aggregates are exploded per subset.

    Args:
        label: Name of the output column that identifies the subset.
        subsets: Mapping of subset label to SQL predicate; subsets may overlap.
        aggregates: SQL count or sum expressions. Each produces the columns ``<name>`` and ``all_<name>``.
    """
    membership = {
        f"_in_{index}": condition for index, condition in enumerate(subsets.values())
    }
    partial_aggs = df.groupBy(*alias_columns(**membership)).agg(
        *alias_columns(**aggregates)
    )
    dtypes = dict(partial_aggs.dtypes)
    placeholder_row = df.sparkSession.range(0, 1, 1, 1).drop("id")
    membership_map = F.map_from_arrays(
        F.lit(list(subsets)), F.expr(f"array({', '.join(membership)})")
    )
    subset_aggs = {
        name: f"CAST(coalesce(sum({name}) FILTER (WHERE _inside), 0) AS {dtypes[name]})"
        for name in aggregates
    }
    overall_aggs = {
        f"all_{name}": f"CAST(coalesce(sum({name}), 0) AS {dtypes[name]})"
        for name in aggregates
    }
    return (
        union_all([partial_aggs, placeholder_row])
        .select(F.explode(membership_map).alias(label, "_inside"), *aggregates)
        .groupBy(label)
        .agg(*alias_columns(**subset_aggs, **overall_aggs))
    )


def explode_segments(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per non-null ``dimension``, with its value as the string column ``segment``."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in dimensions)
    stacked = df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)"
    )
    return stacked.filter("segment IS NOT NULL")


def with_grand_totals(df: DataFrame, **aggregates: str) -> DataFrame:
    """Add global aggregates to each row. This scans ``df`` twice, so materialize it first."""
    return df.withColumns(
        {name: df.selectExpr(expr).scalar() for name, expr in aggregates.items()}
    )
