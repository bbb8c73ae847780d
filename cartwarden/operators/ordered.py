"""Skew-resistant row numbers and running aggregates.

A window function sorts each group in a single task. These operators instead range-partition the rows into
evenly sized blocks regardless of group boundaries, compute within each block, and apply offsets from the
preceding blocks. Spark chooses range boundaries by sampling, so the blocks are materialized once to keep
them consistent across downstream steps.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, alias_columns
from cartwarden.sources.scratch import materialize

_POSITION_BITS = 33
"""``monotonically_increasing_id`` stores the row position in these low bits and the partition ID above them."""

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number as ``output_col`` and, optionally, the row count as ``total``.

    ``order_by`` should define a total ordering, or tied rows may be numbered differently between runs.
    """
    blocks_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id()),
        "sorted",
    )
    block_id_expr = f"CAST(shiftright(_slot, {_POSITION_BITS}) AS int)"
    sizes = dict(blocks_df.groupBy(F.expr(block_id_expr)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{block_id_expr}]"
    )
    new_columns = {output_col: f"{offset_expr} + (_slot & {2**_POSITION_BITS - 1}) + 1"}
    if total:
        new_columns[total] = f"{offsets[-1]}L"
    return blocks_df.select("*", *alias_columns(**new_columns)).drop("_slot")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per key over all preceding rows, excluding the current row.

    Args:
        keys: Grouping columns; they must not be null.
        order_by: Columns that sort each group in ascending order, with no ties.
        sums: Maps each output column to the SQL expression to sum; 0 for a group's first row.
        maxima: Maps each output column to the SQL expression to take the maximum of; null for a group's first row.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_funcs = {**dict.fromkeys(sums, "try_sum"), **dict.fromkeys(maxima, "max")}

    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks_df = materialize(partitioned_df, "blocks")
    block_window = f"OVER (PARTITION BY _block, {', '.join(keys)} ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    local_aggs = {
        name: f"{agg_funcs[name]}({expr}) {block_window}"
        for name, expr in exprs.items()
    }
    totals_df = blocks_df.select(
        "*",
        *alias_columns(
            **{
                **local_aggs,
                **{name: f"coalesce({local_aggs[name]}, 0)" for name in sums},
            }
        ),
    )
    return totals_df.join(
        F.broadcast(_block_offsets(blocks_df, keys, exprs, agg_funcs)),
        [*keys, "_block"],
        "left",
    ).selectExpr(
        *df.columns,
        *(f"try_add({name}, coalesce(_carried_{name}, 0)) AS {name}" for name in sums),
        *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima),
    )


def _block_offsets(
    blocks_df: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, str],
    agg_funcs: Mapping[str, str],
) -> DataFrame:
    """Return aggregates over the preceding blocks for each key that spans multiple blocks.

    Only a block's first key can continue from an earlier block. Those keys and the result are both safe to
    broadcast, as they total at most two rows per block regardless of input size.
    """
    keys_sql = ", ".join(keys)
    boundary_keys_df = (
        blocks_df.groupBy("_block")
        .agg(*alias_columns(first_key=f"min(struct({keys_sql}))"))
        .select("first_key.*")
    )
    preceding_window = (
        f"OVER (PARTITION BY {keys_sql} ORDER BY _block {_PRECEDING_ROWS_FRAME})"
    )
    offset_exprs = {
        f"_carried_{name}": f"{func}({name}) {preceding_window}"
        for name, func in agg_funcs.items()
    }
    return (
        blocks_df.join(F.broadcast(boundary_keys_df), list(keys), "left_semi")
        .groupBy(*keys, "_block")
        .agg(
            *alias_columns(
                **{name: f"{agg_funcs[name]}({expr})" for name, expr in exprs.items()}
            )
        )
        .select(*keys, "_block", *alias_columns(**offset_exprs))
    )
