"""Exact quantiles, interpolated linearly at position ``(n - 1) * percent / 100`` of the sorted values.

Positions use integer arithmetic. Floating-point error could shift a position slightly off an integer
and move a threshold past a run of tied scores.
"""

from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.joins import lookup_join
from cartwarden.operators.ordered import with_preceding_aggregates

_BUCKETS_PER_OCTAVE = 128


def quantile_table(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    weight: str = "1",
) -> DataFrame:
    """Return quantiles of ``value_col`` per key, ignoring nulls and using ``weight`` as a frequency weight.

    The result has one row per key and ``percent``, with ``value_count``, the bounding values ``lower`` and
    ``upper``, and the interpolated ``quantile``, which is exact for decimals.
    """
    histogram_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*alias_columns(copies=f"sum({weight})"))
    )
    cumulative_df = with_preceding_aggregates(
        histogram_df, keys, [value_col], sums={"smaller": "copies"}
    )
    counts_df = cumulative_df.groupBy(*keys).agg(
        *alias_columns(value_count="sum(copies)")
    )
    return (
        lookup_join(cumulative_df, counts_df, keys)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("hundredths", F.expr("(value_count - 1) * percent"))
        .filter(
            "smaller <= (hundredths + 99) div 100 AND smaller + copies > hundredths div 100"
        )
        .groupBy(*keys, "percent", "value_count", "hundredths")
        .agg(*alias_columns(lower=f"min({value_col})", upper=f"max({value_col})"))
        .withColumn(
            "quantile",
            F.expr("lower + (upper - lower) * tinyint(hundredths % 100) * 0.01"),
        )
        .drop("hundredths")
    )


def exact_quantiles(
    df: DataFrame, value_col: str, percents: Sequence[int], weight: str = "1"
) -> dict[int, Fraction]:
    """Map each percent to its quantile of the integer ``value_col``, ignoring nulls; empty if there are no values.

    Builds a histogram of at most 16,129 log-scale buckets, then recursively subdivides the bucket containing each
    target position until it holds one distinct value. Small values, such as scores and typical quantities, take one pass.
    """
    df = df.filter(f"{value_col} IS NOT NULL")

    @cache
    def collect_buckets(origin: int, predicate: str) -> list[Row]:
        distance = f"double({value_col} - {origin}L)"
        bucket = F.expr(
            f"signum({distance}) * floor({_BUCKETS_PER_OCTAVE} * log2(1 + abs({distance})))"
        )
        aggregates = alias_columns(
            low=f"min({value_col})", high=f"max({value_col})", copies=f"sum({weight})"
        )
        return sorted(
            df.filter(predicate)
            .groupBy(bucket)
            .agg(*aggregates)
            .select("low", "high", "copies")
            .collect()
        )

    def find_value_at(position: int, buckets: list[Row]) -> int:
        offsets = list(
            accumulate((frequency for _, _, frequency in buckets), initial=0)
        )
        index = bisect_right(offsets, position) - 1
        low, high, _ = buckets[index]
        if low == high:
            return low
        return find_value_at(
            position - offsets[index],
            collect_buckets(low, f"{value_col} BETWEEN {low}L AND {high}L"),
        )

    root_buckets = collect_buckets(0, "true")
    total_count = sum(frequency for _, _, frequency in root_buckets)

    def compute_quantile(percent: int) -> Fraction:
        position = Fraction((total_count - 1) * percent, 100)
        lower = find_value_at(floor(position), root_buckets)
        upper = find_value_at(ceil(position), root_buckets)
        return lower + (upper - lower) * (position % 1)

    return (
        {percent: compute_quantile(percent) for percent in percents}
        if total_count
        else {}
    )
