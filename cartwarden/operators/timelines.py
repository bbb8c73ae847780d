"""Point-in-time aggregates per key.

Rows are pre-aggregated by key and timestamp, so ties are always counted together, and then passed to
:func:`cartwarden.operators.ordered.with_preceding_aggregates`. The cost is that of a sort, regardless of key skew.
Each result has one row per non-null key and timestamp, ready for :func:`cartwarden.operators.joins.lookup_join`.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from cartwarden.functions.expressions import alias_columns
from cartwarden.operators.ordered import with_preceding_aggregates

_MICROSECOND = timedelta(microseconds=1)


def totals_before(
    df: DataFrame, key: str, time_col: str, sums: Mapping[str, str]
) -> DataFrame:
    """Return ``sums`` over each key's rows with a strictly earlier timestamp."""
    partial_sums = {f"_at_{name}": f"try_sum({expr})" for name, expr in sums.items()}
    per_timestamp = (
        df.dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(*alias_columns(**partial_sums))
    )
    return with_preceding_aggregates(
        per_timestamp, [key], [time_col], sums={name: f"_at_{name}" for name in sums}
    ).drop(*partial_sums)


def trailing_totals(
    df: DataFrame, key: str, time_col: str, lookback: timedelta, sums: Mapping[str, str]
) -> DataFrame:
    """Return ``sums`` over a trailing ``lookback`` window (both bounds inclusive) and the key's ``previous_time``.

    Each row is added to a running total at its timestamp and subtracted just after ``lookback`` has elapsed.
    """
    expires_at = f"{time_col} + INTERVAL {lookback // _MICROSECOND + 1} MICROSECONDS"
    deltas = (
        df.dropna(subset=[key, time_col])
        .selectExpr(
            "*", f"stack(2, {time_col}, 1, {expires_at}, -1) AS (_instant, _sign)"
        )
        .groupBy(key, "_instant")
        .agg(
            *alias_columns(_observed="max(_sign) = 1"),
            *alias_columns(
                **{
                    f"_change_{name}": f"coalesce(sum(_sign * ({expr})), 0)"
                    for name, expr in sums.items()
                }
            ),
        )
    )
    running_totals = with_preceding_aggregates(
        deltas,
        [key],
        ["_instant"],
        sums={name: f"_change_{name}" for name in sums},
        maxima={"previous_time": "IF(_observed, _instant, NULL)"},
    )
    return running_totals.filter("_observed").selectExpr(
        key,
        f"_instant AS {time_col}",
        *(f"{name} + _change_{name} AS {name}" for name in sums),
        "previous_time",
    )


def cumulative_distinct_count(
    as_of_df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """For each key and timestamp in ``as_of_df``, count distinct ``value_col`` values in ``events`` at or before it."""
    first_seen = (
        events.dropna(subset=[key, time_col, value_col])
        .groupBy(key, value_col)
        .agg(*alias_columns(_at=f"min({time_col})"))
    )
    per_timestamp = (
        first_seen.selectExpr(key, f"_at AS {time_col}", "true AS _is_sighting")
        .unionByName(
            as_of_df.dropna(subset=[key, time_col]).selectExpr(
                key, time_col, "false AS _is_sighting"
            )
        )
        .groupBy(key, time_col)
        .agg(
            *alias_columns(
                _new="count_if(_is_sighting)", _asked="bool_or(NOT _is_sighting)"
            )
        )
    )
    running_totals = with_preceding_aggregates(
        per_timestamp, [key], [time_col], sums={"_known": "_new"}
    )
    return running_totals.filter("_asked").selectExpr(
        key, time_col, f"_known + _new AS {output_col}"
    )
