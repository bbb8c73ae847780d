"""Split historical data into batches in arrival order, for backfills and replays."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, sequence_column: str, max_batches: int
) -> dict[str, DataFrame]:
    """Split ``df`` into up to ``max_batches`` contiguous ranges of the numeric ``sequence_column``.

    Each batch is labelled by its range, so a rerun on the same rows gives the same labels. There is always
    at least one batch, and rows with a null sequence number are assigned to the first.
    """
    min_sequence, max_sequence = df.agg(
        F.min(sequence_column), F.max(sequence_column)
    ).first()
    if min_sequence is None:
        return {"empty": df}
    boundaries = sorted(
        {
            min_sequence + (max_sequence + 1 - min_sequence) * index // max_batches
            for index in range(max_batches + 1)
        }
    )
    sequence_number = F.coalesce(sequence_column, F.lit(min_sequence))
    return {
        f"{start}_{end - 1}": df.filter(sequence_number.between(start, end - 1))
        for start, end in pairwise(boundaries)
    }
