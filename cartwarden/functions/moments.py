"""Spark SQL for the mean, standard deviation and z-score of monetary amounts, based on exact decimal sums.

Decimal addition is order-independent, so results are bit-for-bit identical under any partitioning, and equal
amounts have a standard deviation of exactly 0. Sum each of the :func:`moment_terms`, aliased to its key, by
group or as a running total, then select :data:`MEAN` and :data:`STDDEV`.
"""

_EXACT_VARIANCE_NUMERATOR = (
    "CAST(amount_count * amount_squares - amount_sum * amount_sum AS double)"
)
_APPROX_VARIANCE_NUMERATOR = "amount_count * rough_squares - pow(amount_sum, 2)"

# Decimals overflow beyond 38 digits, so fall back to doubles and treat values within rounding error as 0.
_VARIANCE_NUMERATOR = f"""
    CASE WHEN amount_count * rough_squares < 1e33 THEN {_EXACT_VARIANCE_NUMERATOR}
         WHEN {_APPROX_VARIANCE_NUMERATOR} > 1e-12 * amount_count * rough_squares THEN {_APPROX_VARIANCE_NUMERATOR}
         ELSE 0 END"""

MEAN = "try_divide(CAST(amount_sum AS double), amount_count)"
STDDEV = f"sqrt(try_divide({_VARIANCE_NUMERATOR}, amount_count * (amount_count - 1D)))"
"""The sample standard deviation; null for fewer than two amounts."""


def moment_terms(amount: str) -> dict[str, str]:
    """Return the per-row SQL term of each moment sum, for rows with a non-null ``amount``."""
    return {
        "amount_count": "1",
        "amount_sum": amount,
        "amount_squares": f"{amount} * {amount}",
        "rough_squares": f"pow({amount}, 2)",
    }


MOMENT_COLUMNS = tuple(moment_terms("amount"))


def zscore(amount: str, mean: str, stddev: str) -> str:
    """Return SQL for the z-score of ``amount``; 0 if any input is null or the standard deviation is 0."""
    return f"coalesce(try_divide(CAST({amount} AS double) - {mean}, {stddev}), 0D)"
