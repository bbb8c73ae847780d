"""Rule-based risk models: a weighted sum of signals, a banding strategy and explanation labels.

There are two built-in models. The first ranks the investigation queue and feeds the weekly user table. The second
scores the persisted fact table, which all reports use.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, as_column
from cartwarden.operators.ordered import with_global_row_number
from cartwarden.operators.quantiles import exact_quantiles

# Recommended action for each risk band.
ACTIONS = {
    "High": "Hold for manual review",
    "Medium": "Call verification",
    "Low": "Auto process",
}
BANDS = tuple(ACTIONS)

IS_HIGH_RISK = "risk_band = 'High'"

# Label and source column of each count shown after the discount in the evidence string.
_EVIDENCE_COUNTS = {
    "payment_failures": "payment_fail_count_before_success",
    "device_reuse": "device_reuse_count",
    "total_qty": "total_qty",
}
EVIDENCE_INPUTS = ("coupon_discount_pct", *_EVIDENCE_COUNTS.values())

_RANK_ORDER = ("risk_score", "order_ts IS NULL", "order_ts", "order_id")
_RANK_KEY = f"struct({', '.join(_RANK_ORDER)})"


def _band(is_high: Column, is_medium: Column) -> Column:
    return F.when(is_high, "High").when(is_medium, "Medium").otherwise("Low")


def with_risk_rank(scored: DataFrame) -> DataFrame:
    """Add ``risk_rank``, starting at 1 for the lowest-risk order. On tied scores, the later order ranks higher."""
    return with_global_row_number(scored, list(map(F.expr, _RANK_ORDER)), "risk_rank")


@dataclass(frozen=True)
class RankBands:
    """Fixed-size risk bands that start at given percentile ranks.

    On tied scores the later order ranks higher, so tied orders may fall in different bands.
    """

    high_from: int
    medium_from: int

    inputs = ("risk_score", "order_ts", "order_id")

    def assign(self, scored: DataFrame) -> DataFrame:
        """Add ``risk_band``. Only orders at a cutoff score are ranked, to find the first order in each band."""
        # Safe to collect: the weights bound the number of distinct scores.
        histogram = dict(scored.groupBy("risk_score").count().collect())
        scores = sorted(histogram)
        cumulative_counts = list(accumulate(histogram[score] for score in scores))
        if not scores:
            return scored.withColumn("risk_band", F.lit("Low"))
        cutoff_ranks = [
            max(1, -(-cumulative_counts[-1] * percent // 100))
            for percent in (self.high_from, self.medium_from)
        ]
        cutoff_scores = [
            scores[bisect_left(cumulative_counts, rank)] for rank in cutoff_ranks
        ]
        boundary_orders = with_risk_rank(
            scored.filter(F.col("risk_score").isin(cutoff_scores)).select(*self.inputs)
        )

        def meets_cutoff(rank: int, cutoff_score: int) -> Column:
            rank_offset = sum(
                histogram[score]
                for score in scores
                if score < cutoff_score and score not in cutoff_scores
            )
            cutoff_key = boundary_orders.filter(
                F.col("risk_rank") == rank - rank_offset
            ).select(F.expr(_RANK_KEY))
            return F.expr(_RANK_KEY) >= cutoff_key.scalar()

        return scored.withColumn(
            "risk_band", _band(*map(meets_cutoff, cutoff_ranks, cutoff_scores))
        )


@dataclass(frozen=True)
class QuantileBands:
    """Risk bands that start at score percentiles. Tied scores share a band; if all scores tie, every order is High."""

    high_from: int
    medium_from: int

    inputs = ("risk_score",)

    def assign(self, scored: DataFrame) -> DataFrame:
        """Add ``risk_band``."""
        percentiles = (self.high_from, self.medium_from)
        cutoffs = exact_quantiles(scored, "risk_score", percentiles)
        conditions = (
            F.col("risk_score") >= ceil(cutoffs.get(percentile, 0))
            for percentile in percentiles
        )
        return scored.withColumn("risk_band", _band(*conditions))


@dataclass(frozen=True)
class RiskModel:
    """A rule-based risk scoring model.

    Attributes:
        weights: Points that each signal adds; the score is not capped.
        labels: Display label for each signal, in the order used in explanations.
    """

    weights: Mapping[str, int]
    labels: Mapping[str, str]
    bands: RankBands | QuantileBands

    def score(self, signals: Iterable[str] | None = None) -> Column:
        """Return the weighted sum of the triggered signals, optionally restricted to ``signals``."""
        return F.expr(
            " + ".join(
                f"{signal} * {self.weights[signal]}"
                for signal in signals or self.weights
            )
        )

    def explanation(self, limit: int = 3) -> Column:
        """Return comma-separated labels of the first ``limit`` triggered signals, or an empty string if there are none."""
        triggered_labels = F.concat_ws(
            "\n",
            *(
                F.when(F.expr(f"{signal} = 1"), label)
                for signal, label in self.labels.items()
            ),
        )
        return F.replace(
            F.substring_index(triggered_labels, "\n", limit), F.lit("\n"), F.lit(", ")
        )

    def apply(self, signals: DataFrame) -> DataFrame:
        """Add or replace ``risk_score`` and ``risk_band``. Banding scans ``signals`` more than once."""
        return self.bands.assign(signals.withColumn("risk_score", self.score()))


FIRST_MODEL = RiskModel(
    weights={
        "payment_failure_flag": 20,
        "high_discount_flag": 15,
        "device_reuse_flag": 15,
        "value_anomaly_flag": 15,
        "new_user_flag": 10,
        "cod_flag": 10,
        "qty_outlier_flag": 10,
        "multi_coupon_user_flag": 10,
        "late_night_order_flag": 5,
    },
    labels={
        "high_discount_flag": "High discount usage",
        "new_user_flag": "New user account",
        "cod_flag": "Cash on delivery order",
        "late_night_order_flag": "Late night order",
        "qty_outlier_flag": "Unusual quantity",
        "multi_coupon_user_flag": "Multiple coupon usage",
        "payment_failure_flag": "Multiple payment failures",
        "device_reuse_flag": "Device reused across users",
        "value_anomaly_flag": "Order value anomaly",
    },
    bands=RankBands(high_from=80, medium_from=50),
)
"""Weights, reason labels and band quotas for the investigation queue."""

SECOND_MODEL = RiskModel(
    weights={
        "payment_failure_flag": 20,
        "device_reuse_flag": 15,
        "high_discount_flag": 15,
        "value_anomaly_flag": 15,
        "new_user_flag": 10,
        "cod_flag": 10,
        "qty_outlier_flag": 5,
        "late_night_order_flag": 5,
        "multi_coupon_user_flag": 5,
        "pincode_reuse_flag": 5,
    },
    labels={
        "payment_failure_flag": "Multiple payment failures",
        "device_reuse_flag": "Device reuse",
        "high_discount_flag": "High discount",
        "value_anomaly_flag": "Order value anomaly",
        "new_user_flag": "New user",
        "cod_flag": "COD",
    },
    bands=QuantileBands(high_from=90, medium_from=70),
)
"""Weights, labels and band percentiles for the persisted fact table. The five-point signals have no labels."""

MODELS = {"first": FIRST_MODEL, "second": SECOND_MODEL}


def recommended_action(band: ColumnOrName) -> Column:
    """Return the recommended action for a risk band."""
    return F.create_map(*(F.lit(text) for pair in ACTIONS.items() for text in pair))[
        as_column(band)
    ]


def evidence() -> Column:
    """Return the figures an investigator checks first, such as ``discount_pct=0.3; payment_failures=2; ...``.

    The discount is rounded half to even and has one or two decimals. A missing count reads ``nan``.
    """
    rounded = "rint(coupon_discount_pct * 100) / 100"
    # Doubles of 1e7 or more would be formatted in scientific notation, so cast them to decimal.
    discount = f"""
        CASE WHEN abs({rounded}) < 1e7 THEN string({rounded})
             WHEN abs({rounded}) = double('inf') THEN IF(coupon_discount_pct > 0, 'inf', '-inf')
             ELSE regexp_replace(string(CAST({rounded} AS decimal(38,2))), '0$', '') END"""
    counts = (
        f"'; {label}=', coalesce(string({column}), 'nan')"
        for label, column in _EVIDENCE_COUNTS.items()
    )
    return F.expr(f"concat('discount_pct=', {discount}, {', '.join(counts)})")
