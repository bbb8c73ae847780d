"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents produces candidate
cutoffs at increasing strictness levels. Each level is then tested per stratum on a holdout of good documents, using an
exact binomial bound. Levels are tested in a fixed sequence, which needs no correction, and a Bonferroni correction is
applied across strata. With the configured confidence, the false rejection rate among good documents that pass the base
rules is therefore within tolerance in all strata at once. This assumes the labelled documents are an independent sample.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, as_column, alias_columns
from cartwarden.llm.corpus import in_fold, staged
from cartwarden.llm.text_stats import COUNT_COLUMNS, with_text_counts
from cartwarden.operators.joins import lookup_join

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_case_share": ("n_upper_words", "n_words"),
    "letterless_share": ("n_letterless_words", "n_words"),
}
"""Numerator and denominator columns per rule. A rule rejects a document whose ratio exceeds its cutoff."""

_CUTOFF_STEPS = 1000
_FALSE_REJECTION_COSTS = (256, 64, 16, 4, 2)
_RELAXATION_FACTORS = (0.75, 0.5, 0.25, 0.1, 0.03)
_POOLED = "pooled"
_CERTIFICATION_SCHEMA = "tested_as string, rung int, holdout_size long, false_rejections long, risk_bound double"


@dataclass(frozen=True)
class RiskTolerance:
    """Requires that, with probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def smallest_holdout(self, tests: int) -> int:
        """Return the minimum holdout size needed to certify a cutoff, assuming zero false rejections."""
        return math.ceil(
            math.log((1 - self.confidence) / tests) / math.log1p(-self.false_rejection)
        )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at significance level ``alpha``."""
    counts = np.arange(failures + 1)
    log_coefficients = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        tail = np.exp(
            log_coefficients
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail > alpha else (low, rate)
    return high


def measure(docs: DataFrame, stratum: ColumnOrName = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the text counts, ``base_failed``, and the rule ratios (``shares``) in thousandths."""
    stratum_col = F.coalesce(as_column(stratum).cast("string"), F.lit(""))
    ratio_exprs = (
        f"({_CUTOFF_STEPS} * {numerator} + {denominator} - 1) DIV greatest({denominator}, 1)"
        for numerator, denominator in RULES.values()
    )
    text_counts = with_text_counts(
        docs.select("doc_id", stratum_col.alias("stratum"), "text"), keep_text=False
    )
    return text_counts.select(
        "*",
        *alias_columns(
            base_failed=BASE_FAILURE_CONDITION,
            shares=f"array({', '.join(ratio_exprs)})",
        ),
    )


def build_cutoff_candidates(labelled: DataFrame) -> np.ndarray:
    """Return one row of candidate cutoffs per strictness level, from the most lenient to the strictest.

    Each level has a cost: the number of bad documents that must be rejected to offset one false rejection. Rules are
    fitted greedily by utility, and later rules get no credit for documents that are already rejected. Relaxed versions
    of the first level are prepended for strata whose good documents are atypical.
    """
    cutoffs = np.full((len(_FALSE_REJECTION_COSTS), len(RULES)), _CUTOFF_STEPS)
    remaining_rules = list(range(len(RULES)))
    while remaining_rules:
        utility = _compute_cutoff_utility(labelled)
        rule = max(remaining_rules, key=lambda rule: utility[rule].max())
        if utility[rule].max() <= 0:
            break
        remaining_rules.remove(rule)
        cutoffs[:, rule] = [
            _select_median_best_cutoff(utility_at_cost)
            for utility_at_cost in utility[rule]
        ]
        labelled = labelled.filter(f"shares[{rule}] <= {cutoffs[:, rule].min()}")
    relaxed_cutoffs = cutoffs[0] + np.outer(
        _RELAXATION_FACTORS, _CUTOFF_STEPS - cutoffs[0]
    )
    return np.minimum.accumulate(np.vstack([relaxed_cutoffs, cutoffs]).astype(int))


def _compute_cutoff_utility(labelled: DataFrame) -> np.ndarray:
    """Return true rejections minus cost-weighted false rejections by rule, cost and cutoff, using a histogram."""
    counts = np.zeros((2, len(RULES), 1, _CUTOFF_STEPS + 1))
    histogram = (
        labelled.selectExpr("good", "posexplode(shares) AS (rule, share)")
        .groupBy("good", "rule", "share")
        .count()
    )
    for is_good, rule, ratio, count in histogram.collect():
        counts[int(is_good), rule, 0, ratio] = count
    true_rejections, false_rejections = counts.sum(
        axis=-1, keepdims=True
    ) - counts.cumsum(axis=-1)
    return (
        true_rejections - np.array(_FALSE_REJECTION_COSTS)[:, None] * false_rejections
    )


def _select_median_best_cutoff(utility: np.ndarray) -> int:
    best_cutoffs = np.flatnonzero(utility == utility.max())
    return best_cutoffs[len(best_cutoffs) // 2] if utility.max() > 0 else _CUTOFF_STEPS


def _first_rejecting_level(candidates: np.ndarray) -> Column:
    def build_reject_condition(cutoffs: np.ndarray) -> str:
        return " OR ".join(
            f"shares[{rule}] > {cutoff}" for rule, cutoff in enumerate(cutoffs)
        )

    cases = " ".join(
        f"WHEN {build_reject_condition(cutoffs)} THEN {level}"
        for level, cutoffs in enumerate(candidates)
    )
    return F.expr(f"CASE {cases} ELSE {len(candidates)} END")


def certify_cutoffs(
    holdout: DataFrame, candidates: np.ndarray, risk: RiskTolerance
) -> DataFrame:
    """Return each tested stratum's strictest level (``rung``) that passes the holdout test, or -1 if none does.

    Strata with too few holdout documents are pooled for testing, and the guarantee applies to the pool as a whole.
    """
    level_counts = holdout.groupBy(
        "stratum", _first_rejecting_level(candidates).alias("rung")
    ).count()
    holdout_sizes = staged(
        level_counts.groupBy("stratum").agg(*alias_columns(size="sum(count)")),
        "holdout-sizes",
    )
    n_tests = (
        holdout_sizes.filter(F.col("size") >= risk.smallest_holdout(1)).count() + 1
    )
    alpha = (1 - risk.confidence) / n_tests

    def run_fixed_sequence_test(group: pa.Table) -> pa.Table:
        cumulative_counts = (
            np.bincount(group["rung"], group["count"], len(candidates) + 1)
            .cumsum()
            .astype(int)
            .tolist()
        )
        result = {
            "rung": -1,
            "holdout_size": cumulative_counts[-1],
            "false_rejections": 0,
            "risk_bound": 0.0,
        }
        for level, failures in enumerate(cumulative_counts[:-1]):
            bound = binomial_upper_bound(failures, cumulative_counts[-1], alpha)
            if bound > risk.false_rejection:
                break
            result |= {"rung": level, "false_rejections": failures, "risk_bound": bound}
        row = pa.Table.from_pylist(
            [{"tested_as": group["tested_as"][0].as_py(), **result}]
        )
        return row.set_column(1, "rung", row["rung"].cast(pa.int32()))

    test_key = F.when(
        F.col("size") >= risk.smallest_holdout(n_tests), _stratum_test_key()
    ).otherwise(_POOLED)
    grouped = lookup_join(level_counts, holdout_sizes, "stratum").groupBy(
        test_key.alias("tested_as"), "rung"
    )
    return (
        grouped.agg(*alias_columns(count="sum(count)"))
        .groupBy("tested_as")
        .applyInArrow(run_fixed_sequence_test, _CERTIFICATION_SCHEMA)
    )


def _stratum_test_key() -> Column:
    return F.concat(F.lit("stratum "), "stratum")


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> DataFrame:
    """Return the rule ``cutoffs`` and holdout statistics for each stratum and for the pool of small strata.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for good and 0 for bad. Null labels are ignored, and a
    document with conflicting labels counts as good. Bad documents cannot be falsely rejected, so all of them are used
    for training; three quarters of the good documents are held out.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(good="max(quality) = 1"))
    )
    labelled = metrics.filter("NOT base_failed").join(doc_labels, "doc_id")
    held_out = F.col("good") & ~in_fold(0, 4)
    labelled = staged(
        labelled.select("stratum", "shares", "good", held_out.alias("held_out")),
        "labelled-shares",
    )

    candidates = build_cutoff_candidates(labelled.filter("NOT held_out"))
    cutoffs_by_level = F.array(*(F.lit(cutoffs) for cutoffs in candidates.tolist()))
    certified_levels = certify_cutoffs(labelled.filter("held_out"), candidates, risk)
    return staged(
        certified_levels.withColumn("cutoffs", F.get(cutoffs_by_level, "rung")),
        "cutoffs",
    )


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Strata not calibrated individually fall back to the pooled cutoffs, if any."""
    pooled_cutoffs = (
        calibration.filter(F.col("tested_as") == _POOLED).select("cutoffs").scalar()
    )
    with_cutoffs = lookup_join(
        metrics.withColumn("tested_as", _stratum_test_key()), calibration, "tested_as"
    )
    failure_exprs = (
        f"IF(shares[{rule}] > cutoffs[{rule}], '{name}', NULL)"
        for rule, name in enumerate(RULES)
    )
    return (
        with_cutoffs.withColumn(
            "cutoffs",
            F.when(F.col("rung").isNull(), pooled_cutoffs).otherwise(F.col("cutoffs")),
        )
        .select(
            *metrics.columns,
            *alias_columns(
                failed_rules=f"array_compact(array({', '.join(failure_exprs)}))"
            ),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: ColumnOrName = "lang",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and ``failed_rules`` for each input row.

    Null or empty text fails the base rules. Documents with a null stratum are grouped into one stratum. Rows with a
    null id are evaluated but have no label, and duplicate rows are evaluated separately. Without enough labels, no rule
    is certified and only the base rules apply. Empty input returns no rows, and other columns are dropped.
    """
    metrics = staged(measure(docs, stratum), "text-counts")
    evaluated = apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, risk))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )
