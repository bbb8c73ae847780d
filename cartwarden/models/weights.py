"""Signal weights learned from order outcomes, used to validate the manually set weights."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartwarden.plans.fact import fact_from_parquet
from cartwarden.plans.signals import SIGNALS
from cartwarden.reports.evaluation import outcomes_by_signal_set

_MAX_NEWTON_STEPS = 200


def fit_signal_weights(fact_df: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Return the odds ratios of a logistic regression of ``loss_flag`` on the ten signals.

    Minimises mean log loss plus ``l2_penalty`` times the squared coefficients; the intercept is not regularised.
    Spark aggregates the orders into counts for at most 1,024 signal combinations, which are sufficient statistics
    for the fit. If all orders have the same outcome, no model is fitted and the odds ratios are null.
    """
    outcome_counts = np.array(
        sorted(outcomes_by_signal_set(fact_df, SIGNALS).collect()), dtype=np.int64
    ).reshape(-1, 3)
    signal_masks, orders, losses = outcome_counts.T
    design = np.column_stack(
        [
            *(signal_masks >> bit & 1 for bit in range(len(SIGNALS))),
            np.ones_like(signal_masks),
        ]
    )

    odds_ratios = [None] * design.shape[1]
    if 0 < losses.sum() < orders.sum():
        odds_ratios = np.exp(
            _minimise_log_loss(
                design, orders / orders.sum(), losses / orders.sum(), l2_penalty
            )
        ).tolist()
    rows = zip(
        (*SIGNALS, "intercept"), (orders @ design).tolist(), odds_ratios, strict=True
    )
    return fact_df.sparkSession.createDataFrame(
        list(rows), "term string, fired_orders bigint, odds_ratio double"
    )


def _minimise_log_loss(
    design: np.ndarray, orders: np.ndarray, losses: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Run Newton's method, capping the step size to avoid overshooting on rare outcomes."""
    ridge = np.append(np.full(design.shape[1] - 1, 2 * l2_penalty), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (orders * probabilities - losses) + ridge * coefficients
        hessian = (
            design.T * (orders * probabilities * (1 - probabilities))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            return coefficients
    raise ArithmeticError("The signal weights did not converge")


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's odds ratio for a loss, controlling for the other signals."""
    return fit_signal_weights(fact_from_parquet(spark, data_dir, *SIGNALS, "loss_flag"))
