"""Logistic regression by Newton's method, with all cross-fitted models trained in the same scans.

Fitting one MLlib model per fold would scan the table for every fold and every L-BFGS step. With a
few dozen terms, Newton's method needs about five scans for all folds together. It also yields
standard errors and detects when the likelihood has no finite maximum.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armslength.functions import kernels

# Safety limit for fits that never terminate; reaching it is an error.
MAX_SCANS = 1_000

_SINGULAR = 1e-12
_NO_GAIN = 1e-14


@dataclass
class LogisticFit:
    """Optimizer state and estimates for one logistic regression model.

    If ``finished`` is true but ``converged`` is false, the likelihood has no unique finite maximum
    because of collinearity or separation.
    """

    coefficients: np.ndarray
    std_errors: np.ndarray | None = None
    converged: bool = False
    finished: bool = False
    _loss: float = np.inf
    _step: np.ndarray | None = None

    def advance(self, sums: np.ndarray, ridge: float, tolerance: float) -> None:
        """Take one Newton step, given the current loss, gradient and information matrix."""
        num_terms = len(self.coefficients)
        loss = sums[0] + ridge * (self.coefficients @ self.coefficients) / 2
        gradient = sums[1 : num_terms + 1] - ridge * self.coefficients
        information = sums[num_terms + 1 :].reshape(
            num_terms, num_terms
        ) + ridge * np.eye(num_terms)
        if loss > self._loss * (1 + 1e-9):
            self._step = self._step / 2
            self.coefficients = self.coefficients - self._step
            return
        covariance = _invert(information)
        if covariance is None:
            self.finished = True
            return
        self._loss, self._step = loss, covariance @ gradient
        self.coefficients = self.coefficients + self._step
        # A small step does not imply convergence: while an outlier's weight is still decaying,
        # steps are tiny but the standard errors keep growing.
        prev_std_errors, self.std_errors = self.std_errors, np.sqrt(np.diag(covariance))
        if prev_std_errors is None:
            return
        is_small_step = np.allclose(self._step, 0, atol=tolerance)
        self.converged = is_small_step and np.allclose(
            self.std_errors, prev_std_errors, rtol=tolerance, atol=0
        )
        # Under separation, large steps stop reducing the loss while standard errors keep growing.
        is_diverging = (
            gradient @ self._step < _NO_GAIN
            and (self.std_errors > 1.1 * prev_std_errors).any()
        )
        self.finished = self.converged or (is_diverging and not is_small_step)


def fit_logistic(
    df: DataFrame,
    terms: Sequence[str],
    label: str,
    *,
    weight: str = "1",
    fold: str = "-1",
    folds: int = 1,
    ridge: float = 0.0,
    tolerance: float = 1e-5,
) -> list[LogisticFit]:
    """Fit a logistic regression of the 0/1 ``label`` on the non-null ``terms``.

    Terms, label, weight and fold are SQL expressions on ``df``, which should be materialized.
    Returns ``folds`` models, where model k holds out the rows whose ``fold`` is k. Rows with a null
    label are excluded. Each scan collects only one gradient and one matrix per model. The remaining
    numerical error is about the square of ``tolerance``.

    A ``ridge`` penalty guarantees a maximum, so a penalized fit raises if it does not converge.
    """
    design_df = df.filter(f"({label}) IS NOT NULL").selectExpr(
        *[
            f"double({expr}) AS _{i}"
            for i, expr in enumerate([fold, weight, label, *terms])
        ]
    )
    fits = [LogisticFit(np.zeros(len(terms))) for _ in range(folds)]
    for _ in range(MAX_SCANS):
        active_coefs = {
            k: fit.coefficients for k, fit in enumerate(fits) if not fit.finished
        }
        partial_sums_df = design_df.mapInArrow(
            partial(kernels.logistic_sums, active_coefs),
            "position BIGINT, total DOUBLE",
        )
        totals = (
            partial_sums_df.groupBy("position")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        sums = np.zeros(len(active_coefs) * (1 + len(terms) + len(terms) ** 2))
        sums[totals["position"].to_numpy()] = totals["total"].to_numpy()
        for k, model_sums in zip(active_coefs, sums.reshape(len(active_coefs), -1)):
            fits[k].advance(model_sums, ridge, tolerance)
        if all(fit.finished for fit in fits):
            break
    if not all(fit.converged if ridge else fit.finished for fit in fits):
        raise ArithmeticError(f"The logistic model of {label} did not converge.")
    return fits


def predict(
    terms: Sequence[str], models: Sequence[Sequence[float]], fold: str = "0"
) -> Column:
    """Return the probability, strictly between 0 and 1, from the model for the row's ``fold``.

    Coefficients are rounded to nine decimal places to mask differences due to summation order.
    """
    coefs_by_term = (
        ", ".join(f"{coef:.9f}D" for coef in coefs) for coefs in zip(*models)
    )
    log_odds = " + ".join(
        f"({x}) * array({coefs})[{fold}]" for x, coefs in zip(terms, coefs_by_term)
    )
    return F.expr(f"1 / (1 + exp(-least(greatest({log_odds}, -30), 30)))")


def _invert(information: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix, or return None if it is non-finite or singular once scaled."""
    scale = np.sqrt(np.diag(information))
    if not (np.isfinite(information).all() and (scale > 0).all()):
        return None
    scale_matrix = np.outer(scale, scale)
    if np.linalg.eigvalsh(information / scale_matrix)[0] < _SINGULAR:
        return None
    return np.linalg.inv(information / scale_matrix) / scale_matrix
