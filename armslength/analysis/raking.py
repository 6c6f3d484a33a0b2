"""Estimate rollout lift by reweighting (raking) the experiment to a target population."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from armslength.analysis.staging import SEGMENT_COLUMNS
from armslength.operators.arms import arm_difference, aggregate_by_arm
from armslength.spec import OUTREACH_SPEC

_TARGET = "target"
_MAX_STEPS = 10_000
_VANISHED_SHARE = 1e-13
_WEIGHTED_CELLS = pa.schema(
    {
        "experiment_group": pa.string(),
        "n": pa.int64(),
        "payers": pa.int64(),
        "share": pa.float64(),
    }
)


def estimate_raked_lift(metrics: DataFrame, population: DataFrame) -> DataFrame:
    """Estimate payment rates and lift after raking each arm to the marginals of ``population``.

    A borrower's weight depends only on the three segment columns (the tiers and the risk flag), so
    both tables are aggregated to at most 18 cells each and the weights are fitted on those cells.
    """
    borrowers = metrics.filter("payment_made_flag IS NOT NULL").select(
        *SEGMENT_COLUMNS, "experiment_group", "payment_made_flag"
    )
    target_segments = population.select(
        *SEGMENT_COLUMNS, lit(_TARGET).alias("experiment_group")
    )
    cells = sorted(
        borrowers.unionByName(target_segments, allowMissingColumns=True)
        .groupBy("experiment_group", *SEGMENT_COLUMNS)
        .agg(count("*").alias("n"), F.sum("payment_made_flag").alias("payers"))
        .collect()
    )
    target_cells = [cell for cell in cells if cell.experiment_group == _TARGET]
    weighted = []
    for arm in OUTREACH_SPEC.arms:
        arm_cells = [cell for cell in cells if cell.experiment_group == arm]
        shares = (
            _rake_cells(arm_cells, target_cells) if arm_cells and target_cells else None
        )
        if shares is not None:
            weighted += [
                {**cell.asDict(), "share": share}
                for cell, share in zip(arm_cells, shares)
            ]

    arms = aggregate_by_arm(
        metrics.sparkSession.createDataFrame(
            pa.Table.from_pylist(weighted, _WEIGHTED_CELLS)
        ),
        rate=expr("sum(share * payers / n) / sum(share)"),
        effective_n=expr("pow(sum(share), 2) / sum(share * share / n)"),
    )
    return arms.select(
        "rate_ctrl",
        "rate_trt",
        arm_difference("rate").alias("lift"),
        "effective_n_ctrl",
        "effective_n_trt",
    )


def rake(
    base_weights: np.ndarray, membership: np.ndarray, targets: np.ndarray
) -> np.ndarray | None:
    """Scale cell shares by one factor per category until the marginals match ``targets``.

    ``membership`` is an indicator matrix with a row per category and a column per cell. Returns
    None if no finite factors exist. Iterative proportional fitting cannot distinguish that case
    from slow convergence, so this uses Newton's method on the log factors, which either stalls off
    target or drives a cell's share to zero. Reaching the iteration limit is inconclusive and raises
    ``ArithmeticError``.
    """
    active_mask = ~membership[targets == 0].any(axis=0)
    design = membership[:, active_mask]
    shares = base_weights[active_mask] / base_weights.sum()
    for _ in range(_MAX_STEPS):
        residual = targets - design @ shares
        if not active_mask.any() or shares.min() < _VANISHED_SHARE:
            return None
        # Minimum-norm update to the log shares that eliminates the residual to first order.
        sqrt_shares = np.sqrt(shares)
        step = (
            np.linalg.lstsq(design * sqrt_shares, residual, rcond=1e-10)[0]
            / sqrt_shares
        )
        step_norm = np.abs(step).max()
        shares = shares * np.exp(step / max(1.0, step_norm))
        if step_norm < 1e-6:
            break
    else:
        raise ArithmeticError(f"Raking did not converge in {_MAX_STEPS} steps.")
    if np.abs(targets - design @ shares).max() > 1e-11:
        return None
    fitted = np.zeros(len(base_weights))
    fitted[active_mask] = shares
    return fitted


def _rake_cells(cells: list[Row], targets: list[Row]) -> np.ndarray | None:
    categories = [
        (column, value)
        for column in SEGMENT_COLUMNS
        for value in sorted({cell[column] for cell in cells + targets})
    ]

    def build_membership(rows: list[Row]) -> np.ndarray:
        return np.array(
            [[row[column] == value for row in rows] for column, value in categories]
        )

    sizes, target_sizes = (
        np.array([row.n for row in rows], float) for rows in (cells, targets)
    )
    return rake(
        sizes,
        build_membership(cells),
        build_membership(targets) @ target_sizes / target_sizes.sum(),
    )
