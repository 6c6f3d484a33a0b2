"""Building blocks for business rules: bucketing, flags and additive scorecards."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when


def bucketize(
    value: Column, thresholds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Label ``value`` by the highest threshold it meets, or ``default_label`` if none or null."""
    bucket = lit(default_label)
    for threshold, label in sorted(thresholds):
        bucket = when(value >= threshold, label).otherwise(bucket)
    return bucket


def any_rule_matches(*conditions: Column) -> Column:
    """Return 1 if any condition is true, otherwise 0. Null conditions count as false."""
    return when(reduce(or_, conditions), 1).otherwise(0)


def gated_value(value: Column, flag: Column) -> Column:
    """Return ``value`` where ``flag`` is 1, otherwise 0."""
    return when(flag == 1, value).otherwise(0.0)


def apply_scorecard(
    base_score: float,
    adjustments: Sequence[tuple[Column, float]],
    bounds: tuple[float, float],
    override: tuple[Column, float] | None = None,
) -> Column:
    """Add each matching adjustment to ``base_score`` and clamp the result to ``bounds``.

    Where the ``override`` condition is true, its value is used instead, even if out of bounds.
    """
    total = sum(
        (when(condition, points).otherwise(0.0) for condition, points in adjustments),
        lit(base_score),
    )
    score = least(greatest(total, lit(bounds[0])), lit(bounds[1]))
    return score if override is None else when(*override).otherwise(score)
