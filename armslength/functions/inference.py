"""Test statistics as column expressions, so that one job can evaluate any number of experiments.

Null inputs and division by zero yield null, which is treated as false in every condition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, sqrt, try_divide, var_samp, when

from armslength.spec import OUTREACH_SPEC

SHIP = "SHIP IT"
DO_NOT_SHIP = "DO NOT SHIP"
RUN_LONGER = "RUN LONGER"

# Hart's rational approximation of the normal tail, highest power first, as given in G. West,
# "Better approximations to cumulative normal functions" (2005).
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def pooled_rate(
    conv_ctrl: Column, n_ctrl: Column, conv_trt: Column, n_trt: Column
) -> Column:
    """Return the conversion rate pooled across both arms."""
    return try_divide(conv_ctrl + conv_trt, n_ctrl + n_trt)


def pooled_std_error(rate: Column, n_ctrl: Column, n_trt: Column) -> Column:
    """Return the standard error of a difference in rates, assuming both arms share ``rate``."""
    one = lit(1.0)
    return sqrt(
        rate * (one - rate) * (try_divide(one, n_ctrl) + try_divide(one, n_trt))
    )


def relative_lift(rate_ctrl: Column, rate_trt: Column) -> Column:
    """Return the lift as a fraction of the control rate."""
    return try_divide(rate_trt - rate_ctrl, rate_ctrl)


def significance(
    z: Column, critical_z: Column | float = OUTREACH_SPEC.critical_z
) -> Column:
    """Return 'YES' if ``abs(z)`` strictly exceeds the critical value, otherwise 'NO'."""
    return when(F.abs(z) > critical_z, "YES").otherwise("NO")


def confidence_interval(
    estimate: Column,
    std_error: Column,
    critical_z: Column | float = OUTREACH_SPEC.critical_z,
) -> tuple[Column, Column]:
    """Return the normal confidence interval as the columns ``ci_lower`` and ``ci_upper``."""
    margin = std_error * critical_z
    return (estimate - margin).alias("ci_lower"), (estimate + margin).alias("ci_upper")


def guardrail_holds(
    rate_ctrl: Column,
    rate_trt: Column,
    max_ratio: float = OUTREACH_SPEC.guardrail_ratio,
) -> Column:
    """Check that treatment's guardrail rate is at most ``max_ratio`` times control's. Never null."""
    return coalesce(rate_trt <= rate_ctrl * max_ratio, lit(False))


def verdict(
    z: Column,
    guardrail_ok: Column,
    critical_z: Column | float = OUTREACH_SPEC.critical_z,
) -> Column:
    """Ship a significant gain if ``guardrail_ok``, reject a significant loss, else run longer."""
    return (
        when(-z > critical_z, DO_NOT_SHIP)
        .when((z > critical_z) & guardrail_ok, SHIP)
        .otherwise(RUN_LONGER)
    )


def two_sided_p(z: Column) -> Column:
    """Return the two-sided standard normal p-value for ``z``, accurate to about 1e-15."""
    x = F.abs(z)
    central_approx = _evaluate_polynomial(_TAIL_NUMERATOR, x) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, x
    )
    continued_fraction = x + 0.65
    for depth in (4, 3, 2, 1):
        continued_fraction = x + depth / continued_fraction
    tail_approx = 1 / (continued_fraction * math.sqrt(2 * math.pi))
    return (
        2
        * exp(-x * x / 2)
        * when(x < 5 * math.sqrt(2), central_approx).otherwise(tail_approx)
    )


def sample_variance(value: Column | str) -> Column:
    """Compute ``var_samp``, returning exactly 0 for a constant column.

    Rounding error from merging partial aggregates can give a constant column a variance of 1e-30,
    which would turn a statistic that should be null into a huge number.
    """
    return var_samp(value) * (F.min(value) < F.max(value)).cast("double")


def residual_variance(
    var_y: Column, var_x: Column, covariance: Column, slope: Column
) -> Column:
    """Return the variance of ``y - slope * x``, or 0 if it is within cancellation error."""
    variance = var_y - 2 * slope * covariance + slope * slope * var_x
    return when(variance <= var_y * 1e-14, 0.0).otherwise(variance)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    total = lit(coefficients[0])
    for coefficient in coefficients[1:]:
        total = total * x + coefficient
    return total
