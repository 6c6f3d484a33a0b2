"""Derive enrollments in running experiments and aggregate events over their observation windows.

A window includes ``assigned_at`` and excludes ``window_end``.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, make_dt_interval, when

from armslength.functions.lending import SEVERE_DAYS
from armslength.functions.parsing import normalize_label
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize
from armslength.spec import OUTREACH_SPEC

ENROLLMENT_COLUMNS = (
    "experiment_id",
    "borrower_id",
    "experiment_group",
    "assigned_at",
    "window_end",
)
LOOKBACK_DAYS = 60


def first_assignments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the earliest valid assignment for each borrower and registered experiment.

    Ties resolve to control. ``switched`` flags borrowers who were ever assigned to the other arm.
    """
    label = normalize_label(col("experiment_group"))
    control_at = col("control_at")
    treatment_at = col("treatment_at")
    assigned_at = least(control_at, treatment_at)
    arm = when(control_at == assigned_at, OUTREACH_SPEC.control).otherwise(
        OUTREACH_SPEC.treatment
    )
    first_assignments = (
        assignments.filter(
            col("borrower_id").isNotNull() & label.isin(*OUTREACH_SPEC.arms)
        )
        .groupBy("borrower_id", "experiment_id")
        .agg(
            F.min(when(label == OUTREACH_SPEC.control, col("assigned_at"))).alias(
                "control_at"
            ),
            F.min(when(label == OUTREACH_SPEC.treatment, col("assigned_at"))).alias(
                "treatment_at"
            ),
        )
    )
    window_lengths = experiments.select("experiment_id", "window_days")
    return join_lookup(first_assignments, window_lengths, ["experiment_id"]).select(
        "experiment_id",
        "borrower_id",
        arm.alias("experiment_group"),
        assigned_at.alias("assigned_at"),
        (assigned_at + make_dt_interval("window_days")).alias("window_end"),
        (control_at.isNotNull() & treatment_at.isNotNull()).alias("switched"),
    )


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive amount and a non-null borrower. Does not deduplicate."""
    return payments.filter("amount > 0 AND borrower_id IS NOT NULL")


def in_window(time_col: str) -> Column:
    """Check whether a timestamp, or a date at 00:00, falls within the enrollment window."""
    timestamp_expr = f"CAST({time_col} AS TIMESTAMP_NTZ)"
    return expr(f"{timestamp_expr} >= assigned_at AND {timestamp_expr} < window_end")


def build_payment_log(payments: DataFrame) -> DataFrame:
    """Convert successful payments to an event log for ``aggregate_enrollment_windows``."""
    return filter_successful_payments(payments).selectExpr(
        "borrower_id", "paid_at AS moment", "payment_id", "amount"
    )


def aggregate_enrollment_windows(
    enrollments: DataFrame,
    *event_logs: DataFrame,
    days_before: int = 0,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per enrollment, with ``aggregates`` over the borrower's events in its window.

    Each log needs ``borrower_id`` and ``moment`` columns; ``days_before`` moves the window start
    earlier. The logs are unioned so that only one join is needed, with missing columns set to null.
    Duplicate rows count once. Each event matches at most one enrollment per experiment.
    """
    window_start = col("assigned_at") - make_dt_interval(lit(days_before))
    windows = materialize(enrollments.select(*ENROLLMENT_COLUMNS))
    bound_exprs = [
        F.min(window_start).cast("string"),
        F.max("window_end").cast("string"),
    ]
    enrollment_count, *bounds = windows.agg(count("*"), *bound_exprs).first()

    event_time = col("moment")
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_logs
    ).filter(
        col("borrower_id").isNotNull()
        & event_time.between(*[lit(bound).cast("timestamp_ntz") for bound in bounds])
    )
    return (
        join_lookup(events, windows, ["borrower_id"], max_rows=enrollment_count)
        .filter((event_time >= window_start) & (event_time < col("window_end")))
        .distinct()
        .unionByName(windows, allowMissingColumns=True)
        .groupBy(*ENROLLMENT_COLUMNS)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def payment_aggregates() -> dict[str, Column]:
    """Return aggregates for the payment flag, first payment time and total paid in the window.

    Payments count by when they were made, regardless of when they posted.
    """
    return {
        "payment_made_flag": expr("int(count(amount) > 0)"),
        "first_paid_at": expr("min(moment) FILTER (WHERE amount IS NOT NULL)"),
        "recovery_amount": expr("coalesce(sum(amount), 0)"),
    }


def compute_payment_outcomes(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``payment_aggregates`` for each enrollment."""
    return aggregate_enrollment_windows(
        enrollments, build_payment_log(payments), **payment_aggregates()
    )


def compute_pre_post_amounts(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each enrollment's pre-period ``prior_amount`` and in-window ``recovery_amount``."""
    return aggregate_enrollment_windows(
        enrollments,
        build_payment_log(payments),
        days_before=LOOKBACK_DAYS,
        prior_amount=expr("sum(if(moment < assigned_at, amount, 0))"),
        recovery_amount=expr("sum(if(moment >= assigned_at, amount, 0))"),
    )


def window_outcomes(
    enrollments: DataFrame, payments: DataFrame, arrears: DataFrame
) -> DataFrame:
    """Compute enrollment outcomes. ``rolled_to_severe`` is null if the window has no snapshot."""
    snapshots = arrears.filter("days_past_due IS NOT NULL").selectExpr(
        "borrower_id", "CAST(snapshot_date AS TIMESTAMP_NTZ) AS moment", "days_past_due"
    )
    return aggregate_enrollment_windows(
        enrollments,
        build_payment_log(payments),
        snapshots,
        **payment_aggregates(),
        rolled_to_severe=(F.max("days_past_due") >= SEVERE_DAYS).cast("int"),
    ).drop("assigned_at", "window_end")


def get_first_payments(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each enrollment with the earliest payment in its window, or nulls if there is none."""
    first_payment = expr(
        "min(struct(moment AS paid_at, payment_id, amount)) FILTER (WHERE amount > 0)"
    )
    aggregated = aggregate_enrollment_windows(
        enrollments, build_payment_log(payments), first=first_payment
    )
    return aggregated.select(
        *ENROLLMENT_COLUMNS, "first.payment_id", "first.paid_at", "first.amount"
    )
