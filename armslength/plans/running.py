"""Queries for running experiments, whose outcomes must be derived from event logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.analysis import (
    enrollment,
    monitoring,
    outreach,
    reconciliation,
    recovery,
    rollout,
)
from armslength.analysis.preparation import late_loans
from armslength.operators.arms import analyze
from armslength.plans import inputs
from armslength.sources.storage import materialize
from armslength.sources.tables import read_table
from armslength.sources.warehouse import Relation, Warehouse
from armslength.spec import OUTREACH_SPEC

LIVE_RESULTS = Relation("marts", "live_experiment_results")


def first_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the assignment log to one enrollment per experiment and borrower.

    Invalid rows are dropped first. Each enrollment includes its outcome window and keeps the
    borrower's first assigned arm; later reassignments are ignored.
    """
    return inputs.enrollments(spark, data_dir)


def window_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each enrollment's payment, recovery and severe delinquency outcomes from the logs.

    Payments are matched to windows by event time, not posting time. Windows that are still open are
    included.
    """
    return enrollment.window_outcomes(
        inputs.enrollments(spark, data_dir),
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "arrears_snapshots"),
    )


def live_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unrounded result and verdict for each running experiment.

    This is an intention-to-treat analysis: borrowers count in their first assigned arm whether or
    not they were reached. Use ``sequential_monitor`` for early stopping decisions.
    """
    spec = replace(OUTREACH_SPEC, value="recovery_amount")
    results = analyze(window_outcomes(spark, data_dir), inputs.PER_EXPERIMENT, spec)
    return Warehouse.scratch(spark).publish(LIVE_RESULTS, results)


def time_to_payment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arm's time-to-payment curve, accounting for right-censoring of open windows.

    Returns one row per arm and day with at least one first payment. The curve distinguishes
    additional payments from payments that were only made earlier.
    """
    payments = read_table(spark, data_dir, "payments")
    return monitoring.estimate_payment_curve(
        inputs.enrollments(spark, data_dir), payments
    )


def sequential_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily sequential test to determine whether each experiment can stop early.

    Checking a z-test daily inflates the false positive rate; this test remains valid under repeated
    checks. Once ``can_stop`` is true, it stays true.
    """
    payments = read_table(spark, data_dir, "payments")
    return monitoring.sequential_monitor(inputs.enrollments(spark, data_dir), payments)


def history_adjusted_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental recovery with CUPED, using pre-assignment payments as the covariate.

    Returns one row per experiment. The adjusted estimate measures the same effect as the unadjusted
    one, usually with a smaller standard error.
    """
    payments = read_table(spark, data_dir, "payments")
    amounts = enrollment.compute_pre_post_amounts(
        inputs.enrollments(spark, data_dir), payments
    )
    return recovery.estimate_cuped_effect(amounts)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's transition rates between delinquency buckets.

    This is the detailed breakdown of the guardrail metric. A transition counts if its later
    snapshot falls within the outcome window; the rates out of each bucket sum to 1.
    """
    arrears = read_table(spark, data_dir, "arrears_snapshots")
    return monitoring.compute_roll_rates(inputs.enrollments(spark, data_dir), arrears)


def outreach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arm's enrollments at each funnel stage: messaged, reached, opened and paid.

    Counts never increase from one stage to the next, so the largest drop-off is easy to identify.
    """
    return outreach.build_funnel(_load_contact_history(spark, data_dir))


def reach_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on borrowers who actually received an SMS.

    Failed deliveries and SMS sent to control both dilute the lift. Dividing by the difference in
    exposure rates corrects for this noncompliance.
    """
    return outreach.reach_adjusted_lift(_load_contact_history(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the last message delivered in the preceding week.

    Returns one row per successful payment. Routine notices are also eligible for attribution, and
    payments with no matching message are retained.
    """
    messages = read_table(spark, data_dir, "outreach_messages")
    return outreach.attribute_last_touch(
        read_table(spark, data_dir, "payments"), messages
    )


def linked_borrower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers who share a phone number or email to find potential treatment spillover.

    Returns one row per messaged borrower. The cluster id is its lexicographically smallest
    borrower id.
    """
    messages = read_table(spark, data_dir, "outreach_messages")
    return outreach.cluster_households(messages, inputs.enrollments(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the experiments' recovery amounts with the payment ledger.

    Classifies payments as counted once, double-counted or uncounted, and returns one row per day
    and status. Raises ``DataQualityError`` unless the totals match the ledger's payment count and
    amount, and the recovery total from ``window_outcomes``.
    """
    payments = read_table(spark, data_dir, "payments")
    enrollments = materialize(inputs.enrollments(spark, data_dir))
    reconciled = materialize(reconciliation.reconcile_payments(payments, enrollments))
    outcomes = enrollment.compute_payment_outcomes(enrollments, payments)
    if discrepancies := reconciliation.find_discrepancies(
        reconciled, payments, outcomes
    ):
        raise workflow.DataQualityError(
            f"Reconciled and expected totals differ: {discrepancies}"
        )
    return reconciled


def rollout_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export currently late borrowers with the outreach action determined by the published verdict.

    Each row includes the borrower's working contact details, usual payment day and the end of their
    most recent experiment.
    """
    warehouse = inputs.warehouse_with_views(spark, data_dir)
    borrowers = rollout.rollout_list(
        late_loans(read_table(spark, data_dir, "loans")),
        workflow.publish_result(warehouse).first().verdict,
        read_table(spark, data_dir, "outreach_messages"),
        read_table(spark, data_dir, "payments"),
        inputs.enrollments(spark, data_dir),
    )
    return warehouse.export("rollout_list", borrowers)


def _load_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return outreach.build_contact_history(
        inputs.enrollments(spark, data_dir),
        read_table(spark, data_dir, "outreach_messages"),
        read_table(spark, data_dir, "payments"),
    )
