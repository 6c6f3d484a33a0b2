"""Queries that replay stored tables through the streaming jobs and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from armslength.plans import inputs
from armslength.sources.replay import replay_table
from armslength.sources.storage import temporary_folder
from armslength.sources.tables import read_table
from armslength.streaming.experiment import (
    DefectMonitorJob,
    LiveResultJob,
    StagedEventsJob,
)
from armslength.streaming.loans import EnrollmentJob, SevereAlertsJob
from armslength.streaming.payments import DailyRecoveryJob, FirstPaymentJob


def stream_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the staged table from the raw event stream.

    The final output matches ``staged_events`` regardless of arrival order.
    """
    job = StagedEventsJob(spark, temporary_folder(spark, "staged-events"))
    return job.catch_up(replay_table(spark, data_dir, "raw_experiment_events"))


def stream_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the result and verdict from a stream of corrections and withdrawals.

    The final output matches the rounded result computed from ``staged_upsert``.
    """
    staged_df = inputs.staged(spark, data_dir)
    job = LiveResultJob(spark, temporary_folder(spark, "live-result"), staged_df)
    return job.catch_up(replay_table(spark, data_dir, "raw_event_updates"))


def stream_defect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid updates per day in the stream and flag days with a high defect rate.

    Each update is counted once, on its source change date.
    """
    job = DefectMonitorJob(spark, temporary_folder(spark, "defect-monitor"))
    return job.catch_up(replay_table(spark, data_dir, "raw_event_updates"))


def stream_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign late loans to arms as they stream in, keeping every stratum balanced.

    Returns one row per ID. Enrollments are immutable because outreach may already have begun.
    """
    job = EnrollmentJob(spark, temporary_folder(spark, "enrollment"))
    return job.catch_up(replay_table(spark, data_dir, "loans"))


def stream_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the assignment and payment streams to find each enrollment's first payment.

    Returns one row per enrollment with a payment in its window. Either stream may lag the other.
    """
    experiments_df = read_table(spark, data_dir, "experiments")
    job = FirstPaymentJob(
        spark, temporary_folder(spark, "first-payment"), experiments_df
    )
    assignment_stream = replay_table(spark, data_dir, "assignments")
    return job.catch_up(
        job.combine(assignment_stream, replay_table(spark, data_dir, "payments"))
    )


def stream_daily_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each arm's daily recovery total from the payment stream.

    A payment posted more than 24 hours after it was made is counted as late but is still
    attributed to its payment date.
    """
    enrollments_df = inputs.enrollments(spark, data_dir)
    job = DailyRecoveryJob(
        spark, temporary_folder(spark, "daily-recovery"), enrollments_df
    )
    return job.catch_up(replay_table(spark, data_dir, "payments"))


def stream_severe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track borrowers who rolled to severe delinquency, along with their cure dates.

    Severe means 60 or more days past due. A cure is a later date on which all of the borrower's
    snapshots show fewer than 16 days past due.
    """
    job = SevereAlertsJob(spark, temporary_folder(spark, "severe-alerts"))
    return job.catch_up(replay_table(spark, data_dir, "arrears_snapshots"))
