"""Tests for streaming jobs with late-arriving data, crashes and restarts."""

import itertools
import shutil
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from armslength import analyze, enrich
from armslength.operators.arms import round_result
from armslength.plans import inputs, preparation, streams_sql
from armslength.sources.replay import replay_table
from armslength.sources.storage import VersionedFolder
from armslength.sources.tables import SCHEMAS, read_table
from armslength.streaming.experiment import (
    DefectMonitorJob,
    LiveResultJob,
    StagedEventsJob,
)
from armslength.streaming.loans import EnrollmentJob, SevereAlertsJob
from armslength.streaming.payments import DailyRecoveryJob, FirstPaymentJob
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.made_up import START_TIME, make_arrow_table, event, make_dataframe


class LandingDirectory:
    """A streaming source directory where a test writes Parquet files for one input table."""

    def __init__(self, spark, parent_dir, name):
        self.name = name
        self.folder = parent_dir / name
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder))

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        return self.stream


def make_job_factory_and_stream(name, spark, data_dir, job_dir):
    """Return a factory for the named job and the job's input stream."""

    def replay(table_name):
        return replay_table(spark, data_dir, table_name)

    if name == "first_payment":
        stream = FirstPaymentJob.combine(replay("assignments"), replay("payments"))
        experiments_df = read_table(spark, data_dir, "experiments")
        return lambda: FirstPaymentJob(spark, job_dir, experiments_df), stream
    job_class, table_name, *static_dfs = {
        "staged_events": (StagedEventsJob, "raw_experiment_events"),
        "experiment_results": (
            LiveResultJob,
            "raw_event_updates",
            inputs.staged(spark, data_dir),
        ),
        "defect_monitor": (DefectMonitorJob, "raw_event_updates"),
        "daily_recovery": (
            DailyRecoveryJob,
            "payments",
            inputs.enrollments(spark, data_dir),
        ),
        "severe_alerts": (SevereAlertsJob, "arrears_snapshots"),
        "enrollment": (EnrollmentJob, "loans"),
    }[name]
    return lambda: job_class(spark, job_dir, *static_dfs), replay(table_name)


def run_with_crashes(make_job, stream, monkeypatch):
    """Crash and restart after each write of the second micro-batch, yielding each run's output."""
    original_write = VersionedFolder.write
    crashed_paths = set()

    def write_and_crash(folder, df, number=None):
        path = original_write(folder, df, number)
        if number == 1 and folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError("planted crash")
        return path

    monkeypatch.setattr(VersionedFolder, "write", write_and_crash)
    while True:
        job = make_job()
        try:
            result_df = job.catch_up(stream)
        except StreamingQueryException as error:
            assert "planted crash" in str(error)
            yield job.read()
        else:
            assert crashed_paths
            yield result_df
            return


@pytest.mark.parametrize(
    "name",
    [
        "staged_events",
        "experiment_results",
        "defect_monitor",
        "first_payment",
        "daily_recovery",
        "severe_alerts",
    ],
)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    make_job, stream = make_job_factory_and_stream(
        name, spark, awkward_dir, str(tmp_path)
    )
    *_, result_df = run_with_crashes(make_job, stream, monkeypatch)
    assert_same_rows(
        result_df, run_sql(getattr(streams_sql, f"STREAM_{name.upper()}"), awkward_dir)
    )


def test_enrollment_stays_balanced_and_never_reassigns(
    spark, sample_dir, tmp_path, monkeypatch
):
    make_job, stream = make_job_factory_and_stream(
        "enrollment", spark, sample_dir, str(tmp_path)
    )
    enrolled = []
    for result_df in run_with_crashes(make_job, stream, monkeypatch):
        previously_enrolled, enrolled = enrolled, result_df.collect()
        assert set(previously_enrolled) <= set(enrolled)
        counts = Counter(row[1:] for row in enrolled)
        assert {
            counts[bucket, "treatment"] - counts[bucket, "control"]
            for bucket, _ in counts
        } <= {0, 1}
    late_loans = (
        preparation.late_cohort(spark, sample_dir).filter("id IS NOT NULL").collect()
    )
    assert sorted(row.id for row in enrolled) == sorted(
        {loan.id for loan in late_loans}
    )
    assert {row[:2] for row in enrolled} <= {
        (loan.id, loan.fico_bucket) for loan in late_loans
    }
    sampled_flags = [
        row.experiment_group == "treatment" for row in sorted(enrolled)[::2]
    ]
    assert sum(sampled_flags) / len(sampled_flags) == pytest.approx(0.5, abs=0.06)


def test_single_row_batches_alternate_between_arms(spark, tmp_path):
    job = EnrollmentJob(spark, str(tmp_path / "job"))
    loans = LandingDirectory(spark, tmp_path, "loans")
    for loan_id in "abac":
        job.catch_up(loans.deliver({"id": loan_id, "loan_status": "Late (16-30 days)"}))
    arms = dict(job.read().select("id", "experiment_group").collect())
    assert arms == {"a": "treatment", "b": "control", "c": "treatment"}


def test_invalid_top_ranked_row_excludes_borrower_across_batches(spark, tmp_path):
    job = StagedEventsJob(spark, str(tmp_path / "job"))
    raw_events = LandingDirectory(spark, tmp_path, "raw_experiment_events")
    assert to_records(job.catch_up(raw_events.deliver(event()))) == [event()]
    assert job.catch_up(
        raw_events.deliver(event(cohort_date="Sep-2015", credit_score=None))
    ).isEmpty()
    assert job.catch_up(raw_events.deliver(event(cohort_date="Oct-2019"))).isEmpty()


def test_adding_and_retracting_large_amount_preserves_precision(spark, tmp_path):
    rows = [event("a", recovery_amount=10.07), event("b", experiment_group="treatment")]
    job = LiveResultJob(
        spark,
        str(tmp_path / "job"),
        make_dataframe(spark, "raw_experiment_events", rows),
    )
    updates = LandingDirectory(spark, tmp_path, "raw_event_updates")
    outlier = event("c", recovery_amount=1e30)
    for update_id, active_rows in enumerate([[*rows, outlier], rows]):
        change = {
            "update_id": update_id,
            "changed_at": START_TIME,
            "withdrawn": update_id == 1,
        }
        expected_df = round_result(
            analyze(enrich(make_dataframe(spark, "raw_experiment_events", active_rows)))
        )
        assert_same_rows(job.catch_up(updates.deliver(outlier | change)), expected_df)


def test_catch_up_compacts_to_one_row_per_borrower(spark, awkward_dir, tmp_path):
    make_job, stream = make_job_factory_and_stream(
        "staged_events", spark, awkward_dir, str(tmp_path)
    )
    stored_df = spark.read.parquet(*make_job().catch_up(stream).inputFiles())
    assert stored_df.count() == stored_df.select("borrower_id").distinct().count()


def test_rejects_existing_table_without_checkpoint(spark, tmp_path):
    stream = LandingDirectory(spark, tmp_path, "raw_experiment_events").deliver(event())
    StagedEventsJob(spark, str(tmp_path / "job")).catch_up(stream)
    partial_copy = tmp_path / "partial copy"
    shutil.copytree(
        tmp_path / "job", partial_copy, ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(RuntimeError, match="new folder"):
        StagedEventsJob(spark, str(partial_copy)).catch_up(stream)


def test_late_snapshot_reverts_cure_or_updates_first_severe_date(spark, tmp_path):
    job = SevereAlertsJob(spark, str(tmp_path / "job"))
    snapshots = LandingDirectory(spark, tmp_path, "arrears_snapshots")

    def process_snapshots(*days_and_arrears):
        rows = [
            {
                "borrower_id": "a",
                "snapshot_date": date(2025, 3, day),
                "days_past_due": arrears,
            }
            for day, arrears in days_and_arrears
        ]
        (alert,) = job.catch_up(snapshots.deliver(*rows)).collect()
        return alert.first_severe_date.day, alert.cured_date and alert.cured_date.day

    assert process_snapshots((5, 0), (10, 60), (20, 15)) == (10, 20)
    assert process_snapshots((20, 16)) == (10, None)
    assert process_snapshots((1, 90)) == (1, 5)


def test_late_assignment_updates_or_retracts_first_payment(spark, tmp_path):
    experiments_df = make_dataframe(
        spark, "experiments", [{"experiment_id": 1, "window_days": 5}]
    )
    job = FirstPaymentJob(spark, str(tmp_path / "job"), experiments_df)
    assignments, payments = (
        LandingDirectory(spark, tmp_path, name) for name in ("assignments", "payments")
    )

    def process_assignment(day):
        assignment = {
            "experiment_id": 1,
            "borrower_id": "a",
            "experiment_group": "control",
        }
        stream = assignments.deliver(
            assignment | {"assigned_at": START_TIME + timedelta(day)}
        )
        matches_df = job.catch_up(job.combine(stream, payments.stream))
        return [row.payment_id for row in matches_df.collect()]

    for day in (8, 12):
        payment = {
            "borrower_id": "a",
            "amount": 5.0,
            "paid_at": START_TIME + timedelta(day),
        }
        payments.deliver(payment | {"payment_id": day})
    assert [process_assignment(day) for day in (10, 7, 0, 9)] == [[12], [8], [], []]


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    raw_df = inputs.raw(spark, awkward_dir)
    raw_df.repartition(6).write.parquet(str(tmp_path / "raw_experiment_events.parquet"))
    stream = replay_table(spark, str(tmp_path), "raw_experiment_events")
    writer = StagedEventsJob(spark, str(tmp_path / "job")).writer(stream)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert str(tmp_path) in query.lastProgress.sources[0].description
