"""Streaming jobs for payments: first payments and daily recovery totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from armslength.analysis.enrollment import (
    ENROLLMENT_COLUMNS,
    first_assignments,
    get_first_payments,
    in_window,
    filter_successful_payments,
)
from armslength.operators.skew import join_lookup
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.storage import materialize
from armslength.sources.tables import DATE, DOUBLE, LONG, TEXT, TIME, build_schema
from armslength.streaming.job import StreamJob, TotalsJob, drop_exact_duplicates


class FirstPaymentJob(StreamJob):
    """Tracks each enrollment's first in-window payment from two out-of-order streams.

    A late-arriving assignment with an earlier timestamp shifts the window, so all payments are
    retained. Each batch matches only enrollments with a new assignment or payment, and the earliest
    match across batches is kept. A stream-stream join would instead produce every
    assignment-payment pair for a high-volume borrower.
    """

    _LOG = build_schema(
        payer_day=LONG, payment_id=LONG, borrower_id=TEXT, paid_at=TIME, amount=DOUBLE
    )
    _MATCHES = build_schema(
        experiment_id=LONG,
        borrower_id=TEXT,
        experiment_group=TEXT,
        assigned_at=TIME,
        window_end=TIME,
        payment_id=LONG,
        paid_at=TIME,
        amount=DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, experiments: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        self._experiments = experiments
        payment_key = ["payer_day", "payment_id"]
        self._payments = KeyedTable(
            spark, f"{job_dir}/payments", self._LOG, payment_key, ["paid_at"]
        )
        match_order = [
            "assigned_at",
            "experiment_group",
            asc_nulls_last("paid_at"),
            "payment_id",
        ]
        match_key = ["borrower_id", "experiment_id"]
        self._matches = KeyedTable(
            spark, f"{job_dir}/matches", self._MATCHES, match_key, match_order
        )
        self.keyed_tables = [self._payments, self._matches]

    @staticmethod
    def combine(assignments_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        """Union assignments and successful payments into this job's input stream."""
        return assignments_df.unionByName(
            filter_successful_payments(payments_df), allowMissingColumns=True
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("posted_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        keyed_payments_df = filter_successful_payments(events_df).withColumn(
            "payer_day", _borrower_day_key("paid_at")
        )
        new_payments_df = self._payments.merge(keyed_payments_df, batch_id)
        assignments_df = first_assignments(
            events_df.filter("assigned_at IS NOT NULL"), self._experiments
        )
        new_enrollments_df = assignments_df.select(*ENROLLMENT_COLUMNS)
        existing_enrollments_df = self._matches.lookup(
            new_payments_df, before=batch_id
        ).select(*ENROLLMENT_COLUMNS)

        window_dates = expr("explode(sequence(date(assigned_at), date(window_end)))")
        lookup_keys_df = new_enrollments_df.withColumn("day", window_dates).select(
            _borrower_day_key("day").alias("payer_day")
        )
        payments_df = self._payments.lookup(
            lookup_keys_df, before=batch_id
        ).unionByName(new_payments_df)
        self._matches.merge(
            get_first_payments(
                new_enrollments_df.unionByName(existing_enrollments_df), payments_df
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._matches.read().filter("payment_id IS NOT NULL").drop("window_end")


class DailyRecoveryJob(TotalsJob):
    """Sums recovered amounts by experiment, arm and payment date for a static ``enrollments_df``.

    Enrollments are stored once, and each batch fetches only those for its own borrowers.
    """

    keys = build_schema(experiment_id=LONG, experiment_group=TEXT, paid_date=DATE)
    sums = build_schema(n_payments=LONG, n_posted_late=LONG, recovered=DOUBLE)

    def __init__(
        self, spark: SparkSession, job_dir: str, enrollments_df: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        windows_df = enrollments_df.select(*ENROLLMENT_COLUMNS)
        key = ["borrower_id", "experiment_id"]
        schema = windows_df.schema.toNullable()
        self.enrollments = KeyedTable(
            spark, f"{job_dir}/enrollments", schema, key, ["assigned_at"]
        )
        self.enrollments.initialize(windows_df)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return drop_exact_duplicates(
            filter_successful_payments(stream_df), "payment_id"
        )

    def entries(self, batch_df: DataFrame) -> DataFrame:
        payments_df = materialize(batch_df)
        windows_df = materialize(self.enrollments.lookup(payments_df))
        matched_df = join_lookup(payments_df, windows_df, ["borrower_id"])
        return matched_df.filter(in_window("paid_at")).selectExpr(
            "experiment_id",
            "experiment_group",
            "date(paid_at) AS paid_date",
            "1 AS n_payments",
            "int(posted_at - paid_at > INTERVAL 24 HOURS) AS n_posted_late",
            "amount AS recovered",
        )


def _borrower_day_key(time_col: str) -> Column:
    """Hash borrower and date into a bucketing key, spreading hot borrowers across buckets."""
    return xxhash64("borrower_id", col(time_col).cast("date"))
