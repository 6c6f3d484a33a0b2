"""Streaming jobs for loans: enrolling late loans and alerting on severe delinquency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_set,
    desc,
    lit,
    when,
)

from armslength.analysis.preparation import late_cohort
from armslength.functions.lending import LATE_DAYS, SEVERE_DAYS
from armslength.operators.assignment import assign_arms
from armslength.operators.skew import join_lookup
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.tables import DATE, INT, LONG, TEXT, read_folders, build_schema
from armslength.spec import DEFAULT_SEED
from armslength.streaming.job import StreamJob, deduplicate_by_key


class EnrollmentJob(StreamJob):
    """Assigns each late loan to an arm exactly once, when its ID first appears.

    After every batch, each credit stratum's treatment count equals or is one above control's.
    """

    output_mode = "update"

    _ARRIVALS = build_schema(id=TEXT, fico_bucket=TEXT)
    _SIZES = build_schema(fico_bucket=TEXT, enrolled=LONG)
    _ENROLLED = build_schema(id=TEXT, fico_bucket=TEXT, experiment_group=TEXT)

    def __init__(
        self, spark: SparkSession, job_dir: str, seed: int = DEFAULT_SEED
    ) -> None:
        super().__init__(spark, job_dir)
        self._seed = seed
        self._arrivals = self._replaced_table("arrivals")
        self._sizes = self._replaced_table("stratum_sizes")
        self._enrolled = self._appended_table("enrolled")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        late_loans_df = (
            late_cohort(stream_df).filter("id IS NOT NULL").select("id", "fico_bucket")
        )
        return deduplicate_by_key(late_loans_df, "id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_loans_df = read_folders(
            self.spark, self._ARRIVALS, self._arrivals.write(batch_df, batch_id)
        )
        previous_sizes_df = read_folders(
            self.spark, self._SIZES, self._sizes.latest(before=batch_id)
        )
        assigned_df = assign_arms(
            join_lookup(
                new_loans_df, previous_sizes_df, ["fico_bucket"], "left"
            ).fillna(0, ["enrolled"]),
            key=["id"],
            strata=["fico_bucket"],
            seed=self._seed,
            assigned_before="enrolled",
        )
        self._enrolled.write(assigned_df.select(*self._ENROLLED.names), batch_id)
        combined_df = previous_sizes_df.unionByName(
            new_loans_df.select("fico_bucket", lit(1).alias("enrolled"))
        )
        sizes_df = combined_df.groupBy("fico_bucket").agg(
            F.sum("enrolled").alias("enrolled")
        )
        self._sizes.write(sizes_df, batch_id)

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, self._ENROLLED, *self._enrolled.versions().values()
        )


class SevereAlertsJob(StreamJob):
    """Tracks borrowers who rolled to severe delinquency, along with their cure dates.

    A late-arriving snapshot can change the first severe date or invalidate a cure, so state holds
    the dates each borrower was current and delinquent. Both sets grow by at most one entry per day.
    """

    output_mode = "update"

    _SCHEMA = build_schema(
        borrower_id=TEXT,
        first_severe_date=DATE,
        peak_days=INT,
        cured_date=DATE,
        batch_no=LONG,
    )

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        latest_batch_order = [desc("batch_no")]
        self._alerts = KeyedTable(
            spark, job_dir, self._SCHEMA, ["borrower_id"], latest_batch_order
        )
        self.keyed_tables = [self._alerts]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        days_past_due = col("days_past_due")
        date = col("snapshot_date")
        cure_dates = F.filter(
            array_except("current_dates", "late_dates"),
            lambda d: d > col("first_severe_date"),
        )
        return (
            stream_df.filter("borrower_id IS NOT NULL AND days_past_due IS NOT NULL")
            .groupBy("borrower_id")
            .agg(
                F.min(when(days_past_due >= SEVERE_DAYS, date)).alias(
                    "first_severe_date"
                ),
                F.max(days_past_due).alias("peak_days"),
                collect_set(when(days_past_due < LATE_DAYS, date)).alias(
                    "current_dates"
                ),
                collect_set(when(days_past_due >= LATE_DAYS, date)).alias("late_dates"),
            )
            .filter("first_severe_date IS NOT NULL")
            .withColumn("cured_date", array_min(cure_dates))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.merge(batch_df.withColumn("batch_no", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch_no")
