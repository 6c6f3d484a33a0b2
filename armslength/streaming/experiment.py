"""Streaming jobs for experiment events: staging, live results and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, lit, log2

from armslength.analysis.corrections import (
    CorrectedTable,
    version_contribution,
    latest_version_order,
)
from armslength.analysis.staging import (
    clean_records,
    has_required_fields,
    has_valid_arm,
    dedup_order,
)
from armslength.functions.parsing import fill_default
from armslength.functions.rules import gated_value
from armslength.operators.arms import (
    ARM_TOTAL_COLUMNS,
    compute_arm_totals,
    evaluate_experiment,
    round_result,
)
from armslength.operators.dedup import keep_first
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.storage import materialize
from armslength.sources.tables import DATE, LONG, SCHEMAS, read_folders, build_schema
from armslength.streaming.job import StreamJob, TotalsJob, deduplicate_by_key


class StagedEventsJob(StreamJob):
    """Maintains the staged table from raw events that may arrive out of order.

    Each borrower's top-ranked row by ``dedup_order`` is stored even if it is invalid. This excludes
    the borrower on read and prevents a valid but lower-ranked row from reinstating them.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = SCHEMAS["raw_experiment_events"]
        self._best_rows = KeyedTable(
            spark, job_dir, schema, ["borrower_id"], dedup_order()
        )
        self.keyed_tables = [self._best_rows]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("borrower_id IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._best_rows.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return clean_records(self._best_rows.read())


class LiveResultJob(StreamJob):
    """Maintains the experiment result for the borrowers in ``staged_df`` from a stream of updates.

    Per-arm totals are computed in full once. Each batch then updates them incrementally by
    retracting the affected borrowers' old versions and adding the new ones.
    """

    _OPENING = -1

    def __init__(self, spark: SparkSession, job_dir: str, staged_df: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self.borrowers = CorrectedTable(spark, f"{job_dir}/borrowers")
        self.keyed_tables = [self.borrowers.versions]
        self._tallies = self._replaced_table("tallies")
        self._results = self._replaced_table("result")
        if not self._results.versions():
            self.borrowers.initialize(staged_df)
            initial_deltas_df = _compute_deltas(self.borrowers.versions.read(), sign=1)
            self._publish(
                compute_arm_totals(initial_deltas_df, ["unit"]), self._OPENING
            )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("borrower_id IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = self.borrowers.versions
        updates_df = versions.merge(batch_df, batch_id)
        old_df = materialize(
            versions.lookup(updates_df.select("borrower_id"), before=batch_id)
        )
        new_df = keep_first(
            old_df.unionByName(updates_df), ["borrower_id"], latest_version_order()
        )
        deltas_df = _compute_deltas(new_df, 1).unionByName(_compute_deltas(old_df, -1))
        net_change_df = compute_arm_totals(deltas_df, ["unit"], sign="sign")
        previous_totals_df = read_folders(
            self.spark, net_change_df.schema, self._tallies.latest(before=batch_id)
        )
        self._publish(
            _sum_arm_totals(previous_totals_df.unionByName(net_change_df), "unit"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._results.latest())

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        stored_df = read_folders(
            self.spark, totals_df.schema, self._tallies.write(totals_df, batch_id)
        )
        dollar_totals_df = stored_df.withColumn(
            "total_recovery", col("total_recovery") * col("unit")
        )
        self._results.write(
            round_result(evaluate_experiment(_sum_arm_totals(dollar_totals_df))),
            batch_id,
        )


class DefectMonitorJob(TotalsJob):
    """Counts invalid updates per day and sets ``alert`` when more than 5% are invalid."""

    keys = build_schema(change_date=DATE)
    sums = build_schema(
        n_updates=LONG, n_missing_field=LONG, n_bad_label=LONG, n_invalid=LONG
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = stream_df.select(
            "update_id",
            col("changed_at").cast("date").alias("change_date"),
            (~has_required_fields()).alias("missing_field"),
            (~has_valid_arm()).alias("bad_label"),
        )
        return deduplicate_by_key(flagged_df, "update_id")

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "change_date",
            "1 AS n_updates",
            "int(missing_field) AS n_missing_field",
            "int(bad_label) AS n_bad_label",
            "int(missing_field OR bad_label) AS n_invalid",
        )

    def read(self) -> DataFrame:
        return super().read().withColumn("alert", expr("20 * n_invalid > n_updates"))


def _compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return signed contributions to the arm totals, using decimals so retractions are exact.

    Amounts normally use a ``unit`` of one dollar. An amount too large for a decimal is scaled by
    the power of 2^30 that brings it below 2^50, and each unit is aggregated separately.
    """
    amount = gated_value(fill_default(col("recovery_amount")), col("payment_made_flag"))
    unit = F.pow(lit(2.0**30), greatest(floor((log2(F.abs(amount)) - 20) / 30), lit(0)))
    scaled_amount = (amount / unit).cast("decimal(38, 10)").alias("effective_recovery")
    contributions_df = versions_df.select(
        version_contribution(scaled_amount, unit.alias("unit")).alias("counted")
    )
    return contributions_df.filter("counted IS NOT NULL").select(
        "counted.*", lit(sign).alias("sign")
    )


def _sum_arm_totals(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    grouped = totals_df.groupBy(*group_cols, "experiment_group")
    return grouped.agg(*[F.sum(name).alias(name) for name in ARM_TOTAL_COLUMNS])
