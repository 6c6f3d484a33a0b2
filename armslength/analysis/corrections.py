"""Apply corrections, new borrowers and withdrawals that arrive after an experiment was staged.

The latest update per borrower wins, ordered by ``changed_at`` and then ``update_id``, regardless of
batch. If that update is a withdrawal or is invalid, the borrower is removed from the experiment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
    explode,
    lead,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from armslength.analysis.staging import (
    clean_records,
    has_required_fields,
    has_valid_arm,
)
from armslength.functions.parsing import normalize_label
from armslength.operators.arms import (
    ARM_TOTAL_COLUMNS,
    compute_arm_totals,
    evaluate_experiment,
)
from armslength.operators.dedup import keep_first
from armslength.operators.ranking import row_numbers
from armslength.operators.skew import HotKeys, join_large
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.storage import VersionedFolder
from armslength.sources.tables import (
    BOOLEAN,
    EVENT_COLUMNS,
    EVENT_TYPES,
    LONG,
    TIME,
    build_schema,
)
from armslength.spec import OUTREACH_SPEC

_VERSIONED_SCHEMA = build_schema(
    **EVENT_TYPES, changed_at=TIME, update_id=LONG, withdrawn=BOOLEAN
)


def latest_version_order() -> list[Column]:
    """Return the newest-first sort order. The staged row has a null timestamp and sorts last."""
    return [desc_nulls_last("changed_at"), desc_nulls_last("update_id")]


class CorrectedTable:
    """The persisted staged table, kept current by upserting updates.

    Removed borrowers keep a tombstone row, so a late-arriving older update cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = KeyedTable(
            spark, path, _VERSIONED_SCHEMA, ["borrower_id"], latest_version_order()
        )
        self._receipts = VersionedFolder(spark, f"{path}/receipts")

    def initialize(self, staged: DataFrame) -> None:
        """Write the staged rows as the initial version, unless the table is already initialized."""
        self.versions.initialize(to_initial_version(staged))

    def merge_deliveries(self, updates: DataFrame) -> list[int]:
        """Merge each unprocessed batch of ``updates`` and return the merged batch numbers.

        Processed batches are tracked by a fingerprint of their ``update_id``s, so a batch that is
        redelivered with different rows is merged again. Merges are idempotent, so a failure between
        merging and recording the fingerprint is safe to retry.
        """
        checksum = F.sum(xxhash64("update_id").cast("decimal(38, 0)"))
        fingerprint_expr = shiftrightunsigned(
            xxhash64("batch_no", count("*"), checksum), 1
        )
        processed = self._receipts.versions()
        batches = sorted(updates.groupBy("batch_no").agg(fingerprint_expr).collect())
        pending = {
            batch_no: fingerprint
            for batch_no, fingerprint in batches
            if fingerprint not in processed
        }
        for batch_no, fingerprint in pending.items():
            batch = updates.filter(col("batch_no") == batch_no)
            self.versions.merge(batch.filter("borrower_id IS NOT NULL"))
            self._receipts.mark(fingerprint)
        self.versions.settle()
        return list(pending)

    def read(self) -> DataFrame:
        """Return one cleaned row per borrower currently in the experiment."""
        return _filter_active_versions(self.versions.read()).select(*EVENT_COLUMNS)


def to_initial_version(staged: DataFrame) -> DataFrame:
    """Add version columns to staged rows so that any update supersedes them."""
    return staged.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS update_id",
        "false AS withdrawn",
    )


def version_contribution(*extra_cols: Column) -> Column:
    """Return a struct of a version's arm, outcomes and ``extra_cols``; null if withdrawn or invalid."""
    arm = normalize_label(col("experiment_group")).alias("experiment_group")
    contribution = struct(arm, "payment_made_flag", "rolled_to_severe", *extra_cols)
    return when(
        ~col("withdrawn") & has_required_fields() & has_valid_arm(), contribution
    )


def build_version_history(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each borrower's SCD Type 2 history, with ``valid_from`` and an exclusive ``valid_to``.

    ``valid_from`` is null for the staged row and ``valid_to`` for the current version. Updates with
    the same timestamp are deduplicated to the highest ``update_id``. A withdrawal or invalid update
    closes a version without opening a new one. To avoid skew, hot keys are numbered in slices
    instead of in a single window partition.
    """
    changes = updates.filter("borrower_id IS NOT NULL").select(*_VERSIONED_SCHEMA.names)
    changes = keep_first(changes, ["borrower_id", "changed_at"], latest_version_order())
    all_versions = to_initial_version(staged).unionByName(changes)
    hot_keys = HotKeys.find(updates, ["borrower_id"])

    borrower_window = Window.partitionBy("borrower_id").orderBy("changed_at")
    non_skewed = all_versions.filter(~hot_keys.is_hot())
    periods = non_skewed.withColumn(
        "valid_to", lead("changed_at").over(borrower_window)
    )
    versions = _filter_active_versions(periods).withColumn(
        "place", row_number().over(borrower_window)
    )
    if hot_keys:
        numbered = row_numbers(
            all_versions.filter(hot_keys.is_hot()), ["borrower_id"], ["changed_at"]
        )
        end_times = numbered.selectExpr(
            "borrower_id", "place - 1 AS place", "changed_at AS valid_to"
        )
        hot_versions = join_large(numbered, end_times, ["borrower_id", "place"], "left")
        hot_versions = _filter_active_versions(hot_versions.select(*periods.columns))
        hot_versions = row_numbers(hot_versions, ["borrower_id"], ["changed_at"])
        versions = versions.unionByName(hot_versions.drop("group_size"))
    version_exprs = [
        "int(place) AS version_no",
        "update_id",
        "changed_at AS valid_from",
        "valid_to",
    ]
    return versions.selectExpr(*EVENT_COLUMNS, *version_exprs)


def compute_results_by_batch(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute arm sizes, payer counts, lift, z-score and verdict as of each ``batch_no``.

    Results are incremental, so the table is not rebuilt per batch. Each batch adds a borrower's
    current version and retracts the previous one. Running sums of these deltas give the arm totals.
    """
    version = struct(
        "changed_at", "update_id", version_contribution().alias("counted")
    ).alias("version")
    batch_versions = (
        updates.filter("borrower_id IS NOT NULL")
        .groupBy("borrower_id", "batch_no")
        .agg(F.max(version).alias("version"))
    )
    initial_versions = to_initial_version(staged).select("borrower_id", version)
    borrower_window = Window.partitionBy("borrower_id").orderBy(
        asc_nulls_first("batch_no")
    )
    deltas = (
        batch_versions.unionByName(initial_versions, allowMissingColumns=True)
        .select(
            "batch_no",
            F.max("version")
            .over(borrower_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("new"),
            F.max("version")
            .over(borrower_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("old"),
        )
        .selectExpr(
            "batch_no", "stack(2, 1, new.counted, -1, old.counted) AS (sign, counted)"
        )
        .filter("counted IS NOT NULL")
        .select("batch_no", "sign", "counted.*", lit(0).alias(OUTREACH_SPEC.value))
    )
    batch_arms = updates.select(
        "batch_no", explode(lit(list(OUTREACH_SPEC.arms))).alias("experiment_group")
    ).distinct()
    cumulative_window = Window.partitionBy("experiment_group").orderBy(
        asc_nulls_first("batch_no")
    )
    arm_totals = (
        compute_arm_totals(deltas, ["batch_no"], sign="sign")
        .join(batch_arms, batch_arms.columns, "full")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ARM_TOTAL_COLUMNS}
        )
        .filter("batch_no IS NOT NULL")
    )
    count_cols = ["batch_no", "n_ctrl", "n_trt", "conv_ctrl", "conv_trt"]
    return evaluate_experiment(arm_totals, ["batch_no"]).select(
        *count_cols, "absolute_lift", "z_score", "verdict"
    )


def _filter_active_versions(versions: DataFrame) -> DataFrame:
    """Drop withdrawn and invalid versions, and clean the rest."""
    return clean_records(versions.filter("NOT withdrawn"))
