"""Queries that validate the randomization and the significance test."""

from pyspark.sql import DataFrame, SparkSession

from armslength.analysis import diagnostics, resampling
from armslength.plans import inputs
from armslength.sources.tables import read_table


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check finished experiments for sample ratio mismatch against the planned split.

    A mismatch means that borrowers were lost or misrouted unevenly, which can cause a spurious
    lift. Experiments missing from the registry have no planned split and are excluded.
    """
    experiments_df = read_table(spark, data_dir, "experiments")
    return diagnostics.sample_ratio_check(
        inputs.staged_archive(spark, data_dir), experiments_df
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every borrower covariate is balanced across the arms.

    Returns one row per covariate, ignoring nulls. The standardized difference compares means; the
    Kolmogorov-Smirnov distance also detects differences in distribution shape.
    """
    return diagnostics.covariate_balance(inputs.staged(spark, data_dir))


def arm_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List borrowers recorded in both arms of one finished experiment.

    Deduplication would hide that they may have had both kinds of outreach. ``staged_arm`` is null
    if staging drops the borrower.
    """
    return diagnostics.arm_conflicts(read_table(spark, data_dir, "archived_events"))


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether experiments that share borrowers assigned them independently.

    Returns one row per overlapping pair. Columns ``cc`` to ``tt`` count shared borrowers by their
    arm in the first and the second experiment. ``entangled`` flags pairs whose effects are
    confounded.
    """
    return diagnostics.experiment_overlap(inputs.staged_archive(spark, data_dir))


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the false positive rate by running 200 A/A tests on the control arm.

    No split has a true effect, so about 5% of rows should be significant. A much higher rate would
    mean that the z-test does not suit this data.
    """
    return resampling.aa_calibration(inputs.staged(spark, data_dir))
