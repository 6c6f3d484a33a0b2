"""Deduplicate and validate raw experiment rows, and derive borrower segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    expr,
    lit,
    min_by,
    struct,
    translate,
    unix_date,
    when,
)

from armslength.functions import lending
from armslength.functions.parsing import fill_default, normalize_label, parse_month
from armslength.functions.rules import gated_value
from armslength.operators.dedup import keep_first, mark_first
from armslength.sources.tables import EVENT_COLUMNS
from armslength.spec import OUTREACH_SPEC

REQUIRED_FIELDS = ("borrower_id", "loan_balance", "credit_score")
TIE_BREAKERS = tuple(
    name for name in EVENT_COLUMNS if name not in ("borrower_id", "cohort_date")
)
SEGMENT_COLUMNS = ("fico_tier", "balance_tier", "high_risk_flag")


def dedup_order() -> list[Column]:
    """Return the sort order used to deduplicate a borrower's rows.

    ``cohort_date`` is sorted descending as a string, so 'Sep-2015' ranks ahead of 'Dec-2018';
    ``get_latest_by_month`` flags where chronological order differs. All other columns break ties,
    which makes the result independent of input row order.
    """
    return [desc_nulls_last("cohort_date"), *map(asc_nulls_last, TIE_BREAKERS)]


def first_by_dedup_order(value: Column, *leading_keys: Column) -> Column:
    """Aggregate to the first ``value`` by ascending ``leading_keys``, then by ``dedup_order``.

    Unlike a window function, this can be computed alongside other aggregates of the same rows.
    """
    # Complement every byte and append a high sentinel to reverse the string sort order.
    complement = translate(F.hex("cohort_date"), "0123456789ABCDEF", "FEDCBA9876543210")
    sort_keys = [*leading_keys, concat(complement, lit("Z")), *map(col, TIE_BREAKERS)]
    return min_by(
        value, struct(*[part for key in sort_keys for part in (key.isNull(), key)])
    )


def calendar_dedup_order() -> list[Column]:
    """Like ``dedup_order``, but sort the latest calendar month first and unparseable dates last."""
    return [parse_month(col("cohort_date")).desc_nulls_last(), *dedup_order()]


def has_required_fields() -> Column:
    """Check that the borrower ID, loan balance and credit score are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def has_valid_arm(arms: Sequence[str] = OUTREACH_SPEC.arms) -> Column:
    """Check that the normalized arm label is one of ``arms``. Never returns null."""
    return coalesce(normalize_label(col("experiment_group")).isin(*arms), lit(False))


def winning_rows(
    raw: DataFrame, by: Sequence[str] = (), order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep each borrower's top-ranked row, valid or not. Rows with a null ID are dropped."""
    rows_with_id = raw.filter("borrower_id IS NOT NULL")
    return keep_first(rows_with_id, ["borrower_id", *by], order or dedup_order())


def clean_records(df: DataFrame, arms: Sequence[str] = OUTREACH_SPEC.arms) -> DataFrame:
    """Drop invalid rows, normalize the arm label and fill null recovery amounts with 0."""
    return df.filter(has_required_fields() & has_valid_arm(arms)).withColumns(
        {
            "experiment_group": normalize_label(col("experiment_group")),
            "recovery_amount": fill_default(col("recovery_amount")),
        }
    )


def stage(
    raw: DataFrame,
    by: Sequence[str] = (),
    arms: Sequence[str] = OUTREACH_SPEC.arms,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return one clean row per borrower, or per borrower and experiment if ``by`` is given.

    Deduplication uses ``order`` (default: ``dedup_order``) and runs before validation, so a
    borrower whose latest row is invalid is dropped rather than counted with stale values.
    """
    return clean_records(winning_rows(raw, by, order), arms)


def with_segments(df: DataFrame) -> DataFrame:
    """Add the ``SEGMENT_COLUMNS``, which are never null."""
    score = col("credit_score")
    high_risk_flag = lending.high_risk(
        score, col("debt_to_income"), col("prior_delinquency")
    )
    return df.withColumns(
        {
            "fico_tier": lending.fico_tier(score),
            "balance_tier": lending.balance_tier(col("loan_balance")),
            "high_risk_flag": high_risk_flag,
        }
    )


def enrich(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staged borrowers with their segments and ``effective_recovery``, the money of payers only."""
    effective_recovery = gated_value(col("recovery_amount"), col("payment_made_flag"))
    return with_segments(staged).select(
        *by,
        "borrower_id",
        "experiment_group",
        "loan_balance",
        "credit_score",
        "debt_to_income",
        "annual_income",
        "prior_delinquency",
        "recovery_amount",
        "state",
        "cohort_date",
        "payment_made_flag",
        "rolled_to_severe",
        "fico_tier",
        "balance_tier",
        effective_recovery.alias("effective_recovery"),
        "high_risk_flag",
    )


def split_staged_and_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into staged and rejected rows, tagging each rejected row with a ``reason``."""
    flagged = mark_first(raw, ["borrower_id"], dedup_order(), "_wins")
    rejection_reason = (
        when(col("borrower_id").isNull(), "null_id")
        .when(~col("_wins"), "superseded")
        .when(col("loan_balance").isNull(), "null_balance")
        .when(col("credit_score").isNull(), "null_score")
        .when(~has_valid_arm(), "bad_label")
    )
    classified = flagged.select(*raw.columns, rejection_reason.alias("reason"))
    return clean_records(
        classified.filter("reason IS NULL").drop("reason")
    ), classified.filter("reason IS NOT NULL")


def get_latest_by_month(raw: DataFrame) -> DataFrame:
    """Return each borrower's latest row by month, flagged if string order picks another date."""
    month = parse_month(col("cohort_date"))
    return (
        raw.filter("borrower_id IS NOT NULL")
        .groupBy("borrower_id")
        .agg(
            first_by_dedup_order(struct(*raw.columns), -unix_date(month)).alias(
                "latest"
            ),
            F.max("cohort_date").alias("greatest_text"),
        )
        .select(
            "latest.*",
            parse_month(col("latest.cohort_date")).alias("cohort_month"),
            expr("NOT latest.cohort_date <=> greatest_text").alias("differs_from_text"),
        )
    )
