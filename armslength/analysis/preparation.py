"""Build a raw experiment table from loans: select a cohort, assign arms, simulate, inject defects.

Outcomes are simulated from the scorecards, so the table has a known effect and known defects. This
makes it suitable for testing the cleaning and analysis steps at full scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from armslength.functions import lending
from armslength.functions.parsing import (
    fill_default,
    normalize_label,
    parse_percent,
    to_number,
)
from armslength.functions.randomness import bernoulli
from armslength.operators import faults
from armslength.operators.assignment import assign_arms, find_balanced_draw
from armslength.operators.sampling import ROW_ID, add_row_id
from armslength.sources.storage import materialize
from armslength.sources.tables import EVENT_COLUMNS, LOAN_COLUMNS
from armslength.spec import DEFAULT_SEED, OUTREACH_SPEC

# Parser for each numeric loan column.
NUMBER_PARSERS = {
    "loan_amnt": to_number,
    "int_rate": parse_percent,
    "dti": to_number,
    "fico_range_low": to_number,
    "annual_inc": to_number,
    "delinq_2yrs": to_number,
    "recoveries": to_number,
}

# Maps loan column names to their names in the experiment tables.
EVENT_COLUMN_MAPPING = {
    "id": "borrower_id",
    "loan_amnt": "loan_balance",
    "dti": "debt_to_income",
    "fico_range_low": "credit_score",
    "annual_inc": "annual_income",
    "delinq_2yrs": "prior_delinquency",
    "recoveries": "recovery_amount",
    "addr_state": "state",
    "issue_d": "cohort_date",
}

# Defect injection settings: the number of rows to duplicate, the number of rows and the fields to
# set to null, and the malformed arm labels (each used once).
NUM_INJECTED_DUPLICATES = 40
NUM_INJECTED_NULLS = 8
NULL_INJECTION_FIELDS = ("credit_score", "loan_balance", "annual_income")
MALFORMED_LABELS = (
    "Control",
    "TREATMENT",
    "ctrl",
    "treat",
    " treatment ",
    "TrEaTmEnT",
    "CTRL",
    "treatment ",
    "control ",
    "Treatment",
    "Control ",
    "treatmnt",
    "controI",
    "CONTROL ",
    " control",
)

BALANCED_FIELDS = ("loan_amnt", "int_rate", "delinq_2yrs")


def late_loans(loans: DataFrame) -> DataFrame:
    """Return loans whose status exactly matches a late status, leaving the columns unparsed."""
    return loans.filter(col("loan_status").isin(*lending.LATE_STATUSES)).select(
        *LOAN_COLUMNS
    )


def parse_numbers(loans: DataFrame) -> DataFrame:
    """Parse the numeric columns as doubles."""
    return loans.withColumns(
        {name: parse(col(name)) for name, parse in NUMBER_PARSERS.items()}
    )


def late_cohort(loans: DataFrame) -> DataFrame:
    """Return late loans with parsed numbers and a ``fico_bucket`` stratum. Duplicates are kept."""
    return parse_numbers(late_loans(loans)).withColumns(
        {
            "recoveries": fill_default(col("recoveries")),
            "fico_bucket": lending.fico_bucket(col("fico_range_low")),
        }
    )


def split_cohort(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomly split each credit stratum 50/50, adding ``row_id``, ``stratum_size`` and the arm."""
    return assign_arms(materialize(add_row_id(cohort)), [ROW_ID], ["fico_bucket"], seed)


def split_until_balanced(
    cohort: DataFrame, initial_seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rerandomize the ``split_cohort`` assignment until arms are balanced on ``BALANCED_FIELDS``.

    Adds ``draws`` (the number of attempts) and ``balanced`` (whether the chosen split is balanced).
    """
    loans = materialize(add_row_id(cohort))
    draw = find_balanced_draw(
        loans, [ROW_ID], ["fico_bucket"], BALANCED_FIELDS, initial_seed
    )
    return assign_arms(loans, [ROW_ID], ["fico_bucket"], draw.seed).withColumns(
        {"draws": lit(draw.draws), "balanced": lit(draw.balanced)}
    )


def payment_probability() -> Column:
    """Return the scorecard probability of payment for an experiment row."""
    return lending.payment_score(_fico_bucket(), _is_treated(), col("loan_balance"))


def severe_probability() -> Column:
    """Return the scorecard probability of severe delinquency for an experiment row."""
    return lending.severe_score(_fico_bucket(), _is_treated(), col("payment_made_flag"))


def with_scores(events: DataFrame) -> DataFrame:
    """Add ``fico_bucket``, ``payment_score`` and ``severe_score`` to experiment rows."""
    scores = {
        "payment_score": payment_probability(),
        "severe_score": severe_probability(),
    }
    return events.withColumns({"fico_bucket": _fico_bucket(), **scores})


def simulate_outcomes(assigned: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulate an assigned cohort's payments, then severe delinquency conditional on payment."""
    return (
        assigned.withColumnsRenamed(EVENT_COLUMN_MAPPING)
        .withColumn(
            "payment_made_flag",
            bernoulli(payment_probability(), seed, "payment", ROW_ID),
        )
        .withColumn(
            "rolled_to_severe", bernoulli(severe_probability(), seed, "severe", ROW_ID)
        )
        .select(*EVENT_COLUMNS, ROW_ID)
    )


def inject_duplicates(
    events: DataFrame, key: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Duplicate ``NUM_INJECTED_DUPLICATES`` random rows."""
    return faults.duplicate_rows(
        events, key, NUM_INJECTED_DUPLICATES, seed=1, keys=keys
    )


def plant_blanks(
    events: DataFrame, key: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Set ``NULL_INJECTION_FIELDS`` to null in ``NUM_INJECTED_NULLS`` random rows."""
    return faults.nullify_fields(
        events, key, NULL_INJECTION_FIELDS, NUM_INJECTED_NULLS, seed=2, keys=keys
    )


def plant_bad_labels(
    events: DataFrame, key: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Overwrite random rows' arm labels with ``MALFORMED_LABELS``, regardless of their true arm."""
    return faults.overwrite_field(
        events, key, OUTREACH_SPEC.arm, MALFORMED_LABELS, seed=3, keys=keys
    )


def inject_defects(
    events: DataFrame, key: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Inject duplicates, then nulls, then malformed labels. Later steps can affect the duplicates.

    ``events`` is materialized first, unless a materialized ``keys`` table is given to sample from.
    """
    if keys is None:
        events = keys = materialize(events)
    composite_key = [*key, faults.COPY_NO]
    expanded_keys = inject_duplicates(keys.select(*key), key)
    return (
        inject_duplicates(events, key, keys)
        .transform(plant_blanks, composite_key, expanded_keys)
        .transform(plant_bad_labels, composite_key, expanded_keys)
        .select(*EVENT_COLUMNS)
    )


def prepare_events(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the raw experiment table from ``late_cohort`` output. Row order has no effect."""
    loans = materialize(add_row_id(cohort))
    assigned = assign_arms(loans, [ROW_ID], ["fico_bucket"], seed)
    return inject_defects(simulate_outcomes(assigned, seed), [ROW_ID], keys=loans)


def _fico_bucket() -> Column:
    return lending.fico_bucket(col("credit_score"))


def _is_treated() -> Column:
    return normalize_label(col("experiment_group")) == OUTREACH_SPEC.treatment
