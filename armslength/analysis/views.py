"""Spark SQL equivalents of ``stage`` and ``enrich``, since persistent views require SQL.

The queries share their constants with the DataFrame functions and are tested for identical results.
"""

from collections.abc import Sequence

from armslength.analysis.staging import REQUIRED_FIELDS, TIE_BREAKERS
from armslength.functions import lending
from armslength.sources.tables import EVENT_COLUMNS
from armslength.spec import OUTREACH_SPEC


def staging_view(raw: str) -> str:
    """Build the SQL that selects one clean row per borrower from the table named ``raw``."""
    arm_label = "trim(lower(experiment_group))"
    cleaned_exprs = {
        "experiment_group": arm_label,
        "recovery_amount": "coalesce(recovery_amount, 0D)",
    }
    sort_keys = ["cohort_date DESC", *TIE_BREAKERS]
    return f"""
        SELECT {", ".join(f"{cleaned_exprs.get(name, name)} AS {name}" for name in EVENT_COLUMNS)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY borrower_id ORDER BY {", ".join(f"{key} NULLS LAST" for key in sort_keys)}
            ) AS place
            FROM {raw} WHERE borrower_id IS NOT NULL
        )
        WHERE place = 1 AND {arm_label} IN {tuple(OUTREACH_SPEC.arms)}
            AND {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)}"""


def build_metrics_view_sql(source_view: str) -> str:
    """Build the SQL that adds segments and effective recovery to the staged ``source_view``."""
    return f"""
        SELECT borrower_id, experiment_group, loan_balance, credit_score, debt_to_income,
            annual_income, prior_delinquency, recovery_amount, state, cohort_date,
            payment_made_flag, rolled_to_severe,
            {_band("credit_score", *lending.CREDIT_TIERS)} AS fico_tier,
            {_band("loan_balance", *lending.BALANCE_TIERS)} AS balance_tier,
            if(payment_made_flag = 1, recovery_amount, 0D) AS effective_recovery,
            if(credit_score < {lending.RISKY_SCORE}
                OR debt_to_income > {lending.RISKY_DEBT_TO_INCOME}
                OR prior_delinquency > {lending.RISKY_DELINQUENCIES}, 1, 0) AS high_risk_flag
        FROM {source_view}"""


def _band(
    value: str, thresholds: Sequence[tuple[float, str]], default_label: str
) -> str:
    thresholds_desc = sorted(thresholds, reverse=True)
    branches = " ".join(
        f"WHEN {value} >= {threshold} THEN '{label}'"
        for threshold, label in thresholds_desc
    )
    return f"CASE {branches} ELSE '{default_label}' END"
