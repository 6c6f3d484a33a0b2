"""Lending business rules: delinquency thresholds, credit and balance tiers, and scorecards."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from armslength.functions.rules import any_rule_matches, bucketize, apply_scorecard

# Loan statuses that make a borrower eligible for outreach.
LATE_STATUSES = ("Late (16-30 days)", "Late (31-120 days)")

# Minimum credit scores for the two upper credit tiers.
PRIME_SCORE = 750
NEAR_PRIME_SCORE = 670

# Minimum balances, in dollars, for the two upper balance tiers.
HIGH_BALANCE = 25_000
MID_BALANCE = 10_000

# Reporting tiers: (lower bound, label) for each upper tier, followed by the lowest tier's label.
CREDIT_TIERS = [(PRIME_SCORE, "Prime"), (NEAR_PRIME_SCORE, "Near-Prime")], "Subprime"
BALANCE_TIERS = (
    [(HIGH_BALANCE, "High Balance (25K+)"), (MID_BALANCE, "Mid Balance (10-25K)")],
    "Low Balance (<10K)",
)

# A borrower is high risk below this score, or above this debt-to-income ratio or delinquency count.
RISKY_SCORE = 620
RISKY_DEBT_TO_INCOME = 35
RISKY_DELINQUENCIES = 2

# Minimum days past due for a loan to count as late or severely delinquent, respectively.
LATE_DAYS = 16
SEVERE_DAYS = 60


def fico_bucket(score: Column) -> Column:
    """Return the stratum for arm assignment. Null scores go in a separate 'unknown' stratum."""
    bucket = bucketize(
        score, [(PRIME_SCORE, "prime"), (NEAR_PRIME_SCORE, "near_prime")], "subprime"
    )
    return when(score.isNull(), "unknown").otherwise(bucket)


def fico_tier(score: Column) -> Column:
    """Return the credit tier used for reporting."""
    return bucketize(score, *CREDIT_TIERS)


def balance_tier(balance: Column) -> Column:
    """Return the balance tier used for reporting."""
    return bucketize(balance, *BALANCE_TIERS)


def delinquency_band(days_past_due: Column) -> Column:
    """Map days past due to a delinquency band."""
    thresholds = [(LATE_DAYS, "16-30"), (31, "31-59"), (SEVERE_DAYS, "60+")]
    return bucketize(days_past_due, thresholds, "under 16")


def high_risk(
    score: Column, debt_to_income: Column, prior_delinquency: Column
) -> Column:
    """Return 1 for a very low score, high debt-to-income or repeated delinquencies, otherwise 0."""
    return any_rule_matches(
        score < RISKY_SCORE,
        debt_to_income > RISKY_DEBT_TO_INCOME,
        prior_delinquency > RISKY_DELINQUENCIES,
    )


def payment_score(bucket: Column, treated: Column, balance: Column) -> Column:
    """Return the rule-based probability that a late borrower pays."""
    adjustments = [
        (bucket == "prime", 0.15),
        (bucket == "near_prime", 0.07),
        (treated, 0.08),
        (balance > 20_000, -0.05),
    ]
    return apply_scorecard(0.40, adjustments, bounds=(0.05, 0.95))


def severe_score(bucket: Column, treated: Column, paid: Column) -> Column:
    """Return the rule-based probability that a late borrower rolls to severe delinquency."""
    adjustments = [(bucket == "subprime", 0.15), (treated, -0.03)]
    return apply_scorecard(
        0.30, adjustments, bounds=(0.05, 0.90), override=(paid == 1, 0.02)
    )
