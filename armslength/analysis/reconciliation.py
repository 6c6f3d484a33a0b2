"""Reconcile the payments attributed to running experiments against the payment ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    struct,
    when,
)

from armslength.operators.skew import salted_join


def reconcile_payments(payments: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Aggregate payment counts, ledger amounts and credited amounts by day and ``status``.

    A payment is credited once for each of the borrower's enrollment windows that contains it. The
    status records whether it was credited once or repeatedly, or the first reason it was not.
    Windows are collected into one array per borrower, with at most one entry per experiment, so the
    join does not fan out.
    """
    windows = enrollments.groupBy("borrower_id").agg(
        collect_list(struct("assigned_at", "window_end")).alias("windows")
    )
    ledger = payments.select(
        "payment_id", "borrower_id", "paid_at", "amount"
    ).distinct()
    amount = coalesce("amount", lit(0.0))
    credit_count = col("credits")
    matches = expr(
        "filter(windows, w -> paid_at >= w.assigned_at AND paid_at < w.window_end)"
    )
    is_eligible = (amount > 0) & col("windows").isNotNull()
    status = (
        when(amount <= 0, "no_amount")
        .when(col("borrower_id").isNull(), "no_borrower")
        .when(col("windows").isNull(), "not_enrolled")
        .when(credit_count == 0, "outside_window")
        .when(credit_count == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        salted_join(ledger, windows, ["borrower_id"], "left", sample=payments)
        .withColumn("credits", when(is_eligible, size(matches)).otherwise(0))
        .groupBy(col("paid_at").cast("date").alias("paid_date"), status.alias("status"))
        .agg(
            F.count("*").alias("n_payments"),
            F.sum(amount).alias("ledger_amount"),
            F.sum(amount * credit_count).alias("credited_amount"),
        )
    )


def find_discrepancies(
    reconciled: DataFrame, payments: DataFrame, outcomes: DataFrame
) -> dict[str, tuple[float, float]]:
    """Return (actual, expected) for each total that disagrees with the ledger or ``outcomes``."""
    ledger = payments.select("payment_id", "amount").distinct()
    count, total, abs_total = ledger.selectExpr(
        "count(*)", "sum(amount)", "sum(abs(amount))"
    ).first()
    (recovered,) = outcomes.agg(F.sum("recovery_amount")).first()
    rounding_tolerance = 1e-9 * (abs_total or 0)
    expectations = {
        "n_payments": (count, 0),
        "ledger_amount": (total or 0, rounding_tolerance),
        "credited_amount": (recovered or 0, rounding_tolerance),
    }
    actuals = reconciled.agg(
        *[coalesce(F.sum(name), lit(0)) for name in expectations]
    ).first()
    return {
        name: (actual, expected)
        for actual, (name, (expected, tolerance)) in zip(actuals, expectations.items())
        if abs(actual - expected) > tolerance
    }
