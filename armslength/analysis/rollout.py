"""Build the borrower outreach list for a rollout based on the experiment verdict."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dayofmonth,
    lit,
    max_by,
    struct,
    when,
)

from armslength.analysis.enrollment import filter_successful_payments
from armslength.operators.skew import join_large
from armslength.spec import OUTREACH_SPEC


def rollout_list(
    cohort: DataFrame,
    verdict: str,
    messages: DataFrame,
    payments: DataFrame,
    enrollments: DataFrame,
) -> DataFrame:
    """Return one row per late borrower with the ``outreach`` to send (treatment only on 'SHIP IT').

    Contact IDs come from the latest delivered message per channel. ``pay_day`` is the day of the
    month on which the borrower paid most often, with ties broken by recency. ``hold_until`` is the
    end of their last experiment window. Each is null if unknown. Every log is aggregated to one row
    per borrower before joining, so high-volume accounts do not skew the joins.
    """

    def get_latest_contact(channel: str) -> Column:
        recency = when(col("channel") == channel, struct("sent_at", "message_id"))
        return max_by("contact_id", recency).alias(f"{channel}_contact_id")

    delivered = messages.filter("delivered AND contact_id IS NOT NULL")
    contacts = delivered.groupBy("borrower_id").agg(
        get_latest_contact("email"), get_latest_contact("sms")
    )
    pay_days = (
        filter_successful_payments(payments)
        .groupBy("borrower_id", dayofmonth("paid_at").alias("day"))
        .agg(struct(count_distinct("payment_id"), F.max("paid_at")).alias("habit"))
        .groupBy("borrower_id")
        .agg(max_by("day", "habit").alias("pay_day"))
    )
    holds = enrollments.groupBy("borrower_id").agg(
        F.max("window_end").alias("hold_until")
    )

    outreach = (
        OUTREACH_SPEC.treatment if verdict == "SHIP IT" else OUTREACH_SPEC.control
    )
    late_borrowers = cohort.select(col("id").alias("borrower_id")).dropna().distinct()
    return reduce(
        lambda acc, df: join_large(acc, df, ["borrower_id"], "left"),
        (contacts, pay_days, holds),
        late_borrowers.withColumn("outreach", lit(outreach)),
    )
