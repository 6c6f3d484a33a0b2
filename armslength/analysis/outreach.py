"""Analyse message reach, payment attribution and spillover between arms."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, try_divide, when

from armslength.analysis.enrollment import (
    in_window,
    build_payment_log,
    filter_successful_payments,
    aggregate_enrollment_windows,
)
from armslength.operators.arms import arm_counts, arm_difference, aggregate_by_arm
from armslength.operators.asof import join_asof
from armslength.operators.components import connected_components
from armslength.operators.skew import HotKeys, join_large, salted_join
from armslength.sources.storage import materialize

ATTRIBUTION_LOOKBACK = timedelta(hours=168)


def build_contact_history(
    enrollments: DataFrame, messages: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize each enrollment's in-window payments and engagement with its experiment's messages."""
    message_log = messages.filter("experiment_id IS NOT NULL").selectExpr(
        "borrower_id",
        "sent_at AS moment",
        "experiment_id AS sent_for",
        "channel = 'sms' AS by_sms",
        "delivered",
        "if(opened_at >= sent_at, opened_at, NULL) AS opened_at",
    )
    is_same_experiment = col("sent_for") == col("experiment_id")
    is_delivered = is_same_experiment & col("delivered")
    return aggregate_enrollment_windows(
        enrollments,
        message_log,
        build_payment_log(payments),
        messaged=count_if(is_same_experiment) > 0,
        reached=count_if(is_delivered) > 0,
        reached_by_sms=count_if(is_delivered & col("by_sms")) > 0,
        first_opened_at=F.min(
            when(is_delivered & in_window("opened_at"), col("opened_at"))
        ),
        last_paid_at=F.max(when(col("amount").isNotNull(), col("moment"))),
    )


def build_funnel(contact_history: DataFrame) -> DataFrame:
    """Count enrollments per arm at each funnel stage: messaged, reached, opened and then paid."""
    return contact_history.groupBy("experiment_id", "experiment_group").agg(
        expr("count(*) AS n_enrolled"),
        expr("count_if(messaged) AS n_messaged"),
        expr("count_if(reached) AS n_reached"),
        expr("count(first_opened_at) AS n_opened"),
        expr("count_if(last_paid_at >= first_opened_at) AS n_paid_after_open"),
    )


def reach_adjusted_lift(contact_history: DataFrame) -> DataFrame:
    """Estimate lift per borrower reached by SMS, using the assigned arm as an instrumental variable."""
    arm_stats = aggregate_by_arm(
        contact_history,
        ["experiment_id"],
        exposed=expr("avg(int(reached_by_sms))"),
        rate=expr("count(last_paid_at) / count(*)"),
    )
    return arm_stats.select(
        "experiment_id",
        "exposed_ctrl",
        "exposed_trt",
        arm_difference("rate").alias("assigned_lift"),
        try_divide(arm_difference("rate"), arm_difference("exposed")).alias(
            "reached_lift"
        ),
    )


def attribute_last_touch(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Attribute each successful payment to the borrower's last delivered message in the prior week."""
    paid = filter_successful_payments(payments).select(
        "payment_id", "borrower_id", "amount", "paid_at"
    )
    delivered = messages.filter("delivered AND borrower_id IS NOT NULL").select(
        "borrower_id", "message_id", "experiment_id", "channel", "sent_at"
    )
    borrower_ids = paid.select("borrower_id").unionByName(
        delivered.select("borrower_id")
    )
    return join_asof(
        paid.distinct(),
        delivered,
        probe_time="paid_at",
        event_time="sent_at",
        tie_break="message_id",
        lookback=ATTRIBUTION_LOOKBACK,
        hot=HotKeys.find(borrower_ids, ["borrower_id"]),
    ).drop("paid_at")


def cluster_households(messages: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Cluster borrowers who share contacts, directly or transitively, and flag mixed arms.

    In a cluster with ``mixed_arms``, a message meant for treatment can reach a control borrower.
    """
    contacts = materialize(
        messages.filter("borrower_id IS NOT NULL")
        .select("borrower_id", "contact_id")
        .distinct()
    )
    members = materialize(_assign_households(contacts.filter("contact_id IS NOT NULL")))
    enrolled = join_large(members, enrollments, ["borrower_id"])
    mixed_arm_flags = (
        arm_counts(enrolled, ["household", "experiment_id"])
        .groupBy("household")
        .agg(expr("bool_or(n_ctrl > 0 AND n_trt > 0) AS mixed_arms"))
    )
    sizes = members.groupBy("household").agg(
        F.min("borrower_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = salted_join(
        members,
        join_large(sizes, mixed_arm_flags, ["household"], "left"),
        ["household"],
    )
    all_borrowers = contacts.select("borrower_id").distinct()
    return join_large(all_borrowers, clustered, ["borrower_id"], "left").selectExpr(
        "borrower_id",
        "coalesce(cluster_id, borrower_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(mixed_arms, false) AS mixed_arms",
    )


def _assign_households(contacts: DataFrame) -> DataFrame:
    """Assign a ``household`` to each borrower who shares a contact, using connected components.

    Nodes are shared contacts, and edges link each of a borrower's contacts to their minimum
    ``contact_id``. A contact used by millions is therefore a single node, not millions of edges.
    """
    shared_contacts = (
        contacts.groupBy("contact_id").count().filter("count > 1").select("contact_id")
    )
    links = materialize(
        salted_join(contacts, shared_contacts, ["contact_id"], "left_semi")
    )
    min_contacts = links.groupBy("borrower_id").agg(F.min("contact_id").alias("node"))
    edges = salted_join(links, min_contacts, ["borrower_id"]).selectExpr(
        "node AS a", "contact_id AS b"
    )
    labelled = salted_join(min_contacts, connected_components(edges), ["node"], "left")
    return labelled.select(
        "borrower_id", coalesce("component", "node").alias("household")
    )
