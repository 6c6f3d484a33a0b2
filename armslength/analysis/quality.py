"""Input data quality checks: data tests, defect profiling and a numeric coercion audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from armslength.analysis.preparation import NUMBER_PARSERS
from armslength.analysis.staging import has_valid_arm
from armslength.operators.reshape import complete_key_combinations
from armslength.spec import OUTREACH_SPEC, ExperimentSpec


def run_data_tests(
    events: DataFrame, spec: ExperimentSpec = OUTREACH_SPEC
) -> DataFrame:
    """Count the ``failures`` of each data test in a single pass over ``events``.

    The tests count duplicated IDs, rows with a null ID, and distinct invalid arm labels.
    """
    label = col(spec.arm)
    value = col("value")
    row_count = col("count")
    test_values = array(
        col(spec.unit).cast("string"), when(~label.isin(*spec.arms), label)
    )
    is_id = col("position") == 0
    failures = {
        f"unique_{spec.unit}": count_if(is_id & value.isNotNull() & (row_count > 1)),
        f"not_null_{spec.unit}": coalesce(
            F.sum(when(value.isNull(), row_count)), lit(0)
        ),
        f"accepted_{spec.arm}": count_if(~is_id),
    }
    return (
        events.select(posexplode(test_values).alias("position", "value"))
        .filter(is_id | value.isNotNull())
        .groupBy("position", "value")
        .count()
        .agg(*[count.alias(name) for name, count in failures.items()])
        .unpivot([], list(failures), "test_name", "failures")
        .withColumn("passed", col("failures") == 0)
    )


def defect_profile(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of the duplicates, nulls and malformed labels in a raw table."""
    is_malformed = ~coalesce(
        col("experiment_group").isin(*OUTREACH_SPEC.arms), lit(False)
    )
    has_nulls = (
        isnull("credit_score") | isnull("loan_balance") | isnull("annual_income")
    )
    return raw.agg(
        F.count("*").alias("total_rows"),
        (F.count("borrower_id") - count_distinct("borrower_id")).alias("surplus_rows"),
        count_if(isnull("borrower_id")).alias("null_id_rows"),
        count_if(has_nulls).alias("null_field_rows"),
        count_if(is_malformed).alias("malformed_label_rows"),
        count_if(is_malformed & has_valid_arm()).alias("repairable_label_rows"),
    )


def coercion_audit(loans: DataFrame) -> DataFrame:
    """Summarize, per numeric loan column, the values that parse and those silently coerced to null.

    Values are grouped first, so each distinct string in a column is parsed only once.
    """
    column_name = col("column_name")
    text = col("text")
    n = col("n")
    parsed_value = coalesce(
        *[
            when(column_name == name, parse(text))
            for name, parse in NUMBER_PARSERS.items()
        ]
    )
    is_rejected = text.isNotNull() & isnull("number")
    audit = (
        loans.unpivot([], list(NUMBER_PARSERS), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("n"))
        .withColumn("number", parsed_value)
        .groupBy("column_name")
        .agg(
            F.sum(when(text.isNull(), n)).alias("n_missing"),
            F.sum(when(isnotnull("number"), n)).alias("n_parsed"),
            F.sum(when(is_rejected, n)).alias("n_rejected"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.min(when(is_rejected, struct(-n, text)))["text"].alias("top_rejected"),
        )
    )
    full_audit = complete_key_combinations(audit, column_name=NUMBER_PARSERS)
    return full_audit.fillna(0, ["n_missing", "n_parsed", "n_rejected"])
