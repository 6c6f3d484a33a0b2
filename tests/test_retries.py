"""Verify that randomized and order-dependent operations are deterministic under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from armslength.analysis import preparation
from armslength.analysis.staging import split_staged_and_rejected
from armslength.operators.ranking import row_numbers
from armslength.operators.sampling import sample_rows
from armslength.plans import inputs
from armslength.plans.preparation import late_cohort
from tests.comparing import assert_same_rows

JOBS = {
    "preparation": (late_cohort, preparation.prepare_events),
    "sample": (inputs.raw, lambda raw_df: sample_rows(raw_df, {1: 40})),
    "quarantine": (inputs.raw, lambda raw_df: split_staged_and_rejected(raw_df)[1]),
    "ranks": (
        inputs.staged,
        lambda staged_df: row_numbers(staged_df, [], [desc("borrower_id")]),
    ),
}


def inject_task_failures(df):
    """Wrap ``df`` so tasks fail after partial output, then reverse each batch's rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("planted task failure")
            yield batch[::-1]

    return df.repartition(2).mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_deterministic_under_task_retries(
    spark, awkward_dir, as_if_large, name
):
    read_source, transform = JOBS[name]
    source_df = read_source(spark, awkward_dir)
    assert_same_rows(transform(inject_task_failures(source_df)), transform(source_df))
