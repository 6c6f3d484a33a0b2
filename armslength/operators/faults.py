"""Inject a known number of faults into a table to verify that a cleaning job catches them.

Rows are identified by a unique, non-null ``key``. Each step scans its input once to sample rows,
without shuffling the rest of the table. If ``keys`` is given, it is scanned instead; it should be
a table with the same keys that is cheaper to read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, lit, sequence, when

from armslength.operators.sampling import sample_keys
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize

COPY_NO = "copy_no"


def duplicate_rows(
    df: DataFrame,
    key: Sequence[str],
    count: int,
    seed: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Duplicate ``count`` random rows. Copies get ``copy_no`` 1, so (key, copy_no) is unique."""
    copy_no = explode(sequence(lit(0), col("pick").isNotNull().cast("int")))
    return _mark_sampled_rows(df, key, count, seed, keys).select(
        *df.columns, copy_no.alias(COPY_NO)
    )


def nullify_fields(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    count: int,
    seed: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Set all of ``columns`` to null on the same ``count`` random rows."""
    nullified = {name: when(col("pick").isNull(), col(name)) for name in columns}
    return (
        _mark_sampled_rows(df, key, count, seed, keys)
        .withColumns(nullified)
        .select(*df.columns)
    )


def overwrite_field(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    values: Sequence[str],
    seed: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Write each of ``values`` to ``column`` in a different random row.

    If there are more values than rows, the extra values are ignored.
    """
    index = col("pick")
    marked = _mark_sampled_rows(df, key, len(values), seed, keys)
    value = when(index.isNull(), col(column)).otherwise(
        element_at(lit(list(values)), index)
    )
    return marked.withColumn(column, value).select(*df.columns)


def _mark_sampled_rows(
    df: DataFrame, key: Sequence[str], count: int, seed: int, keys: DataFrame | None
) -> DataFrame:
    sampled_keys = materialize(
        sample_keys(df if keys is None else keys, key, count, seed)
    )
    return join_lookup(df, sampled_keys, key, "left", max_rows=count)
