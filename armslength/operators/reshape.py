"""Reshaping helpers shared by the reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence


def array_of(values: Iterable) -> Column:
    """Build a constant array. A ``range`` becomes one expression instead of one per element."""
    if isinstance(values, range):
        return sequence(lit(values[0]), lit(values[-1]), lit(values.step))
    return lit(list(values))


def stack(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
    dtype: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, casting values to ``dtype`` and dropping nulls."""
    cast_df = df.select(*id_cols, *[col(c).cast(dtype).alias(f"_{c}") for c in columns])
    values = [col(f"_{c}").alias(c) for c in columns]
    return cast_df.unpivot(list(id_cols), values, name_col, value_col).filter(
        col(value_col).isNotNull()
    )


def complete_key_combinations(df: DataFrame, **key_values: Iterable) -> DataFrame:
    """Add a row for each missing combination of the given key values, with other columns null."""
    combinations_df = df.sparkSession.range(1, numPartitions=1)
    for key, values in key_values.items():
        combinations_df = combinations_df.withColumn(key, explode(array_of(values)))
    return combinations_df.select(*key_values).join(df, list(key_values), "full")
