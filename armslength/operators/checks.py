"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with counts in ``n_rows``."""
    return _value_counts(df.filter(col(column).isNotNull()), column).filter(
        "n_rows > 1"
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the non-null values of ``column`` not in ``accepted``, with counts in ``n_rows``."""
    return _value_counts(df.filter(~col(column).isin(*accepted)), column)


def count_rows(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return one row per table, with its name in column ``label`` and its row count in ``n``."""
    counts = [
        df.agg(lit(name).alias(label), count("*").alias("n"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_rows"))
