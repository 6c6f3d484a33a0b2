"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from armslength.operators.skew import LANE, HotKeys
from armslength.sources.storage import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark plans this as a group limit on both sides of the shuffle, so each input partition
    shuffles at most one row per key. List the highest-cardinality key first for a faster sort.
    """
    return (
        df.withColumn("_place", _row_number(keys, order))
        .filter("_place = 1")
        .drop("_place")
    )


def mark_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true for the rows ``keep_first`` would keep.

    All rows are retained, so none can be dropped before the shuffle. Hot keys are therefore salted
    and ranked in two stages: first within each salt bucket, then across the buckets' first rows.
    """
    hot = HotKeys.find(df, keys)
    if not hot:
        return materialize(df.withColumn(flag, _row_number(keys, order) == 1))
    locally_ranked = hot.scatter(df).withColumn(
        flag, _row_number([*keys, LANE], order) == 1
    )
    locally_ranked = materialize(locally_ranked.drop(LANE))
    is_candidate = col(flag) & hot.is_hot()
    reranked = locally_ranked.filter(is_candidate).withColumn(
        flag, _row_number(keys, order) == 1
    )
    return locally_ranked.filter(~is_candidate).unionByName(reranked)


def _row_number(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))
