"""Joins that handle data skew, where a few keys hold most of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from armslength.functions.randomness import hashable_columns

ROWS_PER_LANE = 20_000
BROADCAST_ROWS = 200_000
LANE = "_lane"

# A key outside the 1,000 most frequent holds less than 0.1% of the rows.
_TRACKED_KEYS = 1_000
_SAMPLED_ROWS_PER_LANE = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets (lanes) for each.

    This only affects partitioning. Results are the same for any choice of hot keys.
    """

    keys: tuple[str, ...]
    lanes_by_hash: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of ``df`` in one pass over its key columns."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_LANE / ROWS_PER_LANE)
        samples_per_bucket = fraction * ROWS_PER_LANE
        hot_key_counts = (
            df.select(xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
            .filter(col("count") > samples_per_bucket)
            .orderBy(desc("count"))
            .take(_TRACKED_KEYS)
        )
        max_buckets = 4 * get_shuffle_partitions(df)
        return cls(
            tuple(keys),
            {
                key: min(math.ceil(n / samples_per_bucket), max_buckets)
                for key, n in hot_key_counts
            },
        )

    def __bool__(self) -> bool:
        return bool(self.lanes_by_hash)

    def is_hot(self) -> Column:
        """Return whether the row's key is hot."""
        return xxhash64(*self.keys).isin(list(self.lanes_by_hash))

    def lane_count(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        hashes, bucket_counts = zip(*self.lanes_by_hash.items())
        lookup = map_from_arrays(lit(list(hashes)), lit(list(bucket_counts)))
        return when(self.is_hot(), lookup[xxhash64(*self.keys)]).otherwise(1)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The partition ID spreads exact duplicates, which hashing their values alone cannot do.
        Unlike a random number or a row position, it is stable across task retries.
        """
        salt = xxhash64(spark_partition_id(), *hashable_columns(df))
        return df.withColumn(LANE, pmod(salt, self.lane_count()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(LANE, explode(sequence(lit(0), self.lane_count() - 1)))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, salting any hot join keys.

    Detecting hot keys takes an extra scan of the keys of ``facts``. If given, ``sample`` is scanned
    instead; it should have the same hot keys and be cheaper to read.
    """
    _require_saltable(facts, lookup, keys, how)
    hot_keys = HotKeys.find(facts if sample is None else sample, keys)
    if not hot_keys:
        return join_large(facts, lookup, keys, how)
    return join_large(
        hot_keys.scatter(facts), hot_keys.replicate(lookup), [*keys, LANE], how
    ).drop(LANE)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it fits and a salted join if not.

    ``lookup`` is counted unless ``max_rows`` gives an upper bound, so it should be materialized.
    """
    _require_saltable(facts, lookup, keys, how)
    if fits_broadcast(lookup.count() if max_rows is None else max_rows):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have no hot keys.

    Without the hint, the planner would broadcast a side whenever its compressed input looks small.
    """
    return left.join(right.hint("merge"), list(keys), how)


def _require_saltable(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> None:
    """Raise if salting would give incorrect results for this join, regardless of table size."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return unmatched lookup rows once per lane."
        )
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(fact_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
