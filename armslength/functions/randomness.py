"""Deterministic random draws derived from a hash of the row's key.

``rand()`` depends on a row's position in its partition, so a task retry or a different file
layout changes the draw. A hash of the seed, a salt and the key is stable. Draws with different
salts are independent, which keeps arm assignment uncorrelated with the outcome draws.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, shiftrightunsigned, struct, xxhash64


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting maps and variants to strings because Spark cannot hash them."""
    columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    return [
        c.cast("string") if re.search(r"map<|variant", dtype) else c
        for c, dtype in columns
    ]


def fingerprint(*values: Column | str) -> Column:
    """Return a 64-bit hash that, unlike ``xxhash64``, distinguishes (null, 'a') from ('a', null)."""
    return xxhash64(*[part for value in values for part in (isnull(value), value)])


def content_hash(*columns: str) -> Column:
    """Return a 128-bit hash of a row's values, wide enough to make collisions negligible."""
    return struct(
        fingerprint(lit(0), *columns).alias("high"),
        fingerprint(lit(1), *columns).alias("low"),
    )


def random_bits(seed: int | Column, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits for each key."""
    return fingerprint(lit(seed).cast("long"), lit(salt), *key_cols)


def uniform(seed: int | Column, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform draw from [0, 1) for each key."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def bernoulli(
    probability: Column, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return 1 with the given per-row ``probability``, otherwise 0."""
    return (uniform(seed, salt, *key_cols) < probability).cast("int")
