"""Deterministic fixed-size sampling, and surrogate IDs for rows that have no key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, row_number, struct

from armslength.functions.randomness import content_hash, random_bits
from armslength.operators.skew import join_lookup, get_shuffle_partitions
from armslength.sources.storage import materialize

ROW_ID = "row_id"
COPIES_PER_RUN = 32_768


def add_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` that depends on neither row order nor partitioning.

    The ID is a content hash plus a sequence number that distinguishes exact duplicates. Duplicates
    are counted before the shuffle and exploded after it, with large groups chunked across tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    is_large_group = col("_copies") > COPIES_PER_RUN
    chunks_df = (
        counts_df.filter(is_large_group)
        .withColumn("_from", expr(f"explode(sequence(1L, _copies, {COPIES_PER_RUN}L))"))
        .repartition(get_shuffle_partitions(df), "_from", *df.columns)
        .unionByName(counts_df.filter(~is_large_group).withColumn("_from", lit(1)))
    )
    numbered_df = chunks_df.withColumn(
        "_copy",
        expr(f"explode(sequence(_from, least(_from + {COPIES_PER_RUN - 1}, _copies)))"),
    )
    row_id = struct(
        content_hash(*df.columns).alias("content"), col("_copy").alias("copy")
    )
    return numbered_df.select(*df.columns, row_id.alias(ROW_ID))


def sample_keys(df: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return the unique ``key`` of ``size`` random rows, or of all rows if there are fewer.

    ``pick`` is the 1-based draw order. Each task emits only its own top ``size`` rows, which
    avoids a full sort or shuffle.
    """
    order_by = [random_bits(seed, "sample", *key), *key]
    sampled_df = df.select(*key).orderBy(*order_by).limit(size)
    return sampled_df.withColumn("pick", row_number().over(Window.orderBy(*order_by)))


def sample_rows(df: DataFrame, sizes_by_seed: Mapping[int, int]) -> DataFrame:
    """Draw one independent sample without replacement per seed. The table needs no key.

    Exact duplicates are separate candidates. Only row IDs are shuffled, once for all seeds;
    a second scan fetches the values of the sampled rows.
    """
    hashed_df = df.withColumn("_content", content_hash(*df.columns))
    row_ids_df = add_row_id(hashed_df.select("_content.*"))
    candidates_df = row_ids_df.select("high", "low", f"{ROW_ID}.copy")
    samples = [
        sample_keys(candidates_df, candidates_df.columns, size, seed).withColumn(
            "seed", lit(seed)
        )
        for seed, size in sizes_by_seed.items()
    ]
    keys_df = reduce(DataFrame.unionByName, samples)
    keys_df = materialize(
        keys_df.select("seed", struct("high", "low").alias("_content"))
    )
    sampled_df = join_lookup(
        hashed_df, keys_df, ["_content"], "left_semi", sum(sizes_by_seed.values())
    )
    return keys_df.join(sampled_df.distinct(), "_content").select("seed", *df.columns)
