"""Shuffle rows uniformly into shards of exact sizes, using only DataFrame operations.

Rows are hashed into source blocks, and each shard is a sequence of segments. A communication matrix
gives the number of rows each block sends to each segment. It is sampled from the multivariate
hypergeometric distribution induced by a uniform permutation. Each block is permuted and sliced by
its row of the matrix, the slices are exchanged, and each segment is permuted again (Gustedt,
"Efficient sampling of random permutations", 2008). Tasks only sort blocks and segments, however
few shards there are.

The matrix size limits the number of blocks, so the permutation runs on compact row keys. The full
rows are shuffled once, across any number of tasks, to join them to their assigned positions.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    last,
    least,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    split,
    to_json,
    xxhash64,
)

from armslength.functions.randomness import content_hash, hashable_columns, random_bits
from armslength.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from armslength.operators.skew import salted_join, get_shuffle_partitions
from armslength.sources.storage import materialize

ROWS_PER_BLOCK = 100_000
MIN_BLOCKS, MAX_BLOCKS = 256, 2_048

# Maximum number of cells in the communication matrix, which is broadcast.
MAX_CELLS = 1 << 23

_PLAIN_TYPES = ("string", "binary")


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` below ``n_shards`` and a contiguous, zero-based ``slot`` in it.

    Shard row counts differ by at most one, with the larger shards first. Every permutation is
    equally likely, and the result is determined by the seed and the row values. Null values and
    duplicate rows are shuffled like any other. ``df`` is read twice and must return the same rows
    both times; if a row is missing on the second read, evaluating the result fails.
    """
    if not 1 <= n_shards <= MAX_CELLS // MIN_BLOCKS - MIN_BLOCKS:
        raise ValueError(f"Cannot shuffle into {n_shards} shards.")
    rows = pack_rows(df, content=_content(df))
    copy_counts = materialize(rows.groupBy("content").agg(count("*").alias("copies")))
    n_distinct, total = copy_counts.agg(
        count("*"), coalesce(F.sum("copies"), lit(0))
    ).first()
    if n_distinct < total:
        rows = rows.dropDuplicates(["content"])

    row_keys = _expand_row_keys(copy_counts)
    assignments = _shuffle_into_shards(row_keys, total, n_shards, seed)
    sharded = salted_join(assignments, rows, ["content"], "left", sample=row_keys)
    missing_row_error = raise_error("The table changed while it was being sharded.")
    return unpack_rows(
        sharded.withColumn(ROW_COLUMN, coalesce(ROW_COLUMN, missing_row_error)),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str, **options: str) -> None:
    """Write a new Parquet folder per shard, sorted by slot when its files are read in name order.

    ``options``, such as ``compression``, are passed to Spark's Parquet writer.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.options(**options).partitionBy("shard").parquet(path)


def communication_matrix(
    sources: np.ndarray, targets: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Sample the source-to-target row counts of a uniform permutation, given each side's sizes."""
    capacity, sent = targets.astype(np.int64), []
    for size in sources:
        sent.append(_sample_without_replacement(capacity, size, random))
        capacity = capacity - sent[-1]
    return np.array(sent)


def _sample_without_replacement(
    population: np.ndarray, size: int, random: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's limit of a billion items.

    Items are added to or removed from the sample with equal probability until it has ``size``
    items. Every step treats all items alike, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(population)
    while deficit := size - sampled.sum():
        candidates = population - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * random.binomial(
            candidates, abs(deficit) / candidates.sum()
        )
    return sampled


def _content(df: DataFrame) -> Column:
    """Return a 128-bit hash of a row's values.

    Spark's hash ignores the sign of zero, as well as nulls and nesting inside a value, so all
    columns other than string and binary ones are also hashed as JSON.
    """
    escaped_names = [
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if dtype not in _PLAIN_TYPES
    ]
    json_cols = [to_json(array(col(f"`{name}`"))) for name in escaped_names]
    # Match the nullable fields of the materialized schema so the join can reuse an earlier shuffle.
    return content_hash(*hashable_columns(df), *json_cols).cast(
        "STRUCT<high: BIGINT, low: BIGINT>"
    )


def _expand_row_keys(copy_counts: DataFrame) -> DataFrame:
    """Return a (``content``, ``copy``) key per row, splitting large copy counts across tasks."""
    chunk_starts = expr(f"explode(sequence(2L, copies, {ROWS_PER_BLOCK}L))")
    chunks = copy_counts.filter("copies > 1").withColumn("first", chunk_starts)
    duplicate_keys = chunks.repartition(
        get_shuffle_partitions(copy_counts), "content", "first"
    ).selectExpr(
        "content",
        f"explode(sequence(first, least(first + {ROWS_PER_BLOCK - 1}, copies))) AS copy",
    )
    return copy_counts.selectExpr("content", "1L AS copy").unionByName(duplicate_keys)


def _shuffle_into_shards(
    row_keys: DataFrame, total: int, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``content``, ``shard`` and ``slot`` for each of the ``total`` row keys."""
    n_blocks = _choose_block_count(total, n_shards)
    segments_per_shard = math.ceil(n_blocks / n_shards)
    segment_sizes = np.concatenate(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(total, n_shards)
        ]
    )
    block_sizes = _count_rows_per_block(row_keys, n_blocks)
    sent = communication_matrix(block_sizes, segment_sizes, np.random.default_rng(seed))

    block_window = Window.partitionBy("block").orderBy("ticket", "content", "copy")
    segment_window = Window.partitionBy("segment").orderBy(
        random_bits(seed, "arrival", "block", "rank"), "block", "rank"
    )
    assigned = (
        row_keys.withColumn("block", _block_id(n_blocks))
        .repartition("block")
        .withColumn("ticket", random_bits(seed, "departure", "content", "copy"))
        .withColumn("rank", row_number().over(block_window) - 1)
        # Only the first row of each slice matches a boundary; forward-fill the segment from it.
        .join(
            broadcast(_build_segment_boundaries(row_keys.sparkSession, sent)),
            ["block", "rank"],
            "left",
        )
        .withColumn("segment", last("segment", ignorenulls=True).over(block_window))
        .withColumn("place", row_number().over(segment_window) - 1)
    )

    shard = expr(f"segment DIV {segments_per_shard}")
    segment_index = col("segment") % segments_per_shard
    shard_size = lit(total // n_shards).cast("long") + (shard < total % n_shards).cast(
        "long"
    )
    offset = segment_index * floor(shard_size / segments_per_shard) + least(
        segment_index, shard_size % segments_per_shard
    )
    slot = offset + col("place")
    return assigned.select(
        "content", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("content", "copy"), lit(n_blocks))


def _count_rows_per_block(row_keys: DataFrame, n_blocks: int) -> np.ndarray:
    sizes = np.zeros(n_blocks, np.int64)
    for block, size in row_keys.groupBy(_block_id(n_blocks)).count().collect():
        sizes[block] = size
    return sizes


def _choose_block_count(n_rows: int, n_shards: int) -> int:
    """Double the block count until blocks are small enough or the matrix would be too large."""
    n_blocks = MIN_BLOCKS
    while n_rows > n_blocks * ROWS_PER_BLOCK and n_blocks < MAX_BLOCKS:
        if 2 * n_blocks * (2 * n_blocks + n_shards) > MAX_CELLS:
            break
        n_blocks *= 2
    return n_blocks


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _build_segment_boundaries(spark: SparkSession, sent: np.ndarray) -> DataFrame:
    """Return the ``rank`` of the first row that each ``block`` sends to each ``segment``."""
    n_segments = sent.shape[1]
    counts = split(lit(",".join(map(str, sent.ravel().tolist()))), ",").cast(
        "ARRAY<BIGINT>"
    )
    cells = (
        spark.range(1)
        .select(posexplode(counts).alias("cell", "sent"))
        .filter("sent > 0")
    )
    return cells.selectExpr(
        f"cell DIV {n_segments} AS block",
        f"sum(sent) OVER (PARTITION BY cell DIV {n_segments} ORDER BY cell) - sent AS rank",
        f"cell % {n_segments} AS segment",
    )
