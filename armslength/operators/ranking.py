"""Exact ranks, running totals and percentiles over groups of any size.

A window function would sort a whole group in one task. Instead, range partitioning splits the
groups into ordered, evenly sized slices. Each slice is processed independently and then offset by
an aggregate of the preceding slices, which needs only one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from armslength.functions.randomness import fingerprint
from armslength.operators.reshape import array_of
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize

_TIE_KEYS = ("_group", "_value")


def row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    ``order_by`` must define a total order with no ties.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    sliced_df = _materialize_slices(
        sorted_df.withColumn("_serial", monotonically_increasing_id()), by
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            "_slice",
            (_sum_preceding_slices("rows", by) + 1 - col("first")).alias("_shift"),
            F.sum("rows").over(_slice_group_window(by)).alias("group_size"),
        )
    )
    row_number = col("_serial") + col("_shift")
    joined_df = join_lookup(sliced_df, materialize(offsets_df), ["_slice"])
    return joined_df.select(*df.columns, row_number.alias("place"), "group_size")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_upto``, the sum up to and including each row, and ``<column>_total``."""
    sliced_df = _materialize_slices(df.repartitionByRange(*by, *order_by), by)
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .select(
            "_slice",
            *[_sum_preceding_slices(c, by).alias(f"_{c}_before") for c in columns],
            *[
                F.sum(c).over(_slice_group_window(by)).alias(f"{c}_total")
                for c in columns
            ],
        )
    )
    window = Window.partitionBy("_slice").orderBy(*order_by)
    return _join_slices(sliced_df, offsets_df).select(
        *df.columns,
        *[
            (col(f"_{c}_before") + F.sum(c).over(window)).alias(f"{c}_upto")
            for c in columns
        ],
        *[f"{c}_total" for c in columns],
    )


def running_max(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum, including the current row."""
    sliced_df = _materialize_slices(df.repartitionByRange(*by, *order_by), by)
    preceding_max_df = (
        sliced_df.groupBy("_slice")
        .agg(F.max(column).alias("top"))
        .select(
            "_slice", F.max("top").over(_preceding_slices_window(by)).alias("_carried")
        )
    )
    slice_running_max = F.max(column).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return (
        _join_slices(sliced_df, preceding_max_df)
        .withColumn(column, greatest(slice_running_max, "_carried"))
        .select(*df.columns)
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the k-th smallest non-null value per group and ``pct``, k = ceil(pct * n / 100)."""
    boundaries_df = _compute_tile_boundaries(
        df.filter(col(column).isNotNull()), by, column, 100
    )
    is_requested = array_contains(array_of(percentiles), col("tile"))
    return boundaries_df.filter(is_requested).select(
        *by, column, col("tile").alias("pct")
    )


def with_tile(
    df: DataFrame, by: Sequence[str], value: Column, tiebreaker: str, tiles: int
) -> DataFrame:
    """Add each row's quantile ``tile`` by non-null ``value``; tile t ends at rank ceil(t * n / tiles).

    Tile boundaries are computed from value counts. A row's value then determines its tile, unless
    tied rows span a boundary. Only rows on a boundary are sorted. ``df`` should be materialized.
    """
    keyed_df = df.withColumns({"_group": fingerprint(lit(0), *by), "_value": value})
    boundaries_df = materialize(
        _compute_tile_boundaries(keyed_df, ["_group"], "_value", tiles)
    )
    upper_bounds_df = boundaries_df.groupBy("_group").agg(
        *[
            expr(f"max(_value) FILTER (WHERE tile = {t}) AS _end{t}")
            for t in range(1, tiles + 1)
        ]
    )
    joined_df = join_lookup(keyed_df, upper_bounds_df, ["_group"])
    tile_by_value = expr(
        " + ".join(["1", *[f"int(_value > _end{t})" for t in range(1, tiles)]])
    )
    is_boundary = expr(
        " OR ".join(["false", *[f"_value = _end{t}" for t in range(1, tiles)]])
    )

    ties_df = row_numbers(
        joined_df.filter(is_boundary).select(keyed_df.columns), _TIE_KEYS, [tiebreaker]
    )
    offsets_df = boundaries_df.selectExpr(
        *_TIE_KEYS, "n_upto - n AS _before", "n_total AS _total"
    ).distinct()
    tile_by_rank = expr(f"int({tiles} * (_before + place - 1) DIV _total) + 1")
    return (
        joined_df.filter(~is_boundary)
        .select(*df.columns, tile_by_value.alias("tile"))
        .unionByName(
            join_lookup(ties_df, offsets_df, _TIE_KEYS).select(
                *df.columns, tile_by_rank.alias("tile")
            )
        )
    )


def _compute_tile_boundaries(
    df: DataFrame, by: Sequence[str], column: str, tiles: int
) -> DataFrame:
    """Return the upper bound of each ``tile``, with that value's count and running totals."""
    counts_df = df.groupBy(*by, column).agg(count("*").alias("n"))
    return (
        running_totals(counts_df, by, [column], ["n"])
        .withColumn("_first", expr(f"int({tiles} * (n_upto - n) DIV n_total) + 1"))
        .withColumn("_last", expr(f"int({tiles} * n_upto DIV n_total)"))
        .filter("_first <= _last")
        .withColumn("tile", explode(sequence("_first", "_last")))
    )


def _materialize_slices(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` key of partition ID and group columns, and materialize the result.

    Range boundaries come from a sample, so they would change if the DataFrame were recomputed.
    """
    slice_key = struct(spark_partition_id().alias("_partition"), *by)
    return materialize(partitioned_df.withColumn("_slice", slice_key))


def _join_slices(sliced_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join one summary row per slice, sharing the shuffle that the per-slice window requires."""
    return sliced_df.join(summary_df.hint("shuffle_hash"), "_slice")


def _slice_group_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[f"_slice.{name}" for name in by])


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    window = _slice_group_window(by).orderBy("_slice._partition")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding_slices(column: str, by: Sequence[str]) -> Column:
    return coalesce(F.sum(column).over(_preceding_slices_window(by)), lit(0))
