"""Test skew-safe operators against naive, single-task reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, floor, sort_array

from armslength.operators import skew
from armslength.operators.asof import join_asof
from armslength.operators.components import connected_components
from armslength.operators.dedup import keep_first, mark_first
from armslength.operators.ranking import (
    exact_percentiles,
    row_numbers,
    running_totals,
    with_tile,
)
from armslength.operators.skew import LANE, HotKeys, join_lookup, salted_join
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    return spark.range(900, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 200, 1)) AS key",
        "id",
        "pmod(hash(id), 40) AS value",
    )


def test_hot_key_is_salted_evenly_with_duplicate_rows(spark):
    df = spark.range(1_200_000, numPartitions=200).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    hot_keys = HotKeys.find(df, ["key"])
    salt_counts = (
        hot_keys.scatter(df)
        .filter(hot_keys.is_hot())
        .groupBy("key", LANE)
        .count()
        .collect()
    )
    assert {row.key for row in salt_counts} == {-1}
    assert max(row["count"] for row in salt_counts) < 3 * skew.ROWS_PER_LANE


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, join_lookup])
def test_skew_safe_joins_match_builtin_join(spark, skewed, at_any_size, join, how):
    lookup = spark.range(60).selectExpr("id % 30 AS key", "id AS detail")
    assert_same_rows(
        join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="once per lane"):
        salted_join(skewed, skewed, ["key"], "full")


def test_join_lookup_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_mark_first_matches_keep_first_and_preserves_all_rows(skewed, at_any_size):
    df = skewed.drop("id")
    marked_df = mark_first(df, ["key"], ["value"], "wins")
    assert_same_rows(marked_df.drop("wins"), df)
    assert_same_rows(
        marked_df.filter("wins").drop("wins"), keep_first(df, ["key"], ["value"])
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers(skewed, at_any_size, by):
    window = Window.partitionBy(*by)
    order_by = [desc("value"), "id"]
    row_number = F.row_number().over(window.orderBy(*order_by)).cast("long")
    expected = skewed.withColumns(
        {"place": row_number, "group_size": count("*").over(window)}
    )
    assert_same_rows(row_numbers(skewed, by, order_by), expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals(skewed, at_any_size, by):
    window = Window.partitionBy(*by)
    total = F.sum("value")
    expected = {
        "value_upto": total.over(window.orderBy("id")),
        "value_total": total.over(window),
    }
    assert_same_rows(
        running_totals(skewed, by, ["id"], ["value"]), skewed.withColumns(expected)
    )


@pytest.mark.parametrize("tiles", [1, 10])
def test_with_tile_splits_each_group_into_quantile_buckets(skewed, at_any_size, tiles):
    window = Window.partitionBy("key")
    row_index = F.row_number().over(window.orderBy("value", "id")) - 1
    tile = floor(tiles * row_index / count("*").over(window)).cast("int") + 1
    actual = with_tile(skewed, ["key"], col("value"), "id", tiles)
    assert_same_rows(actual, skewed.withColumn("tile", tile))


@pytest.mark.parametrize("size", [1, 7, 100, 333])
def test_percentiles_are_order_statistics(spark, as_if_large, size):
    values = sorted(random.Random(size).choices(range(-20, 60), k=size))
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x INT")
    actual = exact_percentiles(df, [], "x", range(1, 101)).select("pct", "x").collect()
    assert sorted(actual) == [
        (p, values[-(-p * size // 100) - 1]) for p in range(1, 101)
    ]


def test_asof_join_handles_many_rows_with_same_timestamp(spark, at_any_size):
    def build_timestamp_sql(hour_expr):
        return f"TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, {hour_expr})"

    probes = spark.range(300).selectExpr(
        "'k' key", "id", f"{build_timestamp_sql('if(id < 30, id, 10)')} AS asked"
    )
    events = spark.range(4).selectExpr(
        "'k' key", "id event", f"{build_timestamp_sql('10 * (id DIV 2)')} AS sent"
    )
    hot_keys = HotKeys.find(probes, ["key"])
    joined_df = join_asof(
        probes, events, "asked", "sent", "event", timedelta(hours=5), hot_keys
    )
    expected = [1] * 6 + [None] * 4 + [3] * 6 + [None] * 14 + [3] * 270
    assert [row.event for row in joined_df.orderBy("id").collect()] == expected


def test_connected_components_of_chain_star_and_cycle(spark, at_any_size):
    nodes = random.Random(3).sample(range(-1000, 1000), 200)
    chain = nodes[:120]
    star = nodes[120:180]
    cycle = nodes[180:198]
    pair = nodes[198:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), tuple(pair), tuple(reversed(pair))]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    expected = sorted(map(sorted, [chain, star, cycle, pair]))
    assert sorted(members for _, members in actual) == expected
    assert all(component_id in members for component_id, members in actual)
