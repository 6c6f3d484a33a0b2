"""Connected components by randomized contraction.

Each node merges into its leader: the node with the lowest random rank among itself and its
neighbours. This shrinks any graph by a constant factor, so even a long chain needs only O(log n)
levels (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from armslength.functions import kernels
from armslength.operators.skew import salted_join
from armslength.sources.storage import materialize

# Once the contracted graph has at most this many edges, it is labelled in a single task.
FINISH_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's node IDs.

    ``edges`` must have BIGINT columns ``a`` and ``b``. Self-loops are ignored.
    """
    levels = []
    remaining = _distinct_edges(edges)
    while remaining.count() > FINISH_EDGES:
        leaders = materialize(_choose_leaders(remaining, len(levels)))
        levels.append(leaders)
        partially_relabelled = materialize(_relabel_nodes(remaining, "a", leaders))
        remaining = _distinct_edges(_relabel_nodes(partially_relabelled, "b", leaders))

    labels = remaining.repartition(1).mapInArrow(
        kernels.label_graph, "node BIGINT, leader BIGINT"
    )
    for leaders in reversed(levels):
        labels = _relabel_nodes(leaders, "leader", materialize(labels))
    return labels.select("node", col("leader").alias("component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize(normalized.filter("a != b").distinct())


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    a_if_lower = when(xxhash64(lit(level), "a") < xxhash64(lit(level), "b"), col("a"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        a_if_lower.otherwise(col("b")).alias("offer"),
    )
    rank = xxhash64(lit(level), "offer")
    return candidates.groupBy("node").agg(min_by("offer", rank).alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = salted_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
