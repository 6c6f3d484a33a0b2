"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from armslength.operators.ranking import running_max
from armslength.operators.skew import HotKeys


def join_asof(
    probes: DataFrame,
    events: DataFrame,
    probe_time: str,
    event_time: str,
    tie_break: str,
    lookback: timedelta,
    hot: HotKeys,
) -> DataFrame:
    """Left-join each probe row to the latest event for its key within ``lookback``.

    The join key is ``hot.keys`` and must not be null. Both lookback bounds are inclusive, and ties
    on event time are resolved by the highest ``tie_break``. Probes and events are unioned and the
    latest event is forward-filled in time order, so each probe matches at most one event. Rows
    with a hot key are split into ordered ranges to avoid skew.
    """
    keys = list(hot.keys)
    event_columns = [name for name in events.columns if name not in keys]
    value_columns = [
        name for name in event_columns if name not in (event_time, tie_break)
    ]
    probe_rows = probes.select(
        *keys, col(probe_time).alias("_at"), struct("*").alias("_probe")
    )
    event_rows = events.select(
        *keys,
        col(event_time).alias("_at"),
        struct(event_time, tie_break, *value_columns).alias("_event"),
    )

    def union_rows(probe_df: DataFrame, event_df: DataFrame) -> DataFrame:
        return probe_df.unionByName(event_df, allowMissingColumns=True)

    not_hot = ~hot.is_hot()
    latest_event = F.max("_event").over(Window.partitionBy(*keys).orderBy("_at"))
    matched = (
        union_rows(probe_rows, event_rows)
        .filter(not_hot)
        .withColumn("_event", latest_event)
    )
    if hot:
        hot_rows = union_rows(
            probe_rows.filter(~not_hot), event_rows.filter(~not_hot).distinct()
        )
        # A null ``_probe`` sorts first, so events precede probes with the same timestamp.
        order = ["_at", "_probe", "_event"]
        matched = matched.unionByName(running_max(hot_rows, keys, order, "_event"))

    within_lookback = col(f"_event.{event_time}") >= col("_at") - lit(lookback)
    return (
        matched.filter(col("_probe").isNotNull())
        .withColumn("_event", when(within_lookback, col("_event")))
        .select("_probe.*", *[f"_event.{name}" for name in event_columns])
    )
