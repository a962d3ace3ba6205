"""As-of joins and sessionization. Both split each key's history into time buckets to avoid skew from hot keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    isnotnull,
    lit,
)

from pannier.functions.times import time_bucket_index
from pannier.operators.joins import union_all
from pannier.settings import DEFAULT_TOP_N

_AS_OF_BUCKET_DURATION = timedelta(minutes=1)


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add `event_time_col` to each row: the time of the latest event with the same key at or before `time_col`."""
    return _as_of_join(df, events, keys, time_col, event_time_col, forward=False)


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add `event_time_col` to each row: the time of the first event with the same key strictly after `time_col`."""
    return _as_of_join(df, events, keys, time_col, event_time_col, forward=True)


def _as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    forward: bool,
) -> DataFrame:
    """Scan rows and events in time order within each bucket, starting from the nearest event in other buckets."""
    nearest_agg, sort_order = (
        (F.min, desc_nulls_first) if forward else (F.max, asc_nulls_first)
    )
    timeline = union_all(
        [
            df.withColumns({"_time": col(time_col), "_is_probe": lit(True)}),
            events.select(
                *keys,
                event_time_col,
                col(event_time_col).alias("_time"),
                lit(False).alias("_is_probe")
            ),
        ]
    ).withColumn("_slot", time_bucket_index(col("_time"), _AS_OF_BUCKET_DURATION))

    cross_bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_events = (
        timeline.groupBy(*keys, "_slot")
        .agg(
            nearest_agg(event_time_col).alias(event_time_col),
            F.max("_is_probe").alias("_has_probes"),
        )
        .withColumn(
            event_time_col, nearest_agg(event_time_col).over(cross_bucket_window)
        )
        .filter(col("_has_probes") & isnotnull(event_time_col))
        .drop("_has_probes")
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(sort_order("_time"), sort_order("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_all([timeline, carryover_events]).withColumn(
        event_time_col, nearest_agg(event_time_col).over(running_window)
    )
    return filled.filter("_is_probe").select(*df.columns, event_time_col)


def request_sessions(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Group each basket's distinct requests into sessions, split by inactivity longer than `gap`.

    Requests in the same `gap`-sized time bucket always share a session, so they are pre-aggregated before the shuffle.
    """
    initial_sessions = requests.filter("basket_key is not null").select(
        "basket_key",
        col("requested_at").alias("first_at"),
        col("requested_at").alias("last_at"),
        lit(1).alias("n_requests"),
        coalesce("top_n", lit(DEFAULT_TOP_N)).alias("max_top_n"),
    )
    return merge_sessions(
        _merge_session_groups(
            initial_sessions, time_bucket_index(col("first_at"), gap)
        ),
        gap,
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions of the same basket that overlap or are at most `gap` apart."""
    window = Window.partitionBy("basket_key").orderBy("first_at")
    expires_at = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    flagged = sessions.withColumn(
        "_is_new", coalesce(col("first_at") > expires_at, lit(True))
    )
    return _merge_session_groups(flagged, count_if("_is_new").over(window))


def _merge_session_groups(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("_group", group_key)
        .groupBy("basket_key", "_group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_requests").alias("n_requests"),
            F.max("max_top_n").alias("max_top_n"),
        )
        .drop("_group")
    )
