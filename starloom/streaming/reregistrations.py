"""Re-registration detection, to distinguish vehicle transfers from permanent removals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import BooleanType

from starloom.operators.joins import lookup_join
from starloom.operators.selection import first_per_key
from starloom.operators.timeline import NextNonNull, Timeline
from starloom.registry import (
    ADD,
    BIGINT,
    MOMENT,
    REMOVE,
    TEXT,
    select_feed_schema,
    schema_of,
)
from starloom.sources.filesystem import join_path
from starloom.sources.versioned import AppendTable, Table, UpsertTable
from starloom.streaming.feed import FeedJob

_EVENTS_SCHEMA = select_feed_schema(
    "vehicle_id", "changed_at", "change_kind", "change_id", "state", "county"
)
_MATCHES_SCHEMA = schema_of(
    remove_change_id=BIGINT,
    add_change_id=BIGINT,
    vehicle_id=TEXT,
    removed_at=MOMENT,
    added_at=MOMENT,
    moved=BooleanType(),
)


class Reregistrations(FeedJob):
    """Matches each removal to the next add of the same vehicle within ``max_gap``.

    Events can arrive out of order, and a late add can replace an existing match. Each batch
    therefore rematches its vehicles over the time range it can affect, keeping the earliest match.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_gap: timedelta = timedelta(days=30)
    ):
        super().__init__(spark, root)
        self._events = AppendTable(spark, join_path(root, "events"), _EVENTS_SCHEMA)
        self._matches = UpsertTable(
            spark, join_path(root, "matches"), _MATCHES_SCHEMA, _get_earliest_matches
        )
        self._within = max_gap

    def select(self, changes: DataFrame) -> DataFrame:
        is_relevant = isnotnull("vehicle_id") & col("change_kind").isin(ADD, REMOVE)
        return changes.where(is_relevant).select(*_EVENTS_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_events = self._events.append(batch.distinct(), batch_id)
        time_range = batch_events.agg(
            (F.min("changed_at") - self._within).cast("string"),
            (F.max("changed_at") + self._within).cast("string"),
        )
        start, end = (lit(ts).cast(MOMENT) for ts in time_range.first())
        events_in_range = self._events.read().where(
            col("changed_at").between(start, end)
        )
        vehicle_ids = batch_events.select("vehicle_id").distinct()
        affected_events = lookup_join(
            events_in_range, vehicle_ids, ["vehicle_id"], "left_semi"
        )
        self._matches.upsert(match_removals(affected_events, self._within), batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()

    def tables(self) -> list[Table]:
        return [self._events, self._matches]


def match_removals(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match each removal to its vehicle's next add, using one ordered scan instead of a self-join.

    Adds sort before removals with the same timestamp, so only a strictly later add can match.
    """
    is_add = col("change_kind") == ADD
    location = struct("state", "county")
    add_event = when(is_add, struct("change_id", "changed_at", location.alias("place")))
    timeline = Timeline.of(
        events, ["vehicle_id"], ["changed_at", "change_kind", "change_id"]
    )
    return (
        timeline.scan(add=NextNonNull(add_event))
        .rows()
        .where(~is_add & (col("add.changed_at") <= col("changed_at") + max_gap))
        .select(
            col("change_id").alias("remove_change_id"),
            col("add.change_id").alias("add_change_id"),
            "vehicle_id",
            col("changed_at").alias("removed_at"),
            col("add.changed_at").alias("added_at"),
            (col("add.place") != location).alias("moved"),
        )
    )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return first_per_key(matches, ["remove_change_id"], ["added_at", "add_change_id"])
