"""Routing of late-arriving changes to a separate table, so that finalized days are not modified."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from starloom.functions.rows import nested_literal
from starloom.operators.joins import union_all
from starloom.operators.selection import deduplicate_new_rows
from starloom.registry import CHANGE_FEED_SCHEMA, MOMENT, select_feed_schema
from starloom.session import concurrently
from starloom.sources.filesystem import join_path
from starloom.sources.versioned import AppendTable, Journal, Table
from starloom.streaming.feed import FeedJob, delivery_period


class LateChangeRouter(FeedJob):
    """Appends each change once: to ``late`` if a watermark would drop it, else to ``on_time``.

    A delivery holds the changes published in one calendar month, and deliveries must arrive in
    order. A change is late if its event time is before its delivery's cutoff: the maximum
    changed_at of all earlier deliveries, minus ``grace_period``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_period: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, root)
        late_schema = select_feed_schema(*CHANGE_FEED_SCHEMA.names).add(
            "cutoff", MOMENT
        )
        self.on_time = AppendTable(
            spark, join_path(root, "on_time"), CHANGE_FEED_SCHEMA
        )
        self.late = AppendTable(spark, join_path(root, "late"), late_schema)
        self._latest_per_delivery = Journal(spark, join_path(root, "deliveries"))
        self._grace = grace_period

    def select(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn("delivery", delivery_period("month").cast("string"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_entry = self._latest_per_delivery.latest(before=batch_id)
        max_event_times = {
            delivery: datetime.fromisoformat(ts)
            for delivery, ts in previous_entry.items()
        }
        batch_max_times = dict(
            batch.groupBy("delivery").agg(F.max("changed_at")).collect()
        )
        for delivery, ts in batch_max_times.items():
            max_event_times[delivery] = max(ts, max_event_times.get(delivery, ts))

        # Duplicates share a delivery, so check earlier batches only if a delivery was seen before.
        if batch_max_times.keys() & previous_entry.keys():
            already_routed = union_all(
                table.read(before=batch_id) for table in (self.on_time, self.late)
            )
            new_changes = deduplicate_new_rows(batch, already_routed, "change_id")
        else:
            new_changes = batch.distinct()

        cutoffs = nested_literal(self._cutoffs(max_event_times), "map<string, string>")
        with_cutoff = new_changes.withColumn(
            "cutoff", try_element_at(cutoffs, "delivery").cast(MOMENT)
        )
        is_late = coalesce(col("changed_at") < col("cutoff"), lit(False))
        routes = {
            self.on_time: with_cutoff.where(~is_late),
            self.late: with_cutoff.where(is_late),
        }
        concurrently(
            self.spark, lambda table: table.append(routes[table], batch_id), routes
        )
        journal_entry = {
            delivery: ts.isoformat() for delivery, ts in max_event_times.items()
        }
        self._latest_per_delivery.record(journal_entry, batch_id)

    def read(self) -> DataFrame:
        return self.late.read()

    def tables(self) -> list[Table]:
        return [self.on_time, self.late]

    def _cutoffs(self, max_event_times: dict[str, datetime]) -> dict[str, str]:
        deliveries = sorted(max_event_times)
        running_max = accumulate(
            (max_event_times[delivery] for delivery in deliveries), max
        )
        return {
            next_delivery: (ts - self._grace).isoformat()
            for next_delivery, ts in zip(deliveries[1:], running_max, strict=False)
        }
