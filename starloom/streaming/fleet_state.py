"""Incrementally maintained fleet state: the latest row per vehicle and vehicle counts per county."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from starloom.operators.joins import lookup_join, union_all
from starloom.operators.selection import last_per_key
from starloom.registry import (
    BIGINT,
    CHANGE_ORDER,
    EXTRACT_COLUMNS,
    REMOVE,
    select_feed_schema,
)
from starloom.sources.filesystem import join_path
from starloom.sources.scratch import spool
from starloom.sources.versioned import Journal, SnapshotTable, Table, UpsertTable
from starloom.streaming.feed import FeedJob

_LOCATION_COLUMNS = ("state", "county")
_VEHICLE_STATE_SCHEMA = select_feed_schema(
    *EXTRACT_COLUMNS, "change_id", "changed_at"
).add("is_active", "boolean")
_VEHICLE_LOCATIONS_SCHEMA = (
    select_feed_schema("vehicle_id", *CHANGE_ORDER)
    .add("places", ArrayType(select_feed_schema(*_LOCATION_COLUMNS)))
    .add("bucket", "integer")
)
_COUNTS_SCHEMA = select_feed_schema(*_LOCATION_COLUMNS).add("vehicles", BIGINT)
_NUM_BUCKETS = 1 << 16
_MAX_FILTER_BUCKETS = 4096


class LatestState(FeedJob):
    """Upserts each vehicle's latest change. Removals are soft deletes that clear is_active."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._vehicles = UpsertTable(
            spark,
            join_path(root, "vehicles"),
            _VEHICLE_STATE_SCHEMA,
            _get_latest_changes,
        )

    def select(self, changes: DataFrame) -> DataFrame:
        return _prepare_vehicle_changes(changes).select(*_VEHICLE_STATE_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._vehicles.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._vehicles.read()

    def tables(self) -> list[Table]:
        return [self._vehicles]


class LiveFleetCounts(FeedJob):
    """Maintains vehicle counts per county by applying deltas for the vehicles in each batch.

    A vehicle is counted at each of its locations in the extract until its first change, and then at
    the location of its latest change. The job stores one row per vehicle, sorted by hash bucket, so
    a batch reads only the row groups that contain its vehicles' buckets and writes only those
    vehicles' rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._vehicles = UpsertTable(
            spark,
            join_path(root, "vehicles"),
            _VEHICLE_LOCATIONS_SCHEMA,
            _get_latest_changes,
            arrange=_partition_by_bucket,
        )
        self._counts = SnapshotTable(spark, join_path(root, "counts"), _COUNTS_SCHEMA)
        self._seeding = Journal(spark, join_path(root, "seeding"))

    def seed(self, extract: DataFrame) -> None:
        """Seed the state from an extract. Call before the first batch; repeat calls are no-ops."""
        if self._seeding.latest():
            return
        if max(self._counts.versions(), default=0) > 0:
            raise RuntimeError(
                f"{self.root} has followed the feed without an extract so far"
            )
        initial_locations = (
            extract.where(isnotnull("vehicle_id"))
            .groupBy("vehicle_id")
            .agg(collect_set(struct(*_LOCATION_COLUMNS)).alias("places"))
            .withColumns(
                {"bucket": _bucket(), **dict.fromkeys(CHANGE_ORDER, lit(None))}
            )
        )
        self._vehicles.reset(initial_locations, version=0)
        self._counts.replace(
            _sum_count_deltas(_to_count_deltas(self._vehicles.read(), 1)), version=0
        )
        self._seeding.record({"seeded": True})

    def select(self, changes: DataFrame) -> DataFrame:
        locations = when(col("is_active"), array(struct(*_LOCATION_COLUMNS)))
        updates = _prepare_vehicle_changes(changes).withColumns(
            {"places": locations, "bucket": _bucket()}
        )
        return updates.select(_VEHICLE_LOCATIONS_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates = spool(_get_latest_changes(batch))
        bucket_rows = _filter_to_batch_buckets(
            updates, self._vehicles.read_unmerged(before=version)
        )
        affected_rows = lookup_join(
            bucket_rows, updates.select("vehicle_id"), ["vehicle_id"], "left_semi"
        )
        previous_state = spool(_get_latest_changes(affected_rows))
        counts_and_deltas = [
            self._counts.read(before=version),
            _to_count_deltas(previous_state, -1),
            _to_count_deltas(
                _get_latest_changes(previous_state.unionByName(updates)), 1
            ),
        ]
        self._counts.replace(_sum_count_deltas(union_all(counts_and_deltas)), version)
        self._vehicles.upsert(updates, version)

    def read(self) -> DataFrame:
        return self._counts.read()

    def tables(self) -> list[Table]:
        return [self._vehicles, self._counts]


def _bucket() -> Column:
    return pmod(F.hash("vehicle_id"), _NUM_BUCKETS)


def _partition_by_bucket(vehicles: DataFrame) -> DataFrame:
    return vehicles.repartitionByRange("bucket").sortWithinPartitions("bucket")


def _filter_to_batch_buckets(batch: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Filter to the batch's buckets, unless there are too many for row group skipping to help."""
    batch_buckets = batch.select("bucket").distinct().take(_MAX_FILTER_BUCKETS + 1)
    if len(batch_buckets) > _MAX_FILTER_BUCKETS:
        return stored_rows
    bucket_ids = [str(bucket) for (bucket,) in batch_buckets]
    return stored_rows.where(f"bucket IN ({', '.join(bucket_ids or ['NULL'])})")


def _prepare_vehicle_changes(changes: DataFrame) -> DataFrame:
    keyed_changes = changes.where(isnotnull("vehicle_id"))
    return keyed_changes.withColumn("is_active", col("change_kind") != REMOVE)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["vehicle_id"], CHANGE_ORDER)


def _to_count_deltas(df: DataFrame, vehicles: int) -> DataFrame:
    return df.select(inline("places"), lit(vehicles).alias("vehicles"))


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    counts = deltas.groupBy(*_LOCATION_COLUMNS).agg(F.sum("vehicles").alias("vehicles"))
    return counts.where(col("vehicles") != 0)
