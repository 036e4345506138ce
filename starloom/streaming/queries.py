"""Queries that replay registry tables through the streaming jobs, writing to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.registry import EXTRACT_SCHEMA, Registry
from starloom.sources.scratch import new_scratch_folder
from starloom.streaming.daily_activity import DailyActivity
from starloom.streaming.fleet_state import LatestState, LiveFleetCounts
from starloom.streaming.late_changes import LateChangeRouter
from starloom.streaming.replay import replay_changes, replay_files
from starloom.streaming.reregistrations import Reregistrations
from starloom.streaming.star_upkeep import StarUpdater


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery's CSV files, with a restart partway through, and return the raw table."""
    lines = Registry(spark, data_dir).delivery_lines()
    return replay_files(lines, EXTRACT_SCHEMA, new_scratch_folder(spark, "raw"))


def stream_star_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the change feed and return its facts joined to the dimensions."""
    job = StarUpdater(spark, new_scratch_folder(spark, "star"))
    return replay_changes(Registry(spark, data_dir).changes(), job)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, updates and removals per day and state, handling duplicate and late changes."""
    job = DailyActivity(spark, new_scratch_folder(spark, "activity"))
    return replay_changes(Registry(spark, data_dir).changes(), job)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per vehicle. A late-arriving older change never overwrites it."""
    job = LatestState(spark, new_scratch_folder(spark, "latest"))
    return replay_changes(Registry(spark, data_dir).changes(), job)


def stream_live_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle counts per county, seeded from the extract and updated from the change feed."""
    registry = Registry(spark, data_dir)
    job = LiveFleetCounts(spark, new_scratch_folder(spark, "fleet"))
    job.seed(registry.extract())
    return replay_changes(registry.changes(), job)


def stream_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes over a week older than the latest event time in earlier monthly deliveries."""
    job = LateChangeRouter(spark, new_scratch_folder(spark, "routed"))
    late_changes = replay_changes(
        Registry(spark, data_dir).changes(), job, period="month"
    )
    return late_changes.select(
        "change_id", "vehicle_id", "change_kind", "changed_at", "published_at", "cutoff"
    )


def stream_reregistrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removals followed by a new registration of the same vehicle within 30 days."""
    job = Reregistrations(spark, new_scratch_folder(spark, "reregistrations"))
    return replay_changes(Registry(spark, data_dir).changes(), job)
