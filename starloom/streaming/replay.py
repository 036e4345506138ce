"""Backfills of streaming job tables by replaying archived input as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from starloom.sources.filesystem import join_path, glob, make_folder, move
from starloom.sources.line_archive import restore_files
from starloom.sources.scratch import new_scratch_folder
from starloom.streaming.feed import FeedJob, delivery_period, stream_changes
from starloom.streaming.landing import LandingIngest


def replay_changes(
    changes: DataFrame, job: FeedJob, period: str = "quarter"
) -> DataFrame:
    """Run a new job on one micro-batch per publication ``period``, in order, and return its result.

    The job is stopped halfway and restarted from its checkpoint, so a backfill also exercises
    checkpoint recovery.
    """
    spark = job.spark
    staging_dir = new_scratch_folder(spark, "deliveries")
    landing_dir = _create_landing_folder(spark)
    with_delivery = changes.withColumn("delivery", delivery_period(period))
    with_delivery.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
        staging_dir
    )

    for delivery_dirs in _split_in_half(
        glob(spark, join_path(staging_dir, "delivery=*"))
    ):
        query = job.start(stream_changes(spark, landing_dir))
        try:
            for delivery_dir in delivery_dirs:
                _move_to_landing(spark, delivery_dir, landing_dir)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()


def replay_files(lines: DataFrame, schema: StructType, root: str) -> DataFrame:
    """Ingest an archived CSV delivery in two runs, landing about half the files before each."""
    spark = lines.sparkSession
    landing_dir = _create_landing_folder(spark)
    ingest = LandingIngest(spark, root, schema)
    for bucket in (0, 1):
        bucket_lines = lines.where(pmod(xxhash64("file_name"), 2) == bucket)
        restore_files(bucket_lines, join_path(landing_dir, f"half-{bucket}"))
        ingest.start(landing_dir, availableNow=True).awaitTermination()
    return ingest.read()


def _create_landing_folder(spark: SparkSession) -> str:
    landing_dir = new_scratch_folder(spark, "landing")
    make_folder(spark, landing_dir)
    return landing_dir


def _move_to_landing(spark: SparkSession, source_dir: str, landing_dir: str) -> None:
    move(spark, source_dir, join_path(landing_dir, source_dir.split("/")[-1]))


def _split_in_half(paths: list[str]) -> list[list[str]]:
    middle = len(paths) // 2
    return [half for half in (paths[:middle], paths[middle:]) if half]
