"""The streaming source for the change feed, and the base class for jobs that consume it.

Changes can arrive arbitrarily late, so a watermark could not evict anything from a state store
without losing data. Jobs keep their state in versioned Parquet tables instead, where it is bounded
only by storage, can be queried directly, and hot keys are pre-aggregated as in any batch job.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from starloom.registry import CHANGE_FEED_SCHEMA
from starloom.sources.arrivals import create_file_stream_reader
from starloom.sources.filesystem import join_path
from starloom.sources.scratch import scratch_scope
from starloom.sources.versioned import TARGET_FILE_BYTES, AppendTable, Table


def stream_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream changes from the Parquet files that arrive anywhere under ``landing_dir``."""
    return (
        create_file_stream_reader(spark).schema(CHANGE_FEED_SCHEMA).parquet(landing_dir)
    )


def delivery_period(period: str) -> Column:
    """Truncate the publication date to the first day of its week, month, quarter or year."""
    return trunc(col("published_at").cast("date"), period)


class FeedJob(ABC):
    """Base class for change feed jobs, which store their tables and checkpoint under ``root``.

    After a failure, Spark retries the last micro-batch with the same id. ``apply`` must therefore
    be idempotent, so that every change is applied exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def select(self, changes: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Runs on the stream to allow pushdown."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of selected changes to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    @abstractmethod
    def tables(self) -> list[Table]:
        """Return all tables that the job writes."""

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the small files from past batches and clean up superseded folders.

        Call this only while the job is stopped and its tables have no readers. Only folders written
        by this instance are deleted. Those from earlier runs are returned for manual deletion.
        """
        for table in self.tables():
            if isinstance(table, AppendTable):
                table.compact(target_bytes, keep_latest=True)
        return [folder for table in self.tables() for folder in table.retire()]

    def start(self, changes: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is forwarded to Spark."""
        writer = self.select(changes).writeStream.foreachBatch(self._apply_in_scope)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=join_path(self.root, "progress"))

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, batch_id)
