"""Streaming archival of the raw change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import join_path
from starloom.sources.versioned import Table
from starloom.streaming.feed import FeedJob
from starloom.upkeep.archive import ChangeArchive


class FeedArchive(FeedJob):
    """Appends every micro-batch to a ``ChangeArchive``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._archive = ChangeArchive(spark, join_path(root, "changes"))

    def select(self, changes: DataFrame) -> DataFrame:
        return changes

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._archive.append(batch, batch_id)

    def read(self) -> DataFrame:
        return self._archive.table.read()

    def tables(self) -> list[Table]:
        return [self._archive.table]
