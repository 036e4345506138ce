"""Streaming ingestion of CSV files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources.delimited import stream_delimited
from starloom.sources.filesystem import join_path, make_folder
from starloom.sources.parquet import read_table


class LandingIngest:
    """Appends the records of each incoming file, with its file_name, to a table under ``root``.

    Spark's file source and file sink track the files they have read and written, so each record is
    ingested exactly once across restarts and failures. Files must land atomically.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._table = join_path(root, "records")
        self._progress = join_path(root, "progress")
        make_folder(spark, self._table)

    def start(self, landing: str, **trigger: object) -> StreamingQuery:
        """Start ingestion, resuming from the checkpoint. ``trigger`` is forwarded to Spark."""
        writer = stream_delimited(self._spark, landing, self._schema).writeStream
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(self._table, "parquet", checkpointLocation=self._progress)

    def read(self) -> DataFrame:
        schema = StructType([StructField("file_name", StringType()), *self._schema])
        return read_table(self._spark, self._table, schema)
