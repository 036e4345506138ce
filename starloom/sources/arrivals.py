"""Streaming source for files arriving in a directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that recursively discovers new files, regardless of their age.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
