"""List files as a DataFrame and resolve their paths for reading inside a task."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

LISTING_SCHEMA = "uri string, size bigint, modified timestamp"


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List matching non-empty files under ``path`` as ``LISTING_SCHEMA``, without opening them."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size"),
        col("modificationTime").alias("modified"),
    )


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``uri``. Hadoop configuration does not apply."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
