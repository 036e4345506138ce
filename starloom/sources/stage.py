"""Read staging directories whose files may have different schemas."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.operators.joins import lookup_join
from starloom.sources.listing import resolve_arrow_path, list_files
from starloom.sources.scratch import spool
from starloom.workers import ship_library

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class Stage:
    """Staged files under ``path`` that match ``pattern``. The format must be self-describing."""

    path: str
    format: str = "parquet"
    pattern: str = "*.parquet"

    def files(self, spark: SparkSession) -> DataFrame:
        return list_files(spark, self.path, self.pattern)


def read_stage(
    spark: SparkSession, stage: Stage, selected_files: DataFrame | None = None
) -> list[DataFrame]:
    """Read a stage, returning one DataFrame per group of files with compatible schemas.

    Spark reads files together if their columns differ only in case, order or presence. Parquet
    files with conflicting column types are grouped by footer schema and read with Arrow on the
    executors. To read a subset, pass materialized rows of ``stage.files`` as ``selected_files``.
    """
    read_options = {"pathGlobFilter": stage.pattern, "recursiveFileLookup": True}
    try:
        df = spark.read.load(stage.path, stage.format, mergeSchema=True, **read_options)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    except Py4JJavaError as error:
        # A schema conflict raised in a task is wrapped in the job's failure exception.
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or stage.format != "parquet":
            raise
        return _read_by_layout(
            stage.files(spark) if selected_files is None else selected_files
        )
    return [df if selected_files is None else _filter_to_files(df, selected_files)]


def _filter_to_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep only the rows that come from ``files``.

    Files older than the oldest selected file are never opened, which prunes most of a growing stage.
    """
    min_modified = files.agg(unix_micros(F.min("modified"))).first()[0] or 0
    recent_df = df.where(
        unix_micros("_metadata.file_modification_time") >= min_modified
    )
    with_uri = recent_df.withColumn("_uri", col("_metadata.file_path"))
    return lookup_join(
        with_uri, files.select("uri").toDF("_uri"), ["_uri"], "left_semi"
    ).drop("_uri")


def _read_by_layout(files: DataFrame) -> list[DataFrame]:
    """Read Parquet files into one DataFrame per distinct schema.

    The file listing stays distributed. Only one row per schema is collected to the driver.
    """
    spark = files.sparkSession
    ship_library(spark)
    row_groups = spool(
        files.mapInArrow(
            _list_row_groups, "uri string, layout string, number bigint, size bigint"
        )
    )
    layouts = (
        row_groups.groupBy("layout")
        .agg(F.min("uri"), count("*"), F.sum("size"))
        .collect()
    )

    def read_layout(
        layout: str, sample_uri: str, num_row_groups: int, total_bytes: int
    ) -> DataFrame:
        schema = spark.read.parquet(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(sample_uri))
        ).schema
        arrow_schema = to_arrow_schema(schema)

        def read_row_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in (group for batch in batches for group in batch.to_pylist()):
                with _open_parquet(group["uri"]) as file:
                    for record_batch in file.iter_batches(
                        10_000, [group["number"]], use_threads=False
                    ):
                        yield record_batch.cast(arrow_schema)

        num_tasks = min(
            num_row_groups,
            max(total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism),
        )
        matching_groups = row_groups.where(col("layout") == layout).select(
            "uri", "number"
        )
        return matching_groups.repartition(num_tasks).mapInArrow(
            read_row_groups, schema
        )

    return [read_layout(*layout) for layout in sorted(layouts)]


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with _open_parquet(uri) as file:
            layout = str([(field.name, field.type) for field in file.schema_arrow])
            sizes = [
                file.metadata.row_group(n).total_byte_size
                for n in range(file.num_row_groups)
            ]
        groups = [
            dict(uri=uri, layout=layout, number=n, size=size)
            for n, size in enumerate(sizes)
        ]
        if groups:
            yield pa.RecordBatch.from_pylist(groups)


def _open_parquet(uri: str) -> pq.ParquetFile:
    fs, path = resolve_arrow_path(uri)
    return pq.ParquetFile(path, filesystem=fs, coerce_int96_timestamp_unit="us")
