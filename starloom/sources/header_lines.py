"""Detect a text file's header: the first line that isn't empty or only spaces."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from starloom.functions.delimited import is_blank
from starloom.sources.listing import resolve_arrow_path, list_files
from starloom.sources.scratch import spool
from starloom.workers import ship_library

_BYTE_ORDER_MARK = "\xef\xbb\xbf"
# These compression codecs use Hadoop-specific framing, so only Spark can read them.
_HADOOP_SUFFIXES = (".deflate", ".lz4", ".snappy", ".zstd")


def extract_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Return uri, line_text and is_header for each non-blank line of a batch or streaming text scan.

    A task reads the lines of a split in order, so it can identify the first without a shuffle. Only
    split metadata is sent to Python, and nothing is sent if is_header is unused.
    """
    ship_library(lines.sparkSession)
    metadata = col("_metadata")
    split = (
        metadata["file_path"],
        metadata["file_block_start"],
        metadata["file_block_length"],
    )
    is_header = arrow_udf(_mark_headers, "boolean").asNondeterministic()
    return lines.where(~is_blank(col("value"))).select(
        metadata["file_path"].alias("uri"),
        col("value").alias("line_text"),
        is_header(*split).alias("is_header"),
    )


def read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's uri and its header as line_text, which is null if every line is blank.

    The file listing is distributed across tasks, which read each file only up to its header. If any
    file can't be opened from Python, fall back to a full Spark scan.
    """
    ship_library(spark)
    files = list_files(spark, path).select("uri")
    headers = spool(
        files.mapInArrow(
            _read_header_batches, "uri string, line_text string, opened boolean"
        )
    )
    if headers.where(~col("opened")).isEmpty():
        return headers.drop("opened")
    lines = extract_non_blank_lines(spark.read.text(path, recursiveFileLookup=True))
    return files.join(lines.where("is_header").drop("is_header"), "uri", "left")


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [_read_file_header(uri) for uri in batch["uri"].to_pylist()]
        lines = pa.array([header and header[1] for header in headers], pa.string())
        opened = pa.array([header is not None for header in headers], pa.bool_())
        yield batch.append_column("line_text", lines).append_column("opened", opened)


def _read_file_header(uri: str) -> tuple[int, str | None] | None:
    """Return the header's byte offset and text, or None if the file can't be read from Python."""
    if uri.endswith(_HADOOP_SUFFIXES):
        return None
    try:
        fs, path = resolve_arrow_path(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "latin-1", newline=""
        ) as lines:
            offset = 0
            for line in lines:
                text = (line if offset else line.removeprefix(_BYTE_ORDER_MARK)).rstrip(
                    "\r\n"
                )
                if text.strip(" "):
                    return offset, text.encode("latin-1").decode(errors="replace")
                offset += len(line)
            return offset, None
    except (OSError, pa.ArrowException):
        return None


def _mark_headers(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    previous_split = None
    for uris, starts, lengths in batches:
        is_header = np.zeros(len(uris), bool)
        is_new_split = pc.or_(
            pc.not_equal(uris[1:], uris[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        for index in (0, *(np.flatnonzero(is_new_split) + 1)):
            split = (uris[index].as_py(), starts[index].as_py(), lengths[index].as_py())
            is_header[index] = split != previous_split and _split_contains_header(
                *split
            )
            previous_split = split
        yield pa.array(is_header)


def _split_contains_header(uri: str, start: int, length: int) -> bool:
    """Return whether an input split contains the file's header.

    A split owns the lines that begin in ``(start, start + length]``. A later split contains the
    header only if all earlier splits are blank, which is checked by reading the header's offset.
    """
    if start == 0:
        return True
    header = _read_file_header(uri)
    return header is not None and start < header[0] <= start + length
