"""Restore CSV files from an archive table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, floor, struct, when

from starloom.functions.delimited import is_blank


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = 100_000
) -> None:
    """Rebuild the original files in a new directory from rows of file_name, line_no and line_text.

    Writing a file in one piece would limit it to a single task, regardless of size. Instead, each
    file becomes a ``file_name=<name>`` directory of part files that each start with the header.
    This matches how Spark writes CSV and how ``starloom.sources.delimited`` reads it.
    """
    lines = lines.select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    non_blank_line = when(
        ~is_blank(col("line_text")), struct("line_no", "line_text", "part")
    )
    # Each task pre-aggregates its lines of a file to the first non-blank one and a few part numbers.
    header_copies = (
        lines.groupBy("file_name")
        .agg(F.min(non_blank_line).alias("header"), collect_set("part").alias("parts"))
        .select("file_name", "header", explode("parts").alias("part"))
        .where(col("part") > col("header.part"))
        .select("file_name", "part", "header.line_no", "header.line_text")
    )
    (
        lines.unionByName(header_copies)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )
