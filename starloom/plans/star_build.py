"""Build a star schema and write it as one Parquet folder per table.

The folders are overwritten one at a time, so a marker file is set to "incomplete" from before the
first write until after the last. This keeps readers from loading tables from different runs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.ingest.records import land_records
from starloom.model import Dimension, Star, StarSpec
from starloom.operators.dimensions import build_dimensions
from starloom.operators.facts import Members, build_fact
from starloom.session import concurrently
from starloom.sources.filesystem import join_path, exists, read_text, write_text
from starloom.sources.parquet import is_complete, read_table, write_table
from starloom.sources.scratch import new_scratch_folder, scratch_scope
from starloom.sources.versioned import Journal

log = logging.getLogger(__name__)

_MARK = "_STAR"
_COMPLETE = "complete"


class IncompleteStarError(FileNotFoundError):
    """Raised when a folder does not contain a fully built star schema."""


@dataclass(frozen=True)
class CsvBuildResult:
    """A stored star schema and the number of CSV records it was built from."""

    star: Star
    records_read: int

    def count_dropped(self) -> int:
        """Count the records dropped from the fact table because of a null in a natural key."""
        return self.records_read - self.star.fact.count()


def table_folder(output: str, name: str) -> str:
    """Return the path of the named fact or dimension table in a stored star schema."""
    return join_path(output, f"{name}_details")


def run_folder(root: str, run_id: str) -> str:
    """Return the path of one run of a published star schema."""
    return join_path(root, "runs", run_id)


def open_publication_journal(spark: SparkSession, root: str) -> Journal:
    """Open the journal that records which run is currently published."""
    return Journal(spark, join_path(root, "published"))


def write_star_marker(spark: SparkSession, folder: str, *, complete: bool) -> None:
    write_text(spark, join_path(folder, _MARK), _COMPLETE if complete else "incomplete")


def is_marked_complete(spark: SparkSession, folder: str) -> bool:
    marker_path = join_path(folder, _MARK)
    return exists(spark, marker_path) and read_text(spark, marker_path) == _COMPLETE


def locate_star(spark: SparkSession, spec: StarSpec, path: str) -> str:
    """Resolve ``path``, a build folder or publication root, to a complete star schema's folder."""
    run_id = open_publication_journal(spark, path).latest().get("run_id")
    folder = path if run_id is None else run_folder(path, run_id)
    tables_complete = (
        is_complete(spark, table_folder(folder, name)) for name in spec.table_names
    )
    if not (is_marked_complete(spark, folder) and all(tables_complete)):
        raise IncompleteStarError(f"there is no complete star in {folder}")
    return folder


def write_dimensions(
    source_df: DataFrame, dimensions: Iterable[Dimension], output: str
) -> Members:
    """Build and write the dimensions concurrently, and return the written tables.

    Small dimensions share one scan of ``source_df``; every other dimension scans it separately.
    """
    dimensions = tuple(dimensions)
    small_dims = tuple(dimension for dimension in dimensions if dimension.small)
    groups = {
        dimension: small_dims if dimension.small else (dimension,)
        for dimension in dimensions
    }

    def write_group(group: tuple[Dimension, ...]) -> Members:
        return {
            dimension: _write(dimension_df, table_folder(output, dimension.name))
            for dimension, dimension_df in build_dimensions(source_df, group).items()
        }

    with scratch_scope():
        tables_by_group = concurrently(
            source_df.sparkSession, write_group, dict.fromkeys(groups.values())
        )
    return {
        dimension: tables_by_group[group][dimension]
        for dimension, group in groups.items()
    }


def write_fact(
    source_df: DataFrame,
    spec: StarSpec,
    members: Members,
    output: str,
    count: int | None = None,
) -> DataFrame:
    """Write the fact table with foreign keys to ``members``, and return the written table."""
    with scratch_scope():
        fact_df = build_fact(source_df, spec, members, count)
        return _write(fact_df, table_folder(output, spec.fact_name))


def write_star(
    source_df: DataFrame, spec: StarSpec, output: str, count: int | None = None
) -> Star:
    """Write a star schema from ``source_df``, overwriting its folders, and return it as written.

    Foreign keys are looked up in the written dimensions, which keeps the fact table consistent
    with them. ``source_df`` is read several times; materialize it with ``spool`` first if it is
    expensive to compute or may change. Passing its row ``count`` saves a scan.
    """
    spec.check_source(source_df)
    write_star_marker(source_df.sparkSession, output, complete=False)
    members = write_dimensions(source_df, spec.dimensions, output)
    fact_df = write_fact(source_df, spec, members, output, count)
    write_star_marker(source_df.sparkSession, output, complete=True)
    return Star(fact_df, members)


def build_star_from_csv(
    spark: SparkSession,
    input_path: str,
    output: str,
    schema: StructType,
    spec: StarSpec,
    **read_options: object,
) -> CsvBuildResult:
    """Write a star schema from CSV files. They are parsed once; all later passes read Parquet.

    ``read_options`` are forwarded to ``read_delimited``.
    """
    with scratch_scope():
        landing_folder = new_scratch_folder(spark, "records")
        records_df, count = land_records(
            spark, input_path, schema, landing_folder, **read_options
        )
        return CsvBuildResult(write_star(records_df, spec, output, count), count)


def read_dimensions(spark: SparkSession, spec: StarSpec, output: str) -> Members:
    return {
        dimension: read_table(spark, table_folder(output, dimension.name))
        for dimension in spec.dimensions
    }


def read_star(spark: SparkSession, spec: StarSpec, path: str) -> Star:
    """Read the star schema stored or published at ``path``, raising if it is incomplete."""
    folder = locate_star(spark, spec, path)
    fact_df = read_table(spark, table_folder(folder, spec.fact_name))
    return Star(fact_df, read_dimensions(spark, spec, folder))


def _write(df: DataFrame, folder: str) -> DataFrame:
    written_df = write_table(df, folder)
    log.info("Wrote %s", folder)
    return written_df
