"""Load staged files into a declared table, with three error modes for failed conversions."""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull
from pyspark.sql.types import StructType

from starloom.operators.joins import union_all
from starloom.session import concurrently, create_local_dataframe
from starloom.sources.scratch import scratch_scope, spool
from starloom.sources.stage import Stage, read_stage
from starloom.warehouse.catalog import TableSpec, Warehouse, quoted
from starloom.warehouse.matching import match_columns

log = logging.getLogger(__name__)

Renames = Mapping[str, str] | None

ERROR_MODES = ("null", "reject", "abort")


class LoadReport(NamedTuple):
    """The result of one load attempt. ``status`` is loaded, aborted or skipped."""

    table_name: str
    rows_staged: int
    rows_failing: int
    status: str
    rows_loaded: int
    first_bad_value: str | None


class StagedRows:
    """Staged DataFrames, one per file layout, mapped to a target schema."""

    def __init__(
        self,
        layout_dfs: Iterable[DataFrame],
        target_schema: StructType,
        renames: Renames = None,
    ):
        self._layouts = [
            (df, match_columns(df.schema, target_schema, renames)) for df in layout_dfs
        ]

    def converted(self) -> DataFrame:
        """Return all rows in the target schema, plus ``_failure`` (see ``ColumnMapping``)."""
        return union_all(
            df.select(*mapping.columns, mapping.failure.alias("_failure"))
            for df, mapping in self._layouts
        )

    def rejected(self) -> DataFrame:
        """Return the raw rows that fail conversion, with failing_column and failing_value.

        Columns whose type differs between files are cast to string.
        """
        types_by_column = defaultdict(set)
        for df, _ in self._layouts:
            for name, dtype in df.dtypes:
                types_by_column[name.lower()].add(dtype)

        def to_common_type(name: str) -> Column:
            column = col(quoted(name))
            return (
                column
                if len(types_by_column[name.lower()]) == 1
                else column.cast("string")
            )

        return union_all(
            df.withColumn("_failure", mapping.failure)
            .where(isnotnull("_failure"))
            .select(*map(to_common_type, df.columns), "_failure.*")
            for df, mapping in self._layouts
        )


def load(
    warehouse: Warehouse,
    table: TableSpec,
    stage: Stage,
    on_error: str = "null",
    renames: Renames = None,
    *,
    append: bool = False,
) -> LoadReport:
    """Recreate the table from the stage, or ``append`` only the files not yet loaded.

    ``on_error`` controls how failed conversions are handled. ``"null"`` loads the value as null.
    ``"reject"`` writes the row to ``<table>_rejects`` instead. ``"abort"`` loads no rows, leaving
    the table empty, or unchanged when appending. Files are identified by path, size and timestamp.
    """
    validate_error_mode(on_error)
    spark = warehouse.spark
    with scratch_scope():
        files_df = stage.files(spark)
        if append:
            warehouse.ensure_table(table)
            loaded_files_df = warehouse.loaded_files(table.name)
            files_df = spool(
                files_df.join(loaded_files_df, files_df.columns, "left_anti")
            )
        if append and files_df.isEmpty():
            report = LoadReport(table.name, 0, 0, "skipped", 0, None)
        else:
            layout_dfs = read_stage(spark, stage, files_df if append else None)
            layout_dfs = layout_dfs or [create_local_dataframe(spark, [], table.schema)]
            staged = StagedRows(layout_dfs, table.schema, renames)
            report = _load_staged_rows(
                warehouse, table, staged, files_df, on_error, append
            )
    log.log(
        logging.WARNING if report.rows_failing else logging.INFO,
        "%s: %s",
        stage.path,
        report,
    )
    return report


def validate_error_mode(on_error: str) -> None:
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")


def load_table(
    warehouse: Warehouse,
    table: TableSpec,
    stage: Stage,
    renames: Renames = None,
    **options: bool,
) -> DataFrame:
    """Load and return the table, replacing values that fail conversion with null."""
    load(warehouse, table, stage, "null", renames, **options)
    return warehouse.table(table.name)


def load_with_rejects(
    warehouse: Warehouse,
    table: TableSpec,
    stage: Stage,
    renames: Renames = None,
    **options: bool,
) -> DataFrame:
    """Load and return the table, writing rows that fail conversion to a rejects table."""
    load(warehouse, table, stage, "reject", renames, **options)
    return warehouse.table(table.name)


def load_or_abort(
    warehouse: Warehouse,
    table: TableSpec,
    stage: Stage,
    renames: Renames = None,
    **options: bool,
) -> DataFrame:
    """Load all rows, or none if any conversion fails, and return a single-row report."""
    return build_report_df(
        warehouse.spark, [load(warehouse, table, stage, "abort", renames, **options)]
    )


def load_tables(
    warehouse: Warehouse,
    stages: Mapping[TableSpec, Stage],
    on_error: str = "null",
    renames: Mapping[TableSpec, Renames] | None = None,
) -> dict[TableSpec, LoadReport]:
    """Recreate several tables concurrently, each from its stage."""
    renames = renames or {}
    return concurrently(
        warehouse.spark,
        lambda table: load(
            warehouse, table, stages[table], on_error, renames.get(table)
        ),
        stages,
    )


def build_report_df(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    return create_local_dataframe(
        spark,
        reports,
        "table_name string, rows_staged bigint, rows_failing bigint, status string,"
        " rows_loaded bigint, first_bad_value string",
    )


def _load_staged_rows(
    warehouse: Warehouse,
    table: TableSpec,
    staged: StagedRows,
    files_df: DataFrame,
    on_error: str,
    append: bool,
) -> LoadReport:
    """Validate the staged rows and write them according to ``on_error``.

    Validation reads only the columns whose type changes. In "null" mode, it runs concurrently
    with the write.
    """
    df, write = staged.converted(), (
        warehouse.append if append else warehouse.replace_table
    )
    validation_df = df.agg(
        count("*"), count("_failure"), F.min("_failure.failing_value")
    )
    if on_error == "null":
        actions = [
            validation_df.first,
            lambda: write(table, df.drop("_failure"), files_df),
        ]
        (row_count, failed_count, first_bad), _ = concurrently(
            warehouse.spark, call, actions
        ).values()
        return LoadReport(
            table.name, row_count, failed_count, "loaded", row_count, first_bad
        )
    row_count, failed_count, first_bad = validation_df.first()
    if on_error == "abort" and failed_count:
        if not append:
            write(table, create_local_dataframe(warehouse.spark, [], table.schema))
        return LoadReport(table.name, row_count, failed_count, "aborted", 0, first_bad)
    if on_error == "reject":
        rejected_df = staged.rejected()
        write(
            _prepare_rejects_table(warehouse, table, rejected_df.schema, append),
            rejected_df,
        )
        df = df.where(isnull("_failure"))
    write(table, df.drop("_failure"), files_df)
    return LoadReport(
        table.name,
        row_count,
        failed_count,
        "loaded",
        row_count - failed_count,
        first_bad,
    )


def _prepare_rejects_table(
    warehouse: Warehouse, table: TableSpec, schema: StructType, append: bool
) -> TableSpec:
    """Return the spec of the table to write rejected rows to.

    Rejects keep their staged schema, so an appended batch with an incompatible schema goes to a
    separate table, suffixed with a hash of that schema.
    """
    default_spec = TableSpec(f"{table.name}_rejects", schema)
    if not append or warehouse.accepts(default_spec):
        return default_spec
    return TableSpec(
        f"{default_spec.name}_{zlib.crc32(schema.simpleString().encode()):08x}", schema
    )
