"""Publish a star schema atomically, so readers never see a mix of tables from different runs."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Star, StarSpec
from starloom.plans.star_build import (
    is_marked_complete,
    write_star_marker,
    open_publication_journal,
    read_dimensions,
    read_star,
    run_folder,
    table_folder,
    write_dimensions,
    write_fact,
)
from starloom.sources.parquet import is_complete

log = logging.getLogger(__name__)


class StarPublisher:
    """Writes each run to its own folder under ``root`` and tracks the published run in a journal.

    A run is committed to the journal only after all its tables are written. Until then, readers
    see the previous run, whose files are never modified.
    """

    def __init__(self, spark: SparkSession, spec: StarSpec, root: str):
        self._spark = spark
        self._spec = spec
        self._root = root
        self._journal = open_publication_journal(spark, root)

    def published_run(self) -> str | None:
        return self._journal.latest().get("run_id")

    def read(self) -> Star:
        return read_star(self._spark, self._spec, self._root)

    def refresh(
        self, source_df: DataFrame, run_id: str, stop_after: int | None = None
    ) -> bool:
        """Write the run's missing tables, then publish it. Return whether the run is published.

        ``run_id`` identifies the source data, e.g. by extract date. Reusing an id after a failure
        or stop resumes that run, and passing an earlier run's id rolls back to it.
        ``stop_after`` limits how many tables this call writes, to fit a maintenance window or to
        test a restart.
        """
        spark = self._spark
        spec = self._spec
        folder = self._run_folder(run_id)
        spec.check_source(source_df)
        missing_tables = [
            name
            for name in spec.table_names
            if not is_complete(spark, table_folder(folder, name))
        ]
        tables_to_write = missing_tables[:stop_after]

        write_dimensions(
            source_df,
            [dim for dim in spec.dimensions if dim.name in tables_to_write],
            folder,
        )
        if spec.fact_name in tables_to_write:
            write_fact(source_df, spec, read_dimensions(spark, spec, folder), folder)
        if tables_to_write != missing_tables:
            log.info(
                "Stopped run %s before %s", run_id, missing_tables[len(tables_to_write)]
            )
            return False
        if not is_marked_complete(spark, folder):
            write_star_marker(spark, folder, complete=True)
        if self.published_run() != run_id:
            self._journal.record({"run_id": run_id})
            log.info("Published run %s", run_id)
        return True

    def _run_folder(self, run_id: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
        return run_folder(self._root, run_id)
