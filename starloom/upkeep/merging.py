"""Merge the change feed into a persisted extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from starloom.operators.joins import lookup_join
from starloom.operators.selection import last_per_key
from starloom.registry import CHANGE_ORDER, EXTRACT_COLUMNS, REMOVE, select_feed_schema
from starloom.sources.scratch import scratch_scope, spool
from starloom.sources.versioned import UpsertTable

_CHANGE_COLUMNS = (*CHANGE_ORDER, "change_kind")
_STORED_SCHEMA = select_feed_schema(*EXTRACT_COLUMNS, *_CHANGE_COLUMNS)


class MergedExtract:
    """An extract in which each changed vehicle's rows are replaced by its latest change.

    The table retains that change's timestamp and keeps tombstones for removed vehicles, so merges
    are idempotent and independent of order and batching. Each merge writes only its latest change
    per vehicle. The extract is rewritten when these deltas reach its size, or after 100 merges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _STORED_SCHEMA, _get_latest_changes, overlay=_apply_changes
        )

    def reset(self, extract: DataFrame) -> None:
        """Replace the table's contents with a full extract."""
        self._table.reset(
            extract.withColumns(dict.fromkeys(_CHANGE_COLUMNS, lit(None)))
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes that have a non-null ``vehicle_id``."""
        with scratch_scope():
            self._table.upsert(
                changes.where(isnotnull("vehicle_id")).select(_STORED_SCHEMA.names)
            )

    def read(self) -> DataFrame:
        """Return the registered vehicles with their ``last_change_id`` (null if unchanged)."""
        active = self._table.read().where(~col("change_kind").eqNullSafe(REMOVE))
        return active.select(*EXTRACT_COLUMNS, col("change_id").alias("last_change_id"))

    def retire(self) -> list[str]:
        """Delete superseded folders written by this instance; return the other superseded paths."""
        return self._table.retire()


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["vehicle_id"], CHANGE_ORDER)


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per vehicle, preserving all other rows, including duplicates."""
    latest_changes = spool(
        _get_latest_changes(stored.where(isnotnull("change_id")).unionByName(changes))
    )
    unchanged = lookup_join(
        stored, latest_changes.select("vehicle_id"), ["vehicle_id"], "left_anti"
    )
    return unchanged.unionByName(latest_changes)
