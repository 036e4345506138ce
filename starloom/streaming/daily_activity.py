"""Daily change counts aggregated from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from starloom.operators.selection import deduplicate_new_rows
from starloom.registry import ADD, BIGINT, REMOVE, TEXT, UPDATE, schema_of
from starloom.sources.filesystem import join_path
from starloom.sources.versioned import AppendTable, Table, UpsertTable
from starloom.streaming.feed import FeedJob

_CHANGE_KINDS = {"adds": ADD, "updates": UPDATE, "removes": REMOVE}
_COUNT_COLUMNS = ("changes", *_CHANGE_KINDS)
_COUNTED_CHANGES_SCHEMA = schema_of(
    change_id=BIGINT, change_day=DateType(), state=TEXT, change_kind=TEXT
)
_DAILY_COUNTS_SCHEMA = schema_of(
    change_day=DateType(), state=TEXT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


class DailyActivity(FeedJob):
    """Counts each change exactly once by event date, even if it is duplicated or arrives late."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counted = AppendTable(
            spark, join_path(root, "counted"), _COUNTED_CHANGES_SCHEMA
        )
        self._days = UpsertTable(
            spark, join_path(root, "days"), _DAILY_COUNTS_SCHEMA, _sum_daily_counts
        )

    def select(self, changes: DataFrame) -> DataFrame:
        with_day = changes.withColumn("change_day", col("changed_at").cast("date"))
        return with_day.select(*_COUNTED_CHANGES_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_new_rows(
            batch, self._counted.read(before=batch_id), "change_id"
        )
        new_changes = self._counted.append(deduplicated, batch_id)
        indicators = {
            name: (col("change_kind") == kind).cast(BIGINT)
            for name, kind in _CHANGE_KINDS.items()
        }
        self._days.upsert(
            new_changes.withColumns({"changes": lit(1), **indicators}).to(
                _DAILY_COUNTS_SCHEMA
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._days.read().withColumn("net_change", col("adds") - col("removes"))

    def tables(self) -> list[Table]:
        return [self._counted, self._days]


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("change_day", "state").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
