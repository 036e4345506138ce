"""Incrementally update a star schema from the change feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.facts import flatten
from starloom.registry import REMOVE, VEHICLE_STAR, select_feed_schema
from starloom.sources.versioned import Table
from starloom.streaming.feed import FeedJob
from starloom.upkeep.growing import IncrementalStar

CHANGE_STAR = replace(VEHICLE_STAR, fact_name="change", row_id=None, row_order=())

_COLUMNS = ("change_id", "vin_number", "vehicle_id", *CHANGE_STAR.key_columns)


class StarUpdater(FeedJob):
    """Appends a fact row for each add or update with non-null natural keys.

    New dimension members are assigned the next surrogate keys.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.star = IncrementalStar(
            spark, root, CHANGE_STAR, select_feed_schema(*_COLUMNS), "change_id"
        )

    def select(self, changes: DataFrame) -> DataFrame:
        return changes.where(col("change_kind") != REMOVE).select(*_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.star.append(batch)

    def read(self) -> DataFrame:
        denormalized = flatten(self.star.read(), "inner", keep_ids=True)
        return denormalized.select(*_COLUMNS, *CHANGE_STAR.id_columns)

    def tables(self) -> list[Table]:
        return self.star.tables()
