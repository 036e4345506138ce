"""An append-only archive of the raw change feed, with small-file compaction."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, to_date, trunc

from starloom.registry import CHANGE_FEED_SCHEMA, select_feed_schema
from starloom.session import create_local_dataframe
from starloom.sources.parquet import write_table
from starloom.sources.scratch import new_scratch_folder, scratch_scope
from starloom.sources.versioned import TARGET_FILE_BYTES, AppendTable

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = select_feed_schema(*CHANGE_FEED_SCHEMA.names).add(
    "change_month", "date"
)


class ChangeArchive:
    """Stores all delivered changes, including duplicates, partitioned by event-time month.

    Late-arriving changes cause each delivery to write small files to several partitions. Use
    ``compact`` to merge them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, _ARCHIVE_SCHEMA, partition_by="change_month"
        )

    def append(self, delivery: DataFrame, version: int | None = None) -> None:
        self.table.append(
            delivery.withColumn("change_month", _truncate_to_month("changed_at")),
            version,
        )

    def append_by_month(self, changes: DataFrame) -> None:
        """Backfill ``changes`` as one delivery per publication month, in chronological order.

        The input is partitioned once up front so that each append scans only its own rows.
        """
        with scratch_scope():
            staging_path = new_scratch_folder(changes.sparkSession, "deliveries")
            with_delivery = changes.withColumn(
                "delivery", _truncate_to_month("published_at")
            )
            partitioned = write_table(with_delivery, staging_path, ["delivery"])
            for (month,) in sorted(partitioned.select("delivery").distinct().collect()):
                self.append(partitioned.where(col("delivery") == month))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact small files, clean up superseded ones, and return per-month statistics."""
        sizes_before = self.table.file_sizes()
        log.info(
            "Compacted %d partitions of %s",
            self.table.compact(target_bytes),
            self.table.path,
        )
        for folder in self.table.retire():
            log.info(
                "Superseded, but left in place since an earlier run wrote it: %s",
                folder,
            )

        by_month = self.table.read().groupBy("change_month")
        row_stats = by_month.agg(
            count("*").alias("row_count"),
            count_distinct("change_id").alias("changes"),
            count_distinct(_truncate_to_month("published_at")).alias("deliveries"),
        )
        file_stats = create_local_dataframe(
            self.table.spark,
            [
                (
                    partition.partition("=")[2],
                    len(sizes_before[partition]),
                    len(sizes),
                    sum(sizes),
                )
                for partition, sizes in self.table.file_sizes().items()
            ],
            "month string, files_before bigint, files_after bigint, bytes_after bigint",
        )
        return row_stats.join(file_stats, col("change_month") == to_date("month")).drop(
            "month"
        )


def _truncate_to_month(timestamp_column: str) -> Column:
    return trunc(col(timestamp_column).cast("date"), "month")
