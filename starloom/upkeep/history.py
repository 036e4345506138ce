"""Build SCD Type 2 history and monthly snapshots, which a full refresh does not preserve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lead,
    struct,
    trunc,
    when,
)

from starloom.operators.joins import union_all
from starloom.operators.selection import last_per_key
from starloom.operators.timeline import (
    NextNonNull,
    PreviousNonNull,
    SumBefore,
    Timeline,
)
from starloom.registry import CHANGE_ORDER, REMOVE
from starloom.upkeep.comparison import deduplicate_by_key


def build_scd2_history(changes: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns``, with one row per vehicle and version.

    A removal closes the current version. Any other change opens a new one unless it repeats the
    current values. If a vehicle has several changes with the same timestamp, only the last is used.
    """
    is_registered = col("change_kind") != REMOVE
    changed_at = col("changed_at")
    status = struct(when(is_registered, struct(*tracked_columns)).alias("values"))
    events = changes.where(isnotnull("vehicle_id")).select(
        "vehicle_id", *CHANGE_ORDER, "change_kind", *tracked_columns
    )
    transitions = (
        Timeline.of(events, ["vehicle_id"], CHANGE_ORDER)
        .scan(next_moment=NextNonNull(changed_at))
        .where(~changed_at.eqNullSafe(col("next_moment")))
        .scan(previous_status=PreviousNonNull(status))
        .where(~status.eqNullSafe(col("previous_status")))
        .scan(
            earlier_periods=SumBefore(is_registered.cast("int")),
            valid_to=NextNonNull(changed_at),
        )
        .rows()
    )
    return transitions.where(is_registered).select(
        "vehicle_id",
        (col("earlier_periods") + 1).alias("version"),
        *tracked_columns,
        changed_at.alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def count_vehicles_at_month_end(
    extract: DataFrame, changes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count vehicles by ``group_columns`` at the end of each month that has a change in the feed.

    Changes are deduplicated to one row per vehicle and month, so window partition size is bounded
    by the number of months. Counts are pre-aggregated per validity interval before the intervals
    are exploded into months.
    """
    events = changes.where(isnotnull("vehicle_id")).select(
        "vehicle_id",
        trunc(col("changed_at").cast("date"), "month").alias("since"),
        *CHANGE_ORDER,
        "change_kind",
        *group_columns,
    )
    vehicle_versions = union_all(
        [
            deduplicate_by_key(extract, "vehicle_id", group_columns),
            last_per_key(events, ["vehicle_id", "since"], CHANGE_ORDER),
        ]
    )
    valid_until = lead("since").over(Window.partitionBy("vehicle_id").orderBy("since"))
    interval_counts = (
        vehicle_versions.withColumn("until", valid_until)
        .where(~col("change_kind").eqNullSafe(REMOVE))
        .groupBy(*group_columns, "since", "until")
        .count()
    )
    months = events.agg(collect_set("since")).scalar()
    month = col("month_start")
    return (
        interval_counts.withColumn("months", months)
        .withColumn("month_start", explode("months"))
        .where(isnull("since") | (col("since") <= month))
        .where(isnull("until") | (month < col("until")))
        .groupBy(month, *group_columns)
        .agg(F.sum("count").alias("vehicles"))
    )
