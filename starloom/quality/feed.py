"""Change feed checks for duplicates, late arrivals and invalid state transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    trunc,
    when,
)

from starloom.operators.joins import union_all
from starloom.operators.timeline import PreviousNonNull, Timeline
from starloom.registry import ADD, CHANGE_ORDER, REMOVE


def summarize_feed_health(changes_df: DataFrame) -> DataFrame:
    """Summarize delivered rows, distinct changes and lateness per publication month.

    The metrics show how long a daily window must stay open before late arrivals become rare.
    """
    published_at = col("published_at")
    changed_at = col("changed_at")
    published_date = published_at.cast("date")
    changed_date = changed_at.cast("date")
    return (
        changes_df.groupBy("change_id", "changed_at", "published_at")
        .count()
        .groupBy(trunc(published_date, "month").alias("month_start"))
        .agg(
            F.sum("count").alias("delivered_rows"),
            count("*").alias("changes"),
            count_if(col("count") > 1).alias("repeated_changes"),
            count_if(published_at < changed_at).alias("early_changes"),
            count_if(published_at > changed_at + timedelta(days=1)).alias(
                "over_a_day_late"
            ),
            count_if(published_at > changed_at + timedelta(days=7)).alias(
                "over_a_week_late"
            ),
            F.max(datediff(published_date, changed_date)).alias("most_days_late"),
        )
    )


def find_unexpected_changes(extract_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the deduplicated changes that conflict with their vehicle's previous state.

    The problem column is already_registered for an unexpected add, and never_registered or
    already_removed for any other unexpected change. Each extract row counts as an add preceding
    all changes, and unexpected changes still update the vehicle's state.
    """
    events_df = union_all(
        [
            changes_df.select("change_id", "vehicle_id", "change_kind", "changed_at"),
            extract_df.select("vehicle_id", lit(ADD).alias("change_kind")),
        ]
    ).where(isnotnull("vehicle_id"))
    timeline = Timeline.of(events_df, ["vehicle_id"], CHANGE_ORDER).scan(
        previous_kind=PreviousNonNull(col("change_kind")),
        previous_id=PreviousNonNull(col("change_id")),
    )
    previous_kind = col("previous_kind")
    problem = (
        when(
            col("change_kind") == ADD,
            when(previous_kind != REMOVE, "already_registered"),
        )
        .when(previous_kind.isNull(), "never_registered")
        .when(previous_kind == REMOVE, "already_removed")
    )
    is_first_occurrence = ~col("change_id").eqNullSafe(col("previous_id"))
    classified_df = (
        timeline.rows()
        .where(is_first_occurrence)
        .select(*events_df.columns, problem.alias("problem"))
    )
    return classified_df.where(isnotnull("problem"))
