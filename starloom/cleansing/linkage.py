"""Record linkage between two extracts for rows that can't be joined on vehicle_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.cleansing.standardizing import standardize_text
from starloom.functions.rows import any_null
from starloom.functions.text import normalize_text
from starloom.operators.joins import lookup_join, union_all
from starloom.registry import EXTRACT_COLUMNS, PLACEHOLDER_IDS
from starloom.sources.scratch import spool

# The match key of each rule, ordered from the strongest rule to the weakest.
MATCH_RULES = {
    "same_address": (
        "vin_number",
        "model_year",
        "census_tract_2020",
        "postal_code",
        "city",
    ),
    "same_tract": ("vin_number", "census_tract_2020"),
    "same_model_and_point": ("make", "model", "model_year", "vehicle_location"),
}

_MATCH_COLUMNS = sorted(
    {column for columns in MATCH_RULES.values() for column in columns}
)
_OUTPUT_COLUMNS = (
    "vehicle_id",
    "vin_number",
    "state",
    "county",
    "city",
    "census_tract_2020",
)


def link_records_without_id(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Link prior and current records of the same vehicle when one or both lack an id.

    A row is unmatched if its id is null, a placeholder, or absent from the other extract.
    ``MATCH_RULES`` are applied in order to standardised text. A rule links two unmatched rows only
    if their match key is unique on each side, which is checked by counting rather than generating
    pairs. Each row is therefore linked at most once, and ambiguous rows are left unlinked.
    """
    unmatched_df = _get_unmatched_rows(prior_df, current_df)
    link_dfs = []
    for rule, columns in MATCH_RULES.items():
        matches_df = spool(_find_unique_matches(unmatched_df, columns))
        link_dfs.append(
            matches_df.select(
                lit(rule).alias("rule"),
                *_prefixed_output_columns("prior"),
                *_prefixed_output_columns("current"),
            )
        )
        matched_rows_df = matches_df.select(
            explode(array("prior.row", "current.row")).alias("row")
        )
        unmatched_df = unmatched_df.join(matched_rows_df, "row", "left_anti")
    return union_all(link_dfs)


def _get_unmatched_rows(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return all linkable unmatched rows, plus enough other rows to detect ambiguous matches.

    Rows that have an id are selected by a semi join on it, to avoid shuffling the full records of
    the many rows that can't affect the result.
    """
    combined_df = union_all(
        extract_df.select(*EXTRACT_COLUMNS, lit(is_newer).alias("is_newer"))
        for extract_df, is_newer in ((prior_df, False), (current_df, True))
    )
    missing_id_df = spool(combined_df.where(~_has_id()))
    candidate_ids_df = _prune_candidate_ids(_candidate_ids(combined_df, missing_id_df))
    candidate_rows_df = lookup_join(
        combined_df, candidate_ids_df, ["vehicle_id"], "left_semi"
    )
    unmatched_df = union_all([missing_id_df, candidate_rows_df]).distinct()
    annotated_df = unmatched_df.withColumns(
        {"row": monotonically_increasing_id(), "identified": _has_id()}
    ).withColumn("record", struct("row", *_OUTPUT_COLUMNS))
    projected_df = annotated_df.select(
        "row", "record", "identified", "is_newer", *_MATCH_COLUMNS
    )
    return spool(standardize_text(projected_df, _MATCH_COLUMNS))


def _has_id() -> Column:
    return coalesce(
        ~normalize_text(col("vehicle_id")).isin(*PLACEHOLDER_IDS), lit(False)
    )


def _candidate_ids(df: DataFrame, missing_id_df: DataFrame) -> DataFrame:
    """Return ids found in only one extract that share a match key with a row that has no id.

    Rows with the same match key form a group, whose id is stored in a column named after the rule.
    ``scattered`` flags vehicle ids that span multiple groups under the same rule.
    """
    standardized_df = standardize_text(df, _MATCH_COLUMNS)
    standardized_missing_id_df = standardize_text(missing_id_df, _MATCH_COLUMNS)
    labeled_df = standardized_df
    for rule, columns in MATCH_RULES.items():
        groups_df = (
            standardized_missing_id_df.where(~any_null(columns))
            .select(*columns)
            .distinct()
        )
        groups_df = spool(groups_df.withColumn(rule, monotonically_increasing_id()))
        labeled_df = lookup_join(
            labeled_df, groups_df, columns, "left", skewed_like=standardized_df
        )
    ids_df = labeled_df.groupBy("vehicle_id").agg(
        (F.min("is_newer") != F.max("is_newer")).alias("in_both"),
        greatest(*(F.min(rule) != F.max(rule) for rule in MATCH_RULES)).alias(
            "scattered"
        ),
        *(F.min(column).alias(column) for column in ("is_newer", *MATCH_RULES)),
    )
    # As a separate predicate, the expensive id check would be pushed down and run on every row.
    is_candidate = when(~col("in_both") & coalesce(*MATCH_RULES).isNotNull(), _has_id())
    return spool(ids_df.where(is_candidate).drop("in_both"))


def _prune_candidate_ids(candidates_df: DataFrame) -> DataFrame:
    """Reduce ``candidates_df`` to a subset of ids that produces the same links.

    Two ids from one extract are enough to make a group ambiguous, unless an earlier rule has linked
    their rows. Each rule therefore adds up to two ids per group and extract from those not yet
    selected. All ``scattered`` ids are kept, because only one of their groups is known.
    """
    selected_df = candidates_df.where("scattered").select("vehicle_id")
    for rule in MATCH_RULES:
        remaining_df = lookup_join(
            candidates_df.where(isnotnull(rule)),
            selected_df,
            ["vehicle_id"],
            "left_anti",
        )
        min_max_ids = array_distinct(array(F.min("vehicle_id"), F.max("vehicle_id")))
        additional_df = remaining_df.groupBy(rule, "is_newer").agg(
            min_max_ids.alias("ids")
        )
        selected_df = union_all(
            [
                selected_df,
                spool(additional_df.select(explode("ids").alias("vehicle_id"))),
            ]
        )
    return selected_df


def _find_unique_matches(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    is_one_to_one = (count("*") == 2) & (count_if("is_newer") == 1)
    return (
        df.where(~any_null(columns))
        .groupBy(*columns)
        .agg(
            (is_one_to_one & ~bool_and("identified")).alias("is_link"),
            min_by("record", "is_newer").alias("prior"),
            max_by("record", "is_newer").alias("current"),
        )
        .where("is_link")
        .select("prior", "current")
    )


def _prefixed_output_columns(side: str) -> list[Column]:
    return [col(side)[column].alias(f"{side}_{column}") for column in _OUTPUT_COLUMNS]
