"""Build fact tables by replacing natural keys with surrogate keys, and denormalize them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.rows import any_null, null_count
from starloom.model import Dimension, NullKeys, Star, StarSpec
from starloom.operators.dimensions import build_dimension
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import total_order
from starloom.operators.slicing import number_stored_rows
from starloom.session import concurrently

Members = Mapping[Dimension, DataFrame]


def attach_dimension_ids(
    df: DataFrame, members: Members, how: str = "inner", null_keys: NullKeys = "drop"
) -> DataFrame:
    """Add each dimension's surrogate key. "inner" drops unmatched rows and "left" keeps them."""
    result_df = df
    for dimension, dimension_df in members.items():
        result_df = lookup_join(
            result_df,
            dimension_df.select(*dimension.columns, dimension.id_column),
            dimension.columns,
            how,
            null_safe=null_keys == "match",
            skewed_like=df,
        )
    return result_df


def swap_keys(
    df: DataFrame, members: Members, null_keys: NullKeys = "drop"
) -> DataFrame:
    """Replace natural keys with surrogate keys, dropping unmatched rows."""
    key_columns = [column for dimension in members for column in dimension.columns]
    return attach_dimension_ids(df, members, null_keys=null_keys).drop(*key_columns)


def resolve_members(df: DataFrame, members: Members) -> DataFrame:
    """Left join the surrogate keys and count each row's failed lookups in ``unresolved``."""
    id_columns = [dimension.id_column for dimension in members]
    return attach_dimension_ids(df, members, "left").withColumn(
        "unresolved", null_count(id_columns)
    )


def build_fact(
    source_df: DataFrame, spec: StarSpec, members: Members, row_count: int | None = None
) -> DataFrame:
    """Build the fact table from ``source_df`` and its dimensions from ``build_dimension``.

    Row ids are assigned before filtering, so gaps indicate dropped rows. Natural keys are replaced
    before that to keep their strings out of the sort. ``source_df`` must return the same rows on
    every read. Passing ``row_count`` saves a scan.
    """
    if spec.row_id is None:
        return swap_keys(source_df, members, spec.null_keys)
    sort_columns = total_order(spec.row_order, source_df.columns)

    def add_surrogate_keys(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn("_kept", ~any_null(spec.required_columns))
        return attach_dimension_ids(flagged_df, members, null_keys="match")

    id_sort_columns = _simplify_sort_columns(sort_columns, spec.dimensions)
    numbered_df = number_stored_rows(
        source_df,
        sort_columns,
        spec.row_id,
        count=row_count,
        slim=add_surrogate_keys,
        slim_order=id_sort_columns,
    )
    non_key_columns = [
        column for column in source_df.columns if column not in spec.key_columns
    ]
    return numbered_df.where("_kept").select(
        *total_order(non_key_columns, [spec.row_id]), *spec.id_columns
    )


def derive_star(source_df: DataFrame, spec: StarSpec) -> Star:
    """Build a star schema from ``source_df`` as DataFrames, without writing output tables.

    The fact table is recomputed on every action, so the source must not change while it is in use.
    """
    spec.check_source(source_df)
    members = concurrently(
        source_df.sparkSession,
        lambda dimension: build_dimension(source_df, dimension),
        spec.dimensions,
    )
    return Star(build_fact(source_df, spec, members), members)


def flatten(star: Star, how: str = "left", keep_ids: bool = False) -> DataFrame:
    """Join the fact table to its dimensions. "inner" drops rows with an unmatched foreign key."""
    flat_df = star.fact
    for dimension, dimension_df in star.members.items():
        flat_df = lookup_join(
            flat_df, dimension_df, [dimension.id_column], how, skewed_like=star.fact
        )
    return (
        flat_df
        if keep_ids
        else flat_df.drop(*(dimension.id_column for dimension in star.members))
    )


def _simplify_sort_columns(
    columns: Sequence[str], dimensions: Iterable[Dimension]
) -> list[str]:
    """Return a shorter list of sort columns that gives the same ordering as ``columns``.

    Surrogate keys increase with their natural keys. When a dimension's last sort columns are
    adjacent and in key order, they only break ties between rows that match on the rest of that
    key, so sorting by the surrogate key instead is equivalent.
    """
    sort_columns = list(columns)
    for dimension in dimensions:
        key = dimension.columns
        start = end = max(map(sort_columns.index, key))
        while (
            start > 0
            and sort_columns[start - 1] in key[: key.index(sort_columns[start])]
        ):
            start -= 1
        sort_columns[start : end + 1] = [dimension.id_column]
    return sort_columns
