"""Greedy maximum-coverage selection of charging sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, desc, struct

from starloom.session import create_local_dataframe
from starloom.spatial.grid import with_neighbours

# Selecting a site can lower the scores of candidates up to two cells away, including its own.
_CANDIDATES_AFFECTED = 5 * 5


def choose_sites(cells: DataFrame, count: int) -> DataFrame:
    """Select up to ``count`` sites from ``count_vehicles_per_cell``, each serving its 3x3 neighbourhood.

    Ties are broken by the smallest cell_x, then cell_y. Spark ranks all candidates once, and only
    the top 25 * (count - 1) + 1 are collected. Earlier selections affect at most 25 * (count - 1) of
    them, so at least one keeps its initial score and outranks every uncollected candidate. The
    result is therefore the same as a greedy selection over all candidates.
    """
    top_candidates = _rank_candidates(cells).take(
        _CANDIDATES_AFFECTED * max(count - 1, 0) + 1
    )
    unserved = {
        (x, y): vehicles
        for candidate in top_candidates
        for x, y, vehicles in candidate.reach
    }

    def marginal_gain(candidate: Row) -> int:
        return sum(unserved[x, y] for x, y, _ in candidate.reach)

    sites, total_served = [], 0
    while len(sites) < count and any(unserved.values()):
        best = min(
            top_candidates,
            key=lambda row: (-marginal_gain(row), row.near_x, row.near_y),
        )
        total_served += marginal_gain(best)
        sites.append(
            (
                len(sites) + 1,
                best.near_x,
                best.near_y,
                marginal_gain(best),
                total_served,
            )
        )
        unserved |= {(x, y): 0 for x, y, _ in best.reach}
    return create_local_dataframe(
        cells.sparkSession,
        sites,
        "site_no int, cell_x int, cell_y int, new_vehicles bigint, served_vehicles bigint",
    )


def _rank_candidates(cells: DataFrame) -> DataFrame:
    """Return each occupied cell with the up to nine cells it covers, by descending vehicle total."""
    is_centre_cell = (col("near_x") == col("cell_x")) & (col("near_y") == col("cell_y"))
    return (
        with_neighbours(cells)
        .groupBy("near_x", "near_y")
        .agg(
            bool_or(is_centre_cell).alias("occupied"),
            F.sum("vehicles").alias("score"),
            collect_list(struct("cell_x", "cell_y", "vehicles")).alias("reach"),
        )
        .where("occupied")
        .orderBy(desc("score"), "near_x", "near_y")
    )
