"""Compute charging hub catchment areas using k-means weighted by vehicle count."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, struct, transform

from starloom.functions.rows import nested_literal
from starloom.sources.scratch import spool

Position = tuple[float, float]

_POSITIONS_PER_PARTITION = 200_000


def assign_catchment_areas(
    points: DataFrame, hubs: int, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Assign each point from ``build_weighted_points`` to its nearest hub (hub_no, hub_x, hub_y).

    Distances are planar, in degrees. Every hub has at least one point and lies within ``tolerance``
    of its cluster's weighted centroid. With fewer distinct positions than ``hubs``, each position
    becomes a hub.
    """
    points = spool(points)
    positions = points.groupBy("x", "y").agg(F.sum("vehicles").alias("vehicles"))
    num_positions = positions.count()
    if num_positions <= hubs:
        centres = [(row.x, row.y) for row in positions.collect()]
    else:
        initial_centres = _fit_k_means(positions, num_positions, hubs, seed, tolerance)
        centres = _refine_centres(positions, initial_centres, hubs, tolerance)
    return points.withColumn("hub", _nearest_centre(sorted(centres))).select(
        "vehicle_location",
        "vehicles",
        (col("hub.index") + 1).alias("hub_no"),
        col("hub.centre")[0].alias("hub_x"),
        col("hub.centre")[1].alias("hub_y"),
    )


def _fit_k_means(
    positions: DataFrame, num_positions: int, hubs: int, seed: int, tolerance: float
) -> list[Position]:
    """Fit MLlib k-means and return the cluster centres.

    Initialization depends on partitioning and row order, so both are made deterministic first.
    """
    training_df = (
        positions.repartition(
            math.ceil(num_positions / _POSITIONS_PER_PARTITION), "x", "y"
        )
        .sortWithinPartitions("x", "y")
        .select(array_to_vector(array("x", "y")).alias("features"), "vehicles")
    )
    k_means = KMeans(
        k=hubs, seed=seed, weightCol="vehicles", tol=tolerance, maxIter=100
    )
    model = k_means.fit(training_df)
    # Round off floating-point noise that depends on the order in which partial sums are combined.
    return [tuple(centre.round(9).tolist()) for centre in model.clusterCenters()]


def _refine_centres(
    positions: DataFrame, centres: list[Position], hubs: int, tolerance: float
) -> list[Position]:
    """Iterate until the centres converge and no cluster is empty. MLlib guarantees neither.

    Empty clusters are reseeded at the positions with the highest weighted squared distance. Each
    iteration reduces the sum of squared distances, so the loop terminates, usually on the first pass.
    """
    while True:
        assigned = positions.withColumn("hub", _nearest_centre(centres))
        clusters = assigned.groupBy("hub.index").agg(_mean("x"), _mean("y")).collect()
        means = {index: (x, y) for index, x, y in sorted(clusters)}
        max_shift = max(
            math.dist(centres[index], mean) for index, mean in means.items()
        )
        if len(means) == hubs and max_shift <= tolerance:
            return centres
        centres = list(means.values())
        if len(centres) < hubs:
            cost = _nearest_centre(centres)["squared_distance"] * col("vehicles")
            highest_cost_rows = positions.orderBy(cost.desc(), "x", "y").take(
                hubs - len(centres)
            )
            centres += [(row.x, row.y) for row in highest_cost_rows]


def _nearest_centre(centres: list[Position]) -> Column:
    def build_candidate(centre: Column, index: Column) -> Column:
        dx = col("x") - centre[0]
        dy = col("y") - centre[1]
        squared_distance = (dx * dx + dy * dy).alias("squared_distance")
        return struct(squared_distance, index.alias("index"), centre.alias("centre"))

    return array_min(
        transform(nested_literal(centres, "array<array<double>>"), build_candidate)
    )


def _mean(axis: str) -> Column:
    """Return the vehicle-weighted mean of ``axis``. Decimals make the sum order-independent."""
    weighted_sum = F.sum(col(axis).cast("decimal(15, 12)") * col("vehicles"))
    return weighted_sum.cast("double") / F.sum("vehicles")
