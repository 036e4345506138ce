"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Each vector is stored in its nearest centroid's
posting list, and boundary vectors are replicated to a few more. A query traverses the centroid
graph and probes only the lists within a ratio of the nearest centroid's distance. Spark cogroups
queries and lists in blocks of bounded size. Short lists share a block, while oversized or
frequently probed lists are split across tasks to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from starloom.functions.rows import nested_literal
from starloom.llm.batches import batch_function, sizes_to_offsets
from starloom.llm.centroids import CentroidGraph, squared_distances
from starloom.llm.runtime import materialize
from starloom.operators.joins import lookup_join

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_LIST = 4
_ROUNDING_TOLERANCE = 1e-11

# Row indices of a set of queries and of the stored vectors to compare them with.
_CandidateBlock = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    The index has about sqrt(n) posting lists. Centroids are fitted on at most ``sample_size``
    vectors, which also bounds the number of lists and the data collected on one node. A vector is
    stored in at most ``max_replicas`` lists, within ``closure_ratio`` of the nearest. The pruning
    ratio is calibrated so that ``calibration_queries`` sampled vectors reach ``target_recall`` on
    their true top ``calibration_neighbours`` across all rows. A query probes at least ``min_lists``
    lists. A task compares about ``block_rows`` queries with as many vectors at a time.
    """

    sample_size: int = 65_536
    max_replicas: int = 4
    closure_ratio: float = 1.05
    target_recall: float = 0.98
    calibration_queries: int = 256
    calibration_neighbours: int = 10
    min_lists: int = 8
    block_rows: int = 1024


@dataclass(frozen=True)
class VectorIndex:
    """ANN index. ``postings`` holds each ``vec_id`` and ``vector`` once, with its ``lists``."""

    postings: DataFrame
    graph: CentroidGraph
    pruning_ratio: float
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: IndexSettings = IndexSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Build an index over all valid rows, reading only the id and vector columns.

        A row is skipped if its id is null, or its vector is null, all zeros, has a null or
        non-finite component, or differs from the most common dimension. The input may be empty.
        """
        vectors = _select_valid_vectors(df, id_column, vector_column)
        dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimension, count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.where(size("vector") == dimension)
        sample = _sample(vectors, count, settings.sample_size)
        num_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLES_PER_LIST))
        graph = CentroidGraph.fit(
            _to_matrix(sample["vector"]) if count else np.zeros((1, 1)), num_lists
        )

        def assign_lists(vectors: pa.Array) -> list[np.ndarray]:
            return graph.assign(
                _to_matrix(vectors), settings.closure_ratio, settings.max_replicas
            )

        postings = _materialize_list_assignments(vectors, assign_lists)
        return cls(
            postings, graph, _calibrate(postings, graph, sample, settings), settings
        )

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate nearest neighbours of each query.

        Output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. The score
        is the exact distance in double precision, with ties broken by the smaller id. A query never
        matches its own id, and invalid queries return no rows. Duplicate ids on either side are
        deduplicated, keeping the smallest distance.
        """
        graph = self.graph
        ratio = self.pruning_ratio
        settings = self.settings

        def select_probe_lists(vectors: pa.Array) -> list[np.ndarray]:
            return [
                graph.search(query, ratio, settings.min_lists)
                for query in _to_matrix(vectors)
            ]

        def scan_block(query_block: pa.Table, stored_block: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(
                query_block,
                stored_block,
                neighbours,
                _candidate_blocks_by_list(query_block, stored_block),
            )

        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        valid_queries = valid_queries.where(size("vector") == graph.centroids.shape[1])
        probes = _materialize_list_assignments(valid_queries, select_probe_lists)
        query_groups, stored_groups = _group_into_blocks(
            probes, self.postings, settings.block_rows
        )
        candidates = query_groups.cogroup(stored_groups).applyInArrow(
            scan_block, _NEIGHBOUR_SCHEMA
        )
        return _rank_top_k(candidates, neighbours)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    vectors = df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.where(isnotnull("vec_id") & forall("vector", is_finite) & is_nonzero)


def _materialize_list_assignments(
    vectors: DataFrame, assign_lists: Callable[[pa.Array], list[np.ndarray]]
) -> DataFrame:
    """Add the sorted ``lists`` and a ``row`` id that spreads even identical rows across blocks."""
    list_ids = sort_array(batch_function(assign_lists, "array<int>")("vector"))
    return materialize(
        vectors.withColumns({"lists": list_ids, "row": monotonically_increasing_id()})
    )


def _sample(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect the ``sample_size`` lowest-hash rows, prefiltering to reduce each task's output."""
    row_hash = xxhash64("vec_id", "vector")
    modulus = max(1, row_count // (2 * sample_size))
    sample = (
        vectors.where(pmod(row_hash, modulus) == 0)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    return sample if len(sample) else vectors.limit(1).toArrow()


def _calibrate(
    postings: DataFrame, graph: CentroidGraph, sample: pa.Table, settings: IndexSettings
) -> float:
    """Return the smallest pruning ratio at which the sampled queries reach the target recall."""
    queries = sample.take(np.arange(min(len(sample), settings.calibration_queries)))

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
            nearest = _find_nearest_neighbours(
                queries, batch, settings.calibration_neighbours, all_pairs
            )
            yield from nearest.to_batches()

    nearest = _rank_top_k(
        postings.mapInArrow(search_brute_force, _NEIGHBOUR_SCHEMA),
        settings.calibration_neighbours,
    )
    ground_truth = lookup_join(
        postings.drop("vector"), materialize(nearest), ["vec_id"]
    )
    ground_truth = (
        ground_truth.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
    )
    if not ground_truth:
        return 1.0
    distances = np.sqrt(
        squared_distances(_to_matrix(queries["vector"]), graph.centroids)
    )
    nearest_distances = np.sort(distances, axis=1)[:, : settings.min_lists]
    ratios = distances / np.maximum(
        nearest_distances[:, :1], 1e-6 * nearest_distances[:, -1:] + 1e-300
    )
    ratios[distances <= nearest_distances[:, -1:]] = 1
    ratios_by_query = dict(zip(queries["vec_id"].to_pylist(), ratios))
    required_ratios = [
        ratios_by_query[query_id][list_ids].min()
        for query_id, _, list_ids in ground_truth
    ]
    return float(
        np.quantile(required_ratios, settings.target_recall, method="higher")
    ) * (1 + 1e-9)


def _group_into_blocks(
    queries: DataFrame, postings: DataFrame, block_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group both sides so that each query block is paired with every vector block in its bundle.

    A bundle is one long posting list or several adjacent short ones. A query is sent once per
    bundle, with the ``lists`` it probes there, and gets one partial result from each block.
    """
    exploded_bundles = inline(
        _split_into_bundles(col("lists"), _bundle_numbers(postings, block_rows))
    )
    sides = {
        side: df.select("row", "vec_id", "vector", exploded_bundles)
        for side, df in (("query", queries), ("stored", postings))
    }
    num_blocks = greatest(F.round(F.count("*") / block_rows).cast("long"), lit(1))
    query_block_counts, stored_block_counts = (
        sides[side].groupBy("bundle").agg(num_blocks.alias(f"{side}_blocks"))
        for side in sides
    )
    block_counts = materialize(query_block_counts.join(stored_block_counts, "bundle"))

    def replicate_and_group(side: str, other: str) -> GroupedData:
        block_id = pmod(xxhash64("row"), col(f"{side}_blocks"))
        other_block_ids = explode(sequence(lit(0), col(f"{other}_blocks") - 1))
        df = lookup_join(sides[side], block_counts, ["bundle"]).withColumn(
            f"{side}_block", block_id
        )
        keys = ["bundle", "query_block", "stored_block"]
        replicated = df.withColumn(f"{other}_block", other_block_ids)
        return replicated.select(*keys, "vec_id", "vector", "lists").groupBy(keys)

    return replicate_and_group("query", "stored"), replicate_and_group(
        "stored", "query"
    )


def _bundle_numbers(postings: DataFrame, block_rows: int) -> Column:
    """Return an array literal that maps each posting list id to its bundle id."""
    sizes = dict(
        postings.select(explode("lists").alias("n")).groupBy("n").count().collect()
    )
    offsets = sizes_to_offsets(
        np.array([sizes.get(n, 0) for n in range(max(sizes, default=0))], int)
    )
    return nested_literal((offsets // block_rows).tolist(), "array<int>")


def _split_into_bundles(list_ids: Column, bundle_ids: Column) -> Column:
    """Group ascending posting list ids into structs of a ``bundle`` and its ``lists``."""

    def get_bundle_id(index: Column) -> Column:
        return get(bundle_ids, get(list_ids, index))

    def build_bundle(start: Column, end: Column) -> Column:
        bundle_lists = F.slice(
            list_ids, start + 1, coalesce(end, size(list_ids)) - start
        )
        return struct(get_bundle_id(start).alias("bundle"), bundle_lists.alias("lists"))

    indices = transform(list_ids, lambda _, i: i)
    starts = F.filter(
        indices, lambda i: ~get_bundle_id(i).eqNullSafe(get_bundle_id(i - 1))
    )
    return zip_with(starts, F.slice(starts, 2, size(list_ids)), build_bundle)


def _candidate_blocks_by_list(
    queries: pa.Table, stored: pa.Table
) -> Iterator[_CandidateBlock]:
    (query_lists, query_indices), (stored_lists, stored_indices) = (
        (pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy())
        for lists in (queries["lists"], stored["lists"])
    )
    return (
        (query_indices[query_lists == n], stored_indices[stored_lists == n])
        for n in np.intersect1d(query_lists, stored_lists)
    )


def _find_nearest_neighbours(
    queries: pa.Table,
    stored: pa.Table | pa.RecordBatch,
    k: int,
    candidate_blocks: Iterable[_CandidateBlock],
) -> pa.Table:
    """Select candidates by matrix product, allowing for rounding, then rerank by exact distance."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(stored):
        query_vectors = _to_matrix(queries["vector"])
        vectors = _to_matrix(stored["vector"])
        ids = stored["vec_id"].to_numpy()
        max_squared_norm = np.square(vectors).sum(axis=1).max()
        estimates = np.full((len(query_vectors), len(vectors)), np.inf)
        for query_indices, stored_indices in candidate_blocks:
            estimates[np.ix_(query_indices, stored_indices)] = squared_distances(
                query_vectors[query_indices], vectors[stored_indices]
            )
        cutoff_index = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        thresholds = np.partition(estimates, cutoff_index, axis=1)[:, cutoff_index]
        thresholds += _ROUNDING_TOLERANCE * (
            max_squared_norm + np.square(query_vectors).sum(axis=1)
        )
        candidate_masks = (estimates <= thresholds[:, None]) & (estimates < np.inf)
        for query_id, query_vector, mask in zip(
            queries["vec_id"].to_pylist(), query_vectors, candidate_masks
        ):
            indices = np.flatnonzero(mask & (ids != query_id))
            scores = np.sqrt(np.square(vectors[indices] - query_vector).sum(axis=1))
            order = np.lexsort((ids[indices], scores))
            top_k = order[
                np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = deduplicated.withColumn("rank", row_number().over(window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)
