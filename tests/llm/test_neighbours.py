import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starloom.llm import IndexSettings, VectorIndex, queries
from starloom.llm.centroids import CentroidGraph
from starloom.session import create_local_dataframe
from tests.llm.support import read_rows
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def recall(results_df, vectors, query_ids):
    """Validate ranks and scores, and return recall@10 against an exact search."""
    ids = list(vectors)
    points = np.array(list(vectors.values()), float)
    results_by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(query_ids)
    hits = 0
    for query_id, rows in results_by_query.items():
        distances = dict(
            zip(
                ids, np.linalg.norm(points - np.array(vectors[query_id], float), axis=1)
            )
        )
        del distances[query_id]
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=lambda v: (distances[v], v))[:10])
        )
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(dataset_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        recall(queries.nearest_neighbours(spark, dataset_dir), vectors, query_ids)
        >= 0.9
    )


def test_clustered_vectors_probe_few_lists_and_duplicates_are_searched_in_blocks(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(30, 16)), 60, axis=0) + 0.1 * rng.normal(
        size=(1800, 16)
    )
    points = np.vstack([points, np.repeat(points[:1], 900, axis=0)]).astype(np.float32)
    vectors = dict(enumerate(rng.permutation(points).tolist()))
    df = embeddings(spark, vectors.items())
    index = VectorIndex.build(df, IndexSettings(sample_size=600, block_rows=32))
    assert index.postings.count() == len(vectors)
    assert (
        recall(index.search(df.where("vec_id % 20 = 0")), vectors, range(0, 2700, 20))
        >= 0.95
    )
    probe_counts = [
        len(index.graph.search(point, index.pruning_ratio, 8)) for point in points[::50]
    ]
    assert np.mean(probe_counts) < len(index.graph.centroids) / 3


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroids():
    rng = np.random.default_rng(2)
    points = rng.uniform(size=(20_000, 6))
    graph = CentroidGraph.fit(points, 300)
    assignments = graph.assign(points, closure_ratio=1.1, replicas=4)
    assert (
        max(Counter(list_ids[0] for list_ids in assignments).values())
        < 2 * len(points) / 300
    )
    assert 1.1 < np.mean([len(list_ids) for list_ids in assignments]) < 3
    for point, list_ids in zip(points[:100], assignments):
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        assert (
            list_ids[0] == distances.argmin()
            and distances[list_ids].max() <= 1.1 * distances.min()
        )
        expected_ids = np.flatnonzero(distances <= 1.4 * distances.min())
        assert sorted(graph.search(point, 1.4, min_lists=1)) == expected_ids.tolist()


def test_handles_invalid_vectors_ties_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    df = df.withColumns({name: lit("old") for name in ("vector", "lists", "score")})
    assert collect_sorted_rows(
        VectorIndex.build(df).search(df.where("vec_id <> 3"))
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, math.sqrt(2)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    assert VectorIndex.build(df).search(df).collect() == []
