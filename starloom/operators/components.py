"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the algorithm converges in O(log^2 n) iterations regardless of graph diameter. Each
step is a per-node minimum and a lookup join, so no task collects a high-degree node's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import spool

_BATCHES_IN_MEMORY = 200


def label_connected_components(
    nodes_df: DataFrame, node_column: str, edges_df: DataFrame, output_column: str
) -> DataFrame:
    """Label each node with the smallest node in its component, which may be the node itself.

    ``edges_df`` has two columns of numeric or string node ids. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    endpoints = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph_df = spool(oriented_df.where(col("high") != col("low")).distinct())
    graph_df = spool(
        _contract_within_partitions(graph_df.repartitionByRange("low", "high"))
    )
    while not _is_star_forest(graph_df):
        graph_df = _small_star(_large_star(graph_df))
    labelled_df = nodes_df.join(
        graph_df.toDF(node_column, output_column), node_column, "left"
    )
    return labelled_df.withColumn(output_column, coalesce(output_column, node_column))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable node in an in-memory graph with zero-based ids."""
    roots = np.arange(num_nodes)
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Contract paths locally within each partition, which avoids most global iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.Table.from_batches(buffered_batches).columns
            nodes = pc.unique(
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
            ).sort()
            high, low = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            roots = find_component_roots(len(nodes), high, low)
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(roots[leaves])], ["high", "low"]
            )

    return edges_df.mapInArrow(contract_batches, edges_df.schema)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _min_neighbour(edges_df).toDF("low", "smallest"), ["low"], "left"
    )
    return spool(
        joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _min_neighbour(edges_df), ["high"])
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return spool(
        joined_df.select(high.alias("high"), col("smallest").alias("low")).distinct()
    )


def _min_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to one smaller node."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    is_intermediate = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_intermediate.alias("in_a_chain"))
        .where("in_a_chain")
        .isEmpty()
    )
