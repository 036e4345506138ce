from itertools import pairwise
from random import Random

from starloom.operators.components import label_connected_components
from starloom.session import create_local_dataframe
from tests.support import collect_sorted_rows


def collect_component_labels(spark, nodes, edges, node_type="int"):
    nodes_df = create_local_dataframe(
        spark, [(node,) for node in nodes], f"node {node_type}"
    )
    edges_df = create_local_dataframe(spark, edges, f"a {node_type}, b {node_type}")
    return dict(
        collect_sorted_rows(
            label_connected_components(nodes_df, "node", edges_df, "label")
        )
    )


def compute_reference_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def test_labels_match_reference_for_long_chain_hub_and_random_edges(spark, either_size):
    rng = Random(4)
    chain_edges = list(pairwise(rng.sample(range(40), 40)))
    hub_edges = [(99, node) for node in range(50, 90)]
    random_edges = [
        (rng.randrange(100, 150), rng.randrange(100, 150)) for _ in range(30)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, *random_edges, (45, 45)]
    assert collect_component_labels(
        spark, range(150), edges
    ) == compute_reference_labels(range(150), edges)


def test_string_components_are_labeled_with_min_node_by_code_point(spark):
    nodes = ["\U0001f697", "\N{FULLWIDTH TILDE}", "b", "B"]
    edges = [nodes[:2], nodes[2:]]
    assert collect_component_labels(
        spark, nodes, edges, "string"
    ) == compute_reference_labels(nodes, edges)


def test_isolated_nodes_form_singleton_components(spark):
    assert collect_component_labels(spark, [1, 2], []) == {1: 1, 2: 2}
