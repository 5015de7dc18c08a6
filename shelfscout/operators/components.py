"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import LookupTable, join_lookup
from shelfscout.operators.ordering import MAX_ROWS_IN_ONE_TASK
from shelfscout.sources.scratch import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected edges (a, b). A component's id is one of its nodes.

    Each iteration contracts every node into a pseudo-randomly chosen neighbour. The graph shrinks by a
    constant factor on average, regardless of topology, so even long chains converge quickly. Once the
    remaining edge count is small enough, a single task finishes with union-find.
    """
    contractions: list[LookupTable] = []
    edges, edge_count = _deduplicate_edges(edges)
    while not contractions or edge_count > MAX_ROWS_IN_ONE_TASK:
        contractions.append(
            LookupTable(
                _choose_representatives(edges, seed=len(contractions)), ["node"]
            )
        )
        for endpoint in ("a", "b"):
            joined_df = contractions[-1].join(edges.withColumnRenamed(endpoint, "node"))
            edges = joined_df.drop("node").withColumnRenamed("leader", endpoint)
        edges, edge_count = _deduplicate_edges(edges)

    components = _union_find_components(edges)
    for contraction in reversed(contractions):
        labelled_df = join_lookup(
            contraction.table,
            components.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        components = labelled_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the checkpointed edges with their count."""
    distinct_df = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    checkpointed_df, (edge_count,) = checkpoint_with_metrics(distinct_df, F.count("*"))
    return checkpointed_df, edge_count


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    priority_a, priority_b = (
        f"struct(xxhash64({seed}, {end}) AS priority, {end} AS name)"
        for end in ("a", "b")
    )
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({priority_a}, {priority_b}) AS offer"
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["name"].alias("leader"))


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components with union-find. The graph must fit in a single task."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        if parent:
            yield pd.DataFrame(
                {
                    "node": list(parent),
                    "component": [find_root(node) for node in parent],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )
