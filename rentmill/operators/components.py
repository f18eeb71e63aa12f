"""Connected components of items linked directly or transitively by shared keys.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count grows logarithmically with the longest path, and
the edge count never increases. A node's neighbours are only ever aggregated to their minimum, so no
adjacency list has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    when,
)

from rentmill.operators.joins import join_on
from rentmill.workspace import IterationState


def build_shared_key_edges(
    memberships: DataFrame, id_col: str, key_col: str
) -> DataFrame:
    """Link each item to the minimum ID with the same key: n - 1 edges rather than all pairs."""
    parents = (
        memberships.groupBy(key_col)
        .agg(F.min(id_col).alias("parent"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    return (
        join_on(memberships, parents, [key_col])
        .where(col(id_col) > col("parent"))
        .select(col(id_col).alias("node"), "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's minimum node as ``parent``.

    ``edges`` has the same two columns, with ``node`` greater than ``parent``. The minimum node of
    a component has no row in the result.
    """
    state = IterationState()
    while True:
        neighbours, metrics = state.advance(
            _build_neighbourhoods(edges), unsettled=count_if(~col("is_settled"))
        )
        if not metrics["unsettled"]:
            children = neighbours.where(col("node") > col("neighbour"))
            return children.select("node", col("neighbour").alias("parent"))
        edges = _small_star(_large_star(neighbours))


def label_components(nodes: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add ``group_id`` (the component's minimum ID) and ``group_size`` to distinct nodes."""
    parents = connected_components(edges).toDF(id_col, "group_id")
    sizes = parents.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    labelled = nodes.join(parents, id_col, "left").withColumn(
        "group_id", coalesce("group_id", id_col)
    )
    return join_on(labelled, sizes, ["group_id"], "left").fillna(1, ["group_size"])


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the minimum of its node and that node's neighbours.

    A node has converged (``is_settled``) if it is smaller than all its neighbours or has only one.
    Once all nodes have converged, every component is a star centred on its minimum node.
    """
    node = col("node")
    neighbour = col("neighbour")
    both_directions = stack(lit(2), "node", "parent", "parent", "node").alias(
        "node", "neighbour"
    )
    symmetric_edges = edges.select(both_directions).distinct()
    node_stats = symmetric_edges.groupBy(node).agg(
        least(node, F.min(neighbour)).alias("smallest"),
        ((node < F.min(neighbour)) | (count("*") == 1)).alias("is_settled"),
    )
    return join_on(symmetric_edges, node_stats, ["node"])


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = neighbours.where(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), col("smallest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    parent = col("parent")
    min_parent = col("smallest")
    min_parents_df = edges.groupBy("node").agg(F.min(parent).alias("smallest"))
    return join_on(edges, min_parents_df, ["node"]).select(
        when(parent == min_parent, col("node")).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
    )
