"""Connected components by randomised contraction.

Each step merges every node into the minimum of itself and its neighbours, then rewrites the edges
between the remaining nodes, until no edges are left. Ordering the nodes by a reseeded hash shrinks
the graph by a constant factor per step, so a chain of any length takes a logarithmic number of
ever smaller steps. See Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillbook.operators.joins import Lookup
from tillbook.storage import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``_node`` and ``_label`` for each node with an edge; connected nodes share a label.

    ``edges`` holds the endpoints in columns ``a`` and ``b``. A label is an arbitrary node of the
    component.
    """
    edges = materialize(_distinct_edges(edges), "links")
    merges: list[Lookup] = []
    while not edges.isEmpty():
        merges.append(Lookup(_min_neighbours(edges, step=len(merges))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", merges[-1]), "b", merges[-1]
        )
        edges = materialize(_distinct_edges(contracted), "links")
    if not merges:
        return edges.toDF("_node", "_label")

    labels = merges.pop()
    for merge in reversed(merges):
        labels = Lookup(
            _relabel_nodes(merge.rows.toDF("a", "b"), "b", labels).toDF(
                "_node", "_label"
            )
        )
    return labels.rows


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by directly or transitively connected nodes."""
    labels = Lookup(component_labels(edges))
    return _relabel_nodes(
        nodes.withColumn("component", col(node_col)), "component", labels
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to its ``component``, identified by its smallest node."""
    labels = component_labels(edges)
    min_nodes = Lookup(labels.groupBy("_label").agg(F.min("_node").alias("component")))
    return min_nodes.join_to(labels, ["_label"]).select(
        col("_node").alias("node"), "component"
    )


def with_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per component and join them back to each node."""
    members = materialize(with_component(nodes, node_col, edges), "components")
    summary = members.groupBy("component").agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    return Lookup(summary).join_to(members, ["component"]).drop("component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours in this step's ordering."""
    if step == 0:
        # Most input components are stars centred on their smallest node and collapse in one step.
        min_node = F.min("other")
    else:
        # Using each seed twice collapses any other star in those two steps.
        min_node = min_by("other", xxhash64(lit((step + 1) // 2), "other"))
    endpoints = array("a", "b")
    neighbours = edges.withColumn("_node", explode(endpoints)).withColumn(
        "other", explode(endpoints)
    )
    return neighbours.groupBy("_node").agg(min_node.alias("_label"))


def _relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their labels; unlabelled nodes are unchanged."""
    labelled = labels.join_to(df.withColumn("_node", col(column)), ["_node"], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)
