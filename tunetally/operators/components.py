"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, the edge count never grows, and the neighbours of a high-degree
node are only aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join
from tunetally.scratch import materialize


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, component_col: str, size_col: str
) -> DataFrame:
    """Add each node's component id (the smallest `key` in the component) and component size.

    `nodes` has one row per `key`; `edges` has two columns of such keys.
    """
    roots = find_component_roots(edges).toDF(key, component_col)
    component_sizes = roots.groupBy(component_col).agg(
        (F.count("*") + 1).alias(size_col)
    )
    assignments = nodes.join(roots, key, "left").withColumn(
        component_col, F.coalesce(component_col, key)
    )
    with_sizes = lookup_join(
        assignments, component_sizes, component_col, profile=roots
    ).fillna(1, [size_col])
    return with_sizes.select(*nodes.columns, component_col, size_col)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its root, the smallest node in its component."""
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = materialize(edges.filter("node != parent").distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges), profile=edges), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = lookup_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _get_min_parents(edges), "node", "inner", profile)
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()
