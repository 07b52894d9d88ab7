"""Connected components using alternating star operations, writing one table per iteration.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long chain
converges in a logarithmic number of iterations. No step collects a node's adjacency list, and
the edges of high-degree nodes are joined in slices to limit skew.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from airtoll.operators.joins import lookup_join
from airtoll.storage.folders import materialize, scratch_folder, write_table


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Point each node at its parent's minimum parent, then link its parents to their minimum."""
    rewired = lookup_join(
        edges, _min_parents(edges, "parent"), ["parent"], ["node"]
    ).select("node", coalesce("lowest", "parent").alias("parent"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return lookup_join(
        rewired, _min_parents(rewired, "node"), ["node"], ["parent"], "inner"
    ).select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    n_roles = F.sum(1 - col("is_parent")) + F.max("is_parent")
    return (
        not endpoints.groupBy("end")
        .agg(n_roles.alias("roles"))
        .filter(col("roles") > 1)
        .count()
    )


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum ID in its component.

    Roots themselves are omitted. Edges are undirected and may be duplicated; self-loops and edges
    with a null endpoint are ignored.
    """
    left, right = col("left"), col("right")
    edges = df.toDF("left", "right").filter(left != right)
    edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("parent")
    )
    with scratch_folder(df.sparkSession, "components") as folder:
        for iteration in count():
            edges = write_table(edges.distinct(), f"{folder}/{iteration}")
            if _is_star_forest(edges):
                return materialize(edges.withColumnRenamed("parent", "root"))
            edges = _contract(edges)
