"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace, materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes have no row of their own. Each step is checkpointed, so an executor failure recomputes
    at most that step. A checkpoint is deleted as soon as the next one is complete.
    """
    endpoint_columns = links_df.columns
    edges = links_df.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    ).filter("high != low")
    with Workspace(links_df.sparkSession, "edges") as workspace:
        edges = workspace.store(edges.distinct())
        while not _is_star_forest(edges):
            for step in (_large_star, _small_star):
                edges, previous_edges = workspace.store(step(edges)), edges
                workspace.release(previous_edges)
        return materialize(edges.toDF("node", "root"), "components")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _min_neighbors(edges).withColumnRenamed("high", "low")
    return join_skewed_aggregate(edges, min_neighbors_df, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_skewed_aggregate(edges, _min_neighbors(edges), ["high"])
    return joined_df.select(
        relinked_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge that points to a root."""
    endpoints_df = edges.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        count_if(col("end") == "high").alias("down"), count("*").alias("edges")
    )
    return degrees_df.filter("down > 0 AND edges > 1").isEmpty()
