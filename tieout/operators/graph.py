"""Connected components, for grouping transitively linked files or names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tieout.operators.joins import join_skewed
from tieout.storage import IterationCheckpointer, materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, identified by the component's smallest node.

    The smallest node itself gets no row. ``input_edges_df`` has two columns, in any order.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of the longest
    path, and no step increases the edge count.
    """
    src, dst = map(F.col, input_edges_df.columns)
    checkpointer = IterationCheckpointer(input_edges_df.sparkSession, "components")
    oriented_df = input_edges_df.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = checkpointer.store(oriented_df.distinct())
    while (status := _check_convergence(edges_df)).chained or status.forked:
        if status.chained:
            edges_df = checkpointer.store(_large_star(edges_df))
        if status.forked:
            edges_df = checkpointer.store(_small_star(edges_df))
    return edges_df.toDF("node", "component")


def _check_convergence(edges_df: DataFrame) -> Row:
    """Return the ``chained`` and ``forked`` flags. If neither is set, every component is a star.

    ``chained`` means some node has both smaller and larger neighbours. ``forked`` means some node
    has multiple smaller neighbours.
    """
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("edges")
    )
    return degrees_df.agg(
        F.bool_or(F.col("down").between(1, F.col("edges") - 1)).alias("chained"),
        F.bool_or(F.col("down") > 1).alias("forked"),
    ).first()


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_skewed(min_neighbours_df, edges_df, [endpoint_col], keep="many")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = _with_min_neighbour(edges_df, "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_min_neighbour(edges_df, "high")
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def aggregate_by_component(
    df: DataFrame, node_col: str, edges_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add each row's ``component``, along with that component's row ``count`` and aggregates.

    An isolated node forms its own component.
    """
    components_df = connected_components(edges_df).toDF(node_col, "component")
    joined_df = join_skewed(components_df, df, [node_col], keep="many")
    members_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", node_col)), "members"
    )
    aggregated_df = members_df.groupBy("component").agg(
        F.count("*").alias("count"), *aggregates
    )
    return join_skewed(aggregated_df, members_df, ["component"], sizes=aggregated_df)
