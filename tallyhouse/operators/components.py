"""Connected components, after Kiveris et al., "Connected Components in MapReduce and Beyond".

The large-star and small-star steps shorten paths geometrically, so long paths take few iterations.
Neighbours are only aggregated to their minimum, never collected, so high-degree nodes are safe.
"""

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

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, release


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return (
        lookup_join(
            edges, min_neighbours.withColumnRenamed("node", "low"), "low", "left"
        )
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge (`high` to `low`) has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it.

    Component roots and isolated nodes are omitted, as each is its own component id.
    """
    node_cols = (src_col, dst_col)
    edges = df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(_small_star(_large_star(edges))), edges
        release(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))
