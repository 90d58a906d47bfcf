"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the path length. Edges are stored as
(`node`, `neighbour`) with `neighbour < node`.

Each step aggregates first and then joins only the nodes whose edges change, so the edges of a
high-degree node are never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import checkpoint


def connected_components(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (`node`, `component`) for non-isolated nodes; a component's id is its minimum node."""
    edges_df = checkpoint(
        links_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while not (non_star_df := checkpoint(_find_non_star_nodes(edges_df))).isEmpty():
        edges_df = checkpoint(
            _small_star(checkpoint(_large_star(edges_df, non_star_df)))
        )
    roots_df = edges_df.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges_df.union(roots_df).toDF("node", "component")


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither a root nor a leaf of a star, with their `lowest` neighbour."""
    both_directions = array(array("node", "neighbour"), array("neighbour", "node"))
    return (
        edges_df.select(explode(both_directions).alias("ends"))
        .groupBy(col("ends")[0].alias("node"))
        .agg(F.min(col("ends")[1]).alias("lowest"), count("*").alias("degree"))
        .filter("lowest < node AND degree > 1")
        .drop("degree")
    )


def _large_star(edges_df: DataFrame, non_star_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    joined_df = join_lookup(
        edges_df,
        non_star_df.toDF("neighbour", "lowest"),
        ["neighbour"],
        spread_by="node",
    )
    return joined_df.select("node", coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    multi_parent_df = checkpoint(
        edges_df.groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest"))
        .filter("lowest < highest")
        .drop("highest")
    )
    needs_relink = col("lowest") < col("neighbour")
    return (
        join_lookup(edges_df, multi_parent_df, ["node"], spread_by="neighbour")
        .select(
            when(needs_relink, col("neighbour")).otherwise(col("node")).alias("node"),
            coalesce("lowest", "neighbour").alias("neighbour"),
        )
        .distinct()
    )
