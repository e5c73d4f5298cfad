"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the length of the longest path, and the edge count never grows.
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

from threadlens.operators.skew import HotKeys, salted_join
from threadlens.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` per non-root node, where ``root`` is its component's minimum node.

    Nodes may be of any orderable type, so a struct can control which node becomes the root.
    """
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges), HotKeys.find(edges, "node"))
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "root", "left", row_id="node")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = hot_keys.split(edges, "root").join(
        hot_keys.copy(min_neighbours), hot_keys.join_keys
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("uses")
    )
    return degrees.filter((col("is_upper") == 1) & (col("uses") > 1)).isEmpty()
