"""Connected components of an edge table, using alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillmart.llm.keys import aggregate_per_key
from tillmart.sources.scratch import CheckpointChain


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has columns ``(node, root)`` with ``root < node``. The smallest node of a component has
    no output row of its own. No iteration increases the number of edges, and the number of
    iterations grows logarithmically with component size.
    """
    checkpoints = CheckpointChain(edges)
    checkpoints.advance(lambda df: df.distinct())
    while not _has_converged(checkpoints.table):
        checkpoints.advance(lambda df: _small_star(_large_star(df)))
    return checkpoints.table


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _has_converged(edges: DataFrame) -> bool:
    by_node = _symmetrize_edges(edges).groupBy("node")
    is_unconverged = (count("*") > 1) & (F.min("neighbour") < col("node"))
    return (
        by_node.agg(is_unconverged.alias("unsettled")).filter("unsettled").count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate_per_key(
        edges, "node", least=F.min("root")
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(aggregate_per_key(edges, "node", least=F.min("root")), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
