"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage import checkpoint_to_shared_folder, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each non-isolated ``node`` with its ``component``, identified by a member node.

    Each iteration assigns random priorities and contracts every node into a nearby one with a low value.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain converges
    in O(log n) iterations, each on a smaller graph.

    Every join reads materialised tables, which lets adaptive execution split skewed partitions from
    high-degree nodes. Edges are stored as Parquet because a checkpoint would retain Spark's size estimate,
    which each join multiplies until query planning takes longer than execution.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        contractions.append(_compute_contraction_labels(edges, seed=len(contractions)))
        for end in ("a", "b"):
            edges = (
                edges.join(contractions[-1].toDF(end, "renamed"), end)
                .drop(end)
                .withColumnRenamed("renamed", end)
            )
        edges = _deduplicate_edges(edges)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalised = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stored(normalised.distinct())


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes lower.

    The second hop contracts a star graph in a single iteration.
    """

    def hash_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("lot"), F.col(node).alias("name")
        )

    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    one_hop = checkpoint_to_shared_folder(
        adjacency.groupBy("node").agg(
            F.min(hash_priority("neighbour"))["name"].alias("near")
        )
    )
    two_hop = one_hop.join(one_hop.toDF("near", "far"), "near")
    return checkpoint_to_shared_folder(
        two_hop.select(
            "node",
            F.least(hash_priority("near"), hash_priority("far"))["name"].alias(
                "component"
            ),
        )
    )
