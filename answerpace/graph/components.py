"""Connected components of the graph of users linked by accepted answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.graph.links import symmetrize_edges, linked_users
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize, release


def help_components(links: DataFrame) -> DataFrame:
    """Return each linked user's component id (its minimum user id), size and pair count."""
    labels = component_labels(links.select("asker", "responder")).toDF(
        "user_id", "label"
    )
    members = materialize(linked_users(links).join(labels, "user_id"), "members")
    components = members.groupBy("label").agg(
        F.min("user_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.sum("links_in").alias("component_pairs"),
    )
    return join_skewed(members, components, ["label"]).drop("links_in", "label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` of a two-column edge list.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every node is replaced by the
    member of its neighbourhood with the smallest hash, until no edges remain. The graph never grows
    and even a long chain shrinks by a constant factor per iteration. The hash is fixed across
    iterations, so a node that represents many others keeps being chosen and hubs contract quickly.
    """
    edges = edges.toDF("one", "other")
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(materialize(_choose_labels(edges), "labels"))
        prev_edges = edges
        edges = materialize(_contract_edges(edges, levels[-1]), "contracted")
        release(prev_edges)
    release(edges)

    labels = levels.pop()
    for level in reversed(levels):
        labels = join_skewed(
            level, labels.toDF("label", "final"), ["label"], "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _choose_labels(edges: DataFrame) -> DataFrame:
    node_hash = F.xxhash64("node")
    neighbour_hash = F.xxhash64("neighbour")
    label = F.when(neighbour_hash < node_hash, F.col("neighbour")).otherwise(
        F.col("node")
    )
    return (
        symmetrize_edges(edges, "one", "other")
        .groupBy("node")
        .agg(F.min_by(label, F.least(node_hash, neighbour_hash)).alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    edges = join_skewed(edges, labels.toDF("one", "a"), ["one"])
    edges = join_skewed(edges, labels.toDF("other", "b"), ["other"])
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other"))
        .distinct()
    )
