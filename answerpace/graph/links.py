"""The help graph: each qualifying question-answer pair links its asker to its responder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.functions.means import weighted_count
from answerpace.operators.pairs import kept_pairs
from answerpace.workspace import materialize


def help_links(posts: DataFrame) -> DataFrame:
    """Materialize the ``links`` count per ``asker`` and ``responder``, excluding self-loops."""
    links = (
        kept_pairs(posts, "asker_id")
        .filter(F.col("asker_id") != F.col("owneruserid"))
        .groupBy(
            F.col("asker_id").alias("asker"), F.col("owneruserid").alias("responder")
        )
        .agg(F.sum("weight").alias("links"))
    )
    return materialize(links, "help-links")


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Expand each edge into two ``node, neighbour`` rows, one per direction."""
    directed_edges = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def linked_users(links: DataFrame) -> DataFrame:
    """Return every ``user_id`` in the graph with its weighted in-degree, ``links_in``."""
    user_id = F.col("user_id")
    return (
        links.withColumn("user_id", F.explode(F.array("asker", "responder")))
        .groupBy("user_id")
        .agg(weighted_count(user_id == F.col("responder"), "links").alias("links_in"))
    )
