"""Expertise scores from weighted PageRank: answers accepted by experts carry more weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.graph.links import linked_users
from answerpace.operators.joins import join_skewed
from answerpace.operators.linear_systems import solve_fixed_point
from answerpace.workspace import materialize


def expertise_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each linked user's ``expertise`` (PageRank, summing to 1) and ``links_in``.

    Dangling nodes (users with no outgoing links) distribute their score uniformly, just like the
    random jump. Their contribution only scales the solution, so it is omitted from the linear
    system and restored by normalising. With a constant of 1 per user, every score has a relative
    error of about ``tolerance`` or less.

    Per-user tables are never broadcast, however small their compressed size.
    """
    users = materialize(linked_users(links), "linked-users")
    out_degrees = links.groupBy("asker").agg(F.sum("links").alias("links_out"))
    transition_matrix = join_skewed(
        links, out_degrees.hint("shuffle_hash"), ["asker"]
    ).select(
        F.col("asker").alias("node"),
        F.col("responder").alias("target"),
        (damping * F.col("links") / F.col("links_out")).alias("coefficient"),
    )
    constants = users.select(
        F.col("user_id").alias("node"), F.lit(1.0).alias("constant")
    )
    scores = solve_fixed_point(
        transition_matrix, constants, tolerance
    ).withColumnRenamed("node", "user_id")
    total_score = scores.agg(F.sum("value")).scalar()
    return scores.join(users.hint("shuffle_hash"), "user_id").select(
        "user_id", (F.col("value") / total_score).alias("expertise"), "links_in"
    )
