"""Community detection on the bipartite graph of tags and responders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import kept_pairs_by_tag
from answerpace.workspace import materialize, release

_SIDES = ("tag", "owneruserid")


def tag_communities(posts: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return the ``community`` and relative answer delay of each tag with kept pairs.

    A community is named after its tag with the most pairs, and counts a pair once per matching
    tag. Typical delays are geometric means, since an arithmetic mean would be dominated by answers
    to very old questions. ``relative_delay`` is the tag's typical delay divided by its community's.
    """
    activity = (
        kept_pairs_by_tag(posts)
        .groupBy("tag", "owneruserid")
        .agg(
            F.sum("weight").alias("pair_count"),
            F.sum(F.col("weight") * F.log("time_delta")).alias("log_total"),
        )
    )
    activity = materialize(activity, "activity")
    # Log scaling keeps one prolific responder from dominating every community. Integer weights
    # make the sums, and therefore the communities, independent of the partitioning.
    edge_weight = F.ceil(F.log1p("pair_count") * 100).alias("tie")
    labels = assign_tag_communities(
        activity.select("tag", "owneruserid", edge_weight), min_gain
    )

    totals = [F.sum(name).alias(name) for name in ("pair_count", "log_total")]
    geometric_mean = F.exp(F.sum("log_total") / F.sum("pair_count"))
    tag_stats = activity.groupBy("tag").agg(
        *totals, geometric_mean.alias("typical_minutes")
    )
    tags = tag_stats.join(labels, "tag")
    communities = tags.groupBy("label").agg(
        F.min_by("tag", F.struct(-F.col("pair_count"), "tag")).alias("community"),
        F.count("*").alias("community_tags"),
        geometric_mean.alias("community_minutes"),
    )
    return join_skewed(tags, communities, ["label"]).select(
        "tag",
        "community",
        "community_tags",
        "pair_count",
        "typical_minutes",
        "community_minutes",
        (F.col("typical_minutes") / F.col("community_minutes")).alias("relative_delay"),
    )


def assign_tag_communities(edges: DataFrame, min_gain: float) -> DataFrame:
    """Cluster the tags of a weighted ``tag, owneruserid, tie`` edge list by bipartite modularity.

    Uses label propagation, starting with one community per tag. Each iteration assigns responders,
    then tags, to the community where their edge weight most exceeds its expected value, and merges
    communities that are each other's best match (Liu and Murata, 2010). Stops when modularity
    improves by less than ``min_gain`` and returns the best labels. Only existing edges are joined;
    the tag-to-tag projection is never built.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    strengths = {
        side: _sum_by_key(edges, side, "tie", f"{side}_strength") for side in _SIDES
    }
    for side, strength in strengths.items():
        edges = join_skewed(edges, strength, [side])
    edges = materialize(edges, "ties")
    total_weight = float(edges.agg(F.sum("tie")).first()[0] or 1)

    tags = strengths["tag"].toDF("tag", "strength").withColumn("label", F.col("tag"))
    best_labels, best_modularity = None, 0.0
    while True:
        responders = _select_best_labels(
            _candidate_label_weights(edges, tags, "owneruserid"),
            tags,
            "owneruserid",
            total_weight,
        )
        candidates = materialize(
            _candidate_label_weights(edges, responders, "tag"), "options"
        )
        new_labels = _select_best_labels(candidates, responders, "tag", total_weight)
        release(tags)
        gain = _modularity(new_labels, total_weight) - best_modularity
        if best_labels is None:
            best_labels = new_labels
        else:
            discarded, best_labels = (
                (best_labels, new_labels) if gain > 0 else (new_labels, best_labels)
            )
            release(discarded)
        if gain < min_gain:
            release(edges, responders, candidates)
            return best_labels.select("tag", "label")
        best_modularity += gain
        tags = _merge_communities(candidates, new_labels, responders, total_weight)
        release(responders, candidates)


def _modularity(tags: DataFrame, total_weight: float) -> float:
    return (tags.agg(F.sum("excess")).first()[0] or 0) / total_weight


def _candidate_label_weights(
    edges: DataFrame, neighbors: DataFrame, side: str
) -> DataFrame:
    """Sum the edge weights from each node on ``side`` to each neighboring ``label``."""
    (other_side,) = set(_SIDES) - {side}
    return (
        join_skewed(edges, neighbors.select(other_side, "label"), [other_side])
        .groupBy(side, F.col(f"{side}_strength").alias("strength"), "label")
        .agg(F.sum("tie").alias("tie"))
    )


def _select_best_labels(
    candidates: DataFrame, neighbors: DataFrame, side: str, total_weight: float
) -> DataFrame:
    """Assign each node on ``side`` the label that maximizes its modularity contribution."""
    excess_weight = F.col("tie") - F.col("strength") * (F.col("size") / total_weight)
    best_candidate = F.max(F.struct(excess_weight.alias("excess"), "label", "strength"))
    assignments = (
        join_skewed(
            candidates, _sum_by_key(neighbors, "label", "strength", "size"), ["label"]
        )
        .groupBy(side)
        .agg(best_candidate.alias("best"))
    )
    return materialize(assignments.select(side, "best.*"), "labels")


def _merge_communities(
    candidates: DataFrame, tags: DataFrame, responders: DataFrame, total_weight: float
) -> DataFrame:
    """Relabel ``tags``, merging communities that are each other's best match by modularity gain."""
    community_edges = (
        join_skewed(
            candidates, tags.select("tag", F.col("label").alias("own")), ["tag"]
        )
        .filter(F.col("own") != F.col("label"))
        .groupBy(
            F.least("own", "label").alias("a"), F.greatest("own", "label").alias("b")
        )
        .agg(F.sum("tie").alias("tie"))
    )
    strengths = (
        union_by_name(tags, responders.withColumnRenamed("strength", "served"))
        .groupBy("label")
        .agg(
            F.zeroifnull(F.sum("strength")) / total_weight,
            F.zeroifnull(F.sum("served")),
        )
    )
    for end in ("a", "b"):
        community_edges = join_skewed(
            community_edges, strengths.toDF(end, f"share_{end}", f"served_{end}"), [end]
        )
    expected_weight = F.col("share_a") * F.col("served_b") + F.col("share_b") * F.col(
        "served_a"
    )
    merges = (
        community_edges.withColumn("gain", F.col("tie") - expected_weight)
        .filter(F.col("gain") > 0)
        .withColumn("chooser", F.explode(F.array("a", "b")))
        .groupBy("chooser")
        .agg(F.max(F.struct("gain", "a", "b")).alias("best"))
        .groupBy(F.col("best.b").alias("label"), F.col("best.a").alias("merged"))
        .count()
        .filter(F.col("count") == 2)
    )
    relabelled = join_skewed(tags, merges, ["label"], "left").select(
        "tag", "strength", F.coalesce("merged", "label").alias("label")
    )
    return materialize(relabelled, "labels")


def _sum_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(name))
