"""Find similar responders by the Jaccard similarity of their accepted answers' tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import first_per_group
from answerpace.operators.pairs import kept_pairs_by_tag
from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize

# Similar sets have a Jaccard index of at least 1/2. Sets of sizes a and b then share at least
# (a + b) / 3 tags and at least half of either set, which for 3 or more tags is at least 2.
MIN_TAGS = 3

# Sets up to this size probe the index with two-tag signatures. Larger sets are rare and would
# produce too many combinations, so they use single-tag signatures.
_TWO_TAG_SIGNATURE_SET_SIZE = 32

_SIGNATURE_COLUMNS = ("first", "second")

# The index is bucketed by these keys, so the overlap bound is checked per bucket, not per entry.
_BUCKET_KEYS = (*_SIGNATURE_COLUMNS, "other_size", "other_reach")

# Above this many candidates per set, a MinHash lookup is cheaper than an exact search.
_EXACT_SEARCH_COST = 1_024

# Two sets with a Jaccard index of 1/2 collide in at least one LSH band 99.4 percent of the time.
_BANDS = 160
_HASHES_PER_BAND = 5


def similar_responders(posts: DataFrame, top_k: int = 5) -> DataFrame:
    """Return up to ``top_k`` responders with similar tags for each responder."""
    return similar_sets(kept_pairs_by_tag(posts).select("owneruserid", "tag"), top_k)


def similar_sets(owner_tags: DataFrame, top_k: int) -> DataFrame:
    """Return ``owneruserid, similar_user_id, jaccard`` matches for ``owneruserid, tag`` rows.

    Identical tag sets are deduplicated before the search. A first pass compares each set with a
    few entries from each candidate bucket, which resolves sets of popular tags in linear time.
    Sets that still have too few matches scan those buckets in full. Where that would be too
    expensive, they fall back to MinHash locality-sensitive hashing (LSH), which has a false
    negative rate below 1 percent. Every match is verified against its exact Jaccard index.
    """
    owners = _tag_sets(owner_tags)
    members = first_per_group(owners, ["tags"], ["owneruserid"], top_k + 1)
    sets = members.groupBy("tags").agg(
        F.min("owneruserid").alias("set_id"),
        F.collect_list("owneruserid").alias("members"),
    )
    sets = materialize(
        sets.withColumns({"size": F.size("tags"), "mask": _tag_bitmask()}), "tag-sets"
    )
    signatures = materialize(_prefix_signatures(sets), "signatures")
    has_two_tags = F.col("first") != F.col("second")
    probes = signatures.filter(
        has_two_tags == (F.col("size") <= _TWO_TAG_SIGNATURE_SET_SIZE)
    )
    index = signatures.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in signatures.columns
            if name not in _SIGNATURE_COLUMNS
        }
    )

    bucket_heads = first_per_group(index, _BUCKET_KEYS, ["other_set_id"], top_k + 1)
    bucket_heads = materialize(bucket_heads, "shelf-fronts")
    bucket_sizes = index.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("shelved"))
    probes = join_skewed(probes, bucket_sizes, _SIGNATURE_COLUMNS).filter(
        3 * F.least("reach", "other_reach") >= F.col("size") + F.col("other_size")
    )
    first_pass = _top_similar_owners(
        join_skewed(probes, bucket_heads, _BUCKET_KEYS), sets, top_k
    )
    resolved = materialize(
        first_pass.filter(F.size("closest") > top_k), "quick-matches"
    )
    unresolved = probes.join(resolved, "set_id", "left_anti")
    top_matches = union_by_name(
        resolved,
        _top_similar_owners(_thorough_pairs(unresolved, index, sets), sets, top_k),
    )

    non_self_matches = F.filter(
        "closest", lambda match: match["similar_user_id"] != F.col("owneruserid")
    )
    return (
        join_skewed(owners, sets.join(top_matches, "set_id"), ["tags"])
        .select("owneruserid", F.inline(F.slice(non_self_matches, 1, top_k)))
        .drop("place")
    )


def _tag_sets(owner_tags: DataFrame) -> DataFrame:
    """Encode each owner's ``tags`` as a sorted array of integer codes, rarest tag first.

    The array length is bounded by the number of distinct tags, regardless of answer count.
    """
    owner_tags = materialize(owner_tags.distinct(), "memberships")
    tag_counts = owner_tags.groupBy("tag").count().orderBy("count", "tag")
    tag_codes = tag_counts.select("tag", F.monotonically_increasing_id().alias("code"))
    owners = (
        join_skewed(owner_tags, materialize(tag_codes, "tag-codes"), ["tag"])
        .groupBy("owneruserid")
        .agg(F.sort_array(F.collect_list("code")).alias("tags"))
        .filter(F.size("tags") >= MIN_TAGS)
    )
    return materialize(owners, "owners")


def _prefix_signatures(sets: DataFrame) -> DataFrame:
    """Generate prefix-filtering signatures, such that any two similar sets share at least one.

    A set shares at least half its tags with a similar set, so the two rarest shared tags lie in
    its prefix. A signature is two prefix tags, ``first`` and ``second``, or one tag repeated.
    ``reach`` is the upper bound on the overlap if the signature holds the rarest shared tags.
    """
    size, position = F.col("size"), F.col("position")
    max_unshared = F.floor(size / 2).cast("int")
    prefixes = sets.select(
        "*",
        F.posexplode(F.slice("tags", 1, max_unshared + 2)).alias("position", "second"),
    )
    two_tag_signatures = (
        prefixes.filter(size <= 2 * _TWO_TAG_SIGNATURE_SET_SIZE)
        .withColumn("first", F.explode(F.slice("tags", 1, position)))
        .withColumn("reach", size - position + 1)
    )
    one_tag_signatures = (
        prefixes.filter(
            (2 * size > _TWO_TAG_SIGNATURE_SET_SIZE) & (position <= max_unshared)
        )
        .withColumn("first", F.col("second"))
        .withColumn("reach", size - position)
    )
    return union_by_name(two_tag_signatures, one_tag_signatures).select(
        "first", "second", "set_id", "size", "reach", "mask"
    )


def _tag_bitmask() -> Column:
    """Hash the ``tags`` array into a 64-bit mask."""

    def toggle_bit(mask: Column, tag: Column) -> Column:
        bit_index = F.pmod(tag, F.lit(64)).cast("int")
        return mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    return F.aggregate("tags", F.lit(0).cast("long"), toggle_bit)


def _thorough_pairs(probes: DataFrame, index: DataFrame, sets: DataFrame) -> DataFrame:
    """Generate candidate pairs for ``probes`` by full bucket scan, or by LSH for expensive sets."""
    costs = probes.groupBy("set_id").agg(F.sum("shelved").alias("cost"))
    expensive_sets = materialize(
        costs.filter(F.col("cost") > _EXACT_SEARCH_COST), "costly-sets"
    )
    pairs = join_skewed(
        probes.join(expensive_sets, "set_id", "left_anti"), index, _BUCKET_KEYS
    )
    if expensive_sets.isEmpty():
        return pairs
    bands = materialize(_minhash_bands(sets), "bands")
    other_bands = bands.toDF("other_set_id", "other_size", "other_mask", "band")
    return union_by_name(
        pairs,
        join_skewed(
            bands.join(expensive_sets, "set_id", "left_semi"), other_bands, ["band"]
        ),
    )


def _minhash_bands(sets: DataFrame) -> DataFrame:
    minhashes = [
        F.min(F.xxhash64("tag", "number", F.lit(i))) for i in range(_HASHES_PER_BAND)
    ]
    return (
        sets.repartition(shuffle_partitions(sets.sparkSession), "set_id")
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(_BANDS))))
        .withColumn("tag", F.explode("tags"))
        .groupBy("set_id", "size", "mask", "number")
        .agg(F.xxhash64(*minhashes).alias("band"))
        .drop("number")
    )


def _top_similar_owners(pairs: DataFrame, sets: DataFrame, top_k: int) -> DataFrame:
    """Verify candidate ``pairs`` and collect the most similar owners per set as ``closest``.

    Keeps up to ``top_k + 1`` owners, since one may be a self-match. The Hamming distance between
    two masks is a lower bound on the number of differing tags, which prunes most dissimilar sets
    during the join.
    """
    hamming_distance = F.bit_count(F.col("mask").bitwiseXOR(F.col("other_mask")))
    candidates = (
        pairs.filter(3 * hamming_distance <= F.col("size") + F.col("other_size"))
        .select("set_id", "other_set_id")
        .distinct()
    )
    other_sets = sets.select("set_id", "tags", "members").toDF(
        "other_set_id", "other_tags", "members"
    )
    joined = join_skewed(candidates, sets.select("set_id", "tags"), ["set_id"])
    joined = join_skewed(joined, other_sets, ["other_set_id"])
    overlap = F.size(F.array_intersect("tags", "other_tags"))
    matches = (
        joined.withColumn(
            "jaccard", overlap / (F.size("tags") + F.size("other_tags") - overlap)
        )
        .filter(F.col("jaccard") >= 0.5)
        .select("set_id", "jaccard", F.explode("members").alias("similar_user_id"))
    )
    sort_order = [F.desc("jaccard"), "similar_user_id"]
    top_matches = first_per_group(matches, ["set_id"], sort_order, top_k + 1)
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("place", "similar_user_id", "jaccard"))
    )
    return top_matches.groupBy("set_id").agg(sorted_matches.alias("closest"))
