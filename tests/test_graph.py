"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import geometric_mean
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from answerpace import workspace
from answerpace.graph import queries, stand_ins, tag_areas
from answerpace.graph.components import help_components
from answerpace.graph.cores import help_core
from answerpace.graph.expertise import expertise_rank
from answerpace.graph.stand_ins import similar_sets
from answerpace.graph.tag_areas import tag_communities
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.measuring import find_leaked_scratch_tables
from tests.sites import make_df, accepted_pair

LINKS_SCHEMA = "asker long, responder long, links long"


@pytest.fixture(params=["messy_site", "small_site"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_links(data_dir):
    query = "SELECT asker_id, owneruserid, count(*) FROM kept GROUP BY ALL"
    return [
        link for link in sql_rows(data_dir, query) if link[0] not in (None, link[1])
    ]


def build_adjacency(links):
    neighbours = defaultdict(set)
    for asker, responder, _ in links:
        neighbours[asker].add(responder)
        neighbours[responder].add(asker)
    return neighbours


def expected_components(links):
    neighbours, component = build_adjacency(links), {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            if (user := frontier.pop()) not in component:
                component[user] = root
                frontier += neighbours[user]
    sizes = Counter(component.values())
    pair_counts = Counter()
    for asker, _, count in links:
        pair_counts[component[asker]] += count
    return [
        (user, root, sizes[root], pair_counts[root]) for user, root in component.items()
    ]


def expected_cores(links):
    neighbours = build_adjacency(links)
    degrees = {user: len(adjacent) for user, adjacent in neighbours.items()}
    core = 0
    result = []
    while degrees:
        user = min(degrees, key=degrees.get)
        core = max(core, degrees.pop(user))
        result.append((user, len(neighbours[user]), core))
        for neighbour in neighbours[user] & degrees.keys():
            degrees[neighbour] -= 1
    return result


def assert_all_partners_found(result, tags, top_k):
    tags = {
        user: set(user_tags)
        for user, user_tags in tags.items()
        if len(set(user_tags)) >= 3
    }
    assert len({row[:2] for row in result}) == len(result)
    similarities = {
        (a, b): jaccard
        for a in tags
        for b in tags
        if a != b
        and (jaccard := len(tags[a] & tags[b]) / len(tags[a] | tags[b])) >= 0.5
    }
    assert all(similarities[a, b] == jaccard for a, b, jaccard in result)
    expected = {
        a: min(count, top_k) for a, count in Counter(a for a, _ in similarities).items()
    }
    assert Counter(row[0] for row in result) == expected != {}


def test_expertise_matches_converged_pagerank(spark, data_dir):
    links = read_links(data_dir)
    users = sorted(build_adjacency(links))
    weights = np.zeros((len(users), len(users)))
    for asker, responder, count in links:
        weights[users.index(responder), users.index(asker)] = count
    out_weights = weights.sum(axis=0)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(users)
    )
    teleport = np.full(len(users), 0.15 / len(users))
    ranks = np.linalg.solve(np.eye(len(users)) - 0.85 * transitions, teleport)

    ids, expertise, links_in = zip(
        *sorted(rows(queries.expertise_rank(spark, data_dir)))
    )
    assert (list(ids), list(links_in)) == (users, weights.sum(axis=1).tolist())
    assert expertise == pytest.approx(ranks, rel=2e-9)


def test_expertise_plans_have_bounded_joins_and_no_broadcasts(spark):
    chain_df = spark.range(3).selectExpr(
        "id AS asker", "id + 1 AS responder", "2L AS links"
    )
    with mock.patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        ranks_df = expertise_rank(workspace.materialize(chain_df, "help-links"))
    scores = np.cumsum(0.85 ** np.arange(4))
    assert [row[1] for row in sorted(rows(ranks_df))] == pytest.approx(
        scores / scores.sum(), rel=2e-9
    )

    dfs = [call.args[0] for call in store_spy.call_args_list] + [ranks_df]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in dfs]
    assert not any("Broadcast" in plan for plan in plans)
    assert 0 < max(plan.count("Join") for plan in plans) <= 4


def test_connected_components(spark, data_dir):
    result = rows(queries.help_components(spark, data_dir))
    assert_same_rows(result, expected_components(read_links(data_dir)))


def test_connected_components_on_path_and_star_graphs(spark):
    links = [(n, n + 1, 2) for n in range(-1_000, 1_000)]
    links += [(n, 2**40, 1) for n in range(2_000, 3_000)]
    result = rows(help_components(spark.createDataFrame(links, LINKS_SCHEMA)))
    assert_same_rows(result, expected_components(links))


def test_k_core(spark, data_dir):
    assert_same_rows(
        rows(queries.help_core(spark, data_dir)), expected_cores(read_links(data_dir))
    )


def test_k_core_when_outer_shells_are_pruned_early(spark):
    rng = random.Random(3)
    links = [
        (n, rng.randrange(n), 1)
        for n in range(1, 150)
        for _ in range(1 + 200 // (n + 10))
    ]
    result = rows(
        help_core(spark.createDataFrame(links, LINKS_SCHEMA), sweeps_per_cycle=1)
    )
    assert_same_rows(result, expected_cores(links))
    assert len({core for _, _, core in result}) > 4


def test_k_core_on_high_diameter_graphs(spark):
    """Check a path ending in a cycle, and a ladder; naive iteration needs hundreds of rounds."""
    chain = [(n, n + 1, 1) for n in range(1_500)]
    cycle = [(2_000 + n, 2_000 + (n + 1) % 600, 1) for n in range(600)] + [
        (2_000, 0, 1)
    ]
    rails = [(n, n + 2, 1) for n in range(3_000, 3_800)]
    rungs = [(n, n + 1, 1) for n in range(3_000, 3_802, 2)]
    links = chain + cycle + rails + rungs
    result = rows(
        help_core(spark.createDataFrame(links, LINKS_SCHEMA), sweeps_per_cycle=1)
    )
    assert_same_rows(result, expected_cores(links))


def test_similar_responders(spark, data_dir):
    tags = dict(
        sql_rows(data_dir, "SELECT owneruserid, list(tag) FROM kept_by_tag GROUP BY 1")
    )
    assert_all_partners_found(
        rows(queries.similar_responders(spark, data_dir)), tags, 5
    )


@pytest.mark.parametrize("partners", [1, 2, 900])
def test_similar_sets_across_set_sizes(spark, partners):
    rng = random.Random(0)
    sets = [[1, 2, 3]] * 30 + [
        rng.sample(range(9), rng.randint(1, 6)) for _ in range(150)
    ]
    for size in (3, 15, 16, 17, 31, 32, 33, 64, 65, 130):
        base = rng.sample(range(600), 2 * size + 1)
        sets += [
            base[:size],
            base[size:-1],
            base[:-1],
            base,
            base[size // 3 : size // 3 + size],
        ]
    memberships = [(user, str(tag)) for user, tags in enumerate(sets) for tag in tags]
    result_df = similar_sets(
        spark.createDataFrame(memberships, ["owneruserid", "tag"]), partners
    )
    assert_all_partners_found(rows(result_df), dict(enumerate(sets)), partners)


def test_similar_sets_avoids_all_pairs_comparison_on_skewed_tags(spark):
    """An all-pairs comparison within either group would take billions of operations."""
    group_size, user = 50_000, F.col("owneruserid")
    unique_tags = [(3 * user + n).cast("string") for n in range(3)]
    similar_tags = F.array(unique_tags[0], *map(F.lit, "abcde"))
    dissimilar_tags = F.array(*unique_tags, *map(F.lit, "xyz"))
    tags = F.explode(F.when(user < group_size, similar_tags).otherwise(dissimilar_tags))
    memberships_df = (
        spark.range(2 * group_size).toDF("owneruserid").withColumn("tag", tags)
    )
    stats_df = similar_sets(memberships_df, 5).agg(
        F.count("*"), F.max(user), F.min("jaccard")
    )
    assert rows(stats_df) == [(5 * group_size, group_size - 1, 5 / 7)]


def test_low_cardinality_tags_use_banding_instead_of_full_bucket_scans(spark):
    rng = np.random.default_rng(0)
    has_tag = rng.permuted(np.tile(np.arange(60) < 12, (4_000, 1)), axis=1)
    users, tags = has_tag.nonzero()
    memberships_df = spark.createDataFrame(
        pa.table({"owneruserid": users, "tag": tags.astype(str)})
    )
    with mock.patch.object(
        stand_ins, "_thorough_pairs", wraps=stand_ins._thorough_pairs
    ) as spy:
        result = rows(similar_sets(memberships_df, 5))

    overlap = has_tag.astype(float) @ has_tag.T
    np.fill_diagonal(overlap, 0)
    assert all(
        jaccard == overlap[a, b] / (24 - overlap[a, b]) >= 0.5
        for a, b, jaccard in result
    )
    assert (
        len(set(result)) >= 0.97 * np.minimum((overlap >= 8).sum(axis=1), 5).sum() > 500
    )
    full_scan_pair_count = spy.call_args.args[0].agg(F.sum("shelved")).first()[0]
    assert (
        stand_ins._thorough_pairs(*spy.call_args.args).count()
        < full_scan_pair_count / 2
    )


def test_iterative_algorithms_drop_unreferenced_scratch_tables(spark):
    chain_df = spark.createDataFrame([(n, n + 1, 1) for n in range(40)], LINKS_SCHEMA)
    remaining = find_leaked_scratch_tables(
        spark, lambda: help_core(chain_df, sweeps_per_cycle=1)
    )
    assert [name for name in remaining if name != "settled"] == ["estimates"]
    assert "contracted" not in find_leaked_scratch_tables(
        spark, lambda: help_components(chain_df)
    )


def test_discards_final_iteration_if_modularity_decreases(spark):
    edges = [(f"tag {n % 7}", n % 11, 1 + n % 3) for n in range(40)]
    edges, snapshots = spark.createDataFrame(edges, ["tag", "owneruserid", "tie"]), []

    def decreasing_modularity(tags_df, total_weight):
        snapshots.append(tags_df.inputFiles())
        return 0.5 / len(snapshots)

    def run_job():
        assert (
            tag_areas.assign_tag_communities(edges, 0.01).inputFiles()
            == snapshots[0]
            != snapshots[1]
        )

    with mock.patch.object(tag_areas, "_modularity", decreasing_modularity):
        assert find_leaked_scratch_tables(spark, run_job) == ["labels"]


def test_recovers_ground_truth_tag_communities(spark):
    rng = random.Random(0)
    posts = []
    for pair_id in range(3_000):
        community_id = rng.randrange(5)
        specialist = 100 * community_id + rng.randrange(30)
        random_user = 100 * rng.randrange(5)
        responder = rng.choices([specialist, random_user, -7], [6, 1, 3])[0]
        posts += accepted_pair(
            pair_id, responder, tags=f"<{community_id}-{rng.randrange(12)}>"
        )
    communities_df = tag_communities(make_df(spark, "posts", posts))
    result = rows(communities_df, "tag", "community", "community_tags")
    assert len(result) == 60
    assert all(tag[0] == community[0] and size == 12 for tag, community, size in result)


def test_community_metrics_match_reference(spark, messy_site):
    query = "SELECT tag, list(delay_seconds / 60) FROM kept_by_tag GROUP BY tag"
    minutes = dict(sql_rows(messy_site, query))
    result = rows(queries.tag_communities(spark, messy_site))
    community = {row[0]: row[1] for row in result}
    expected = []
    for tag, delays in minutes.items():
        members = sorted(
            other for other in minutes if community[other] == community[tag]
        )
        label = max(members, key=lambda member: len(minutes[member]))
        tag_mean = geometric_mean(delays)
        pooled_mean = geometric_mean(
            [delay for member in members for delay in minutes[member]]
        )
        expected.append(
            (
                tag,
                label,
                len(members),
                len(delays),
                tag_mean,
                pooled_mean,
                tag_mean / pooled_mean,
            )
        )
    assert_same_rows(result, expected)
