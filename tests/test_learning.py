"""Test model fitting, holdout accuracy, data leakage, and scoring with saved models."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerpace.learning import queries
from answerpace.learning.acceptance import (
    AcceptanceModel,
    answer_features,
    predict_accepted_answer,
)
from answerpace.learning.answer_delay import (
    DelayModel,
    predict_answer_delay,
    question_features,
)
from answerpace.learning.bootstrap import rank_confidence
from answerpace.learning.fair_speed import tag_adjusted_speed
from answerpace.learning.models import load_values
from answerpace.learning.routing import recommend_responders, route_questions
from answerpace.learning.segments import SegmentModel, responder_segments
from answerpace.sources.files import read_table, read_tables
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.sites import DAY, answer, make_df, question, accepted_pair

HOLDOUT_CUTOFF = "TIMESTAMP '2023-07-01'"


def contests(flip):
    """Build two-answer threads. ``flip`` swaps the accepted answer for holdout questions only."""
    posts = []
    for thread_id in range(0, 360, 3):
        asked_at = thread_id * DAY
        accepted_offset = 1 + ((thread_id % 4 == 0) != (flip and thread_id > 180))
        posts += [
            question(
                thread_id,
                asked_at,
                thread_id + accepted_offset,
                thread_id % 5,
                tags=f"<{thread_id % 2}>",
            ),
            answer(
                thread_id + 1,
                asked_at + 30 + thread_id,
                thread_id % 7,
                thread_id,
                body="x" * thread_id,
            ),
            answer(thread_id + 2, asked_at + 9_000, thread_id % 4, thread_id),
        ]
    return posts


def ridge_factors(pairs):
    """Fit speed factors to ``(responder, topic, log delay, weight)`` by dense ridge regression."""
    effect_index = {
        name: i for i, name in enumerate({name for pair in pairs for name in pair[:2]})
    }
    log_delays, weights = np.array([pair[2:] for pair in pairs], dtype=float).T
    design = np.zeros((len(pairs), len(effect_index)))
    for row, (user, topic, _, weight) in zip(design, pairs):
        row[[effect_index[user], effect_index[topic]]] = math.sqrt(weight)
    centred = np.sqrt(weights) * (log_delays - np.average(log_delays, weights=weights))
    penalty = math.sqrt(5) * np.eye(len(effect_index))
    coef = np.linalg.lstsq(
        np.vstack([design, penalty]), np.pad(centred, (0, len(effect_index)))
    )[0]
    return {user: math.exp(coef[effect_index[user]]) for user, *_ in pairs}


@pytest.mark.parametrize("site", ["messy_site", "small_site"])
def test_adjusted_speed_matches_ridge_regression(spark, request, site):
    data_dir = request.getfixturevalue(site)
    pairs = sql_rows(
        data_dir, "SELECT owneruserid, topic, ln(delay_seconds), 1 FROM kept"
    )
    result = rows(queries.tag_adjusted_speed(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        Counter(pair[0] for pair in pairs).items()
    )
    assert {row[0]: row[2] for row in result} == pytest.approx(
        ridge_factors(pairs), rel=1e-8
    )


def test_adjusted_speed_with_heavily_duplicated_thread(spark):
    threads = [(n % 7, f"t{n % 5}", 20 + n**2, 1 if n else 10_000) for n in range(60)]
    posts = [
        post
        for pair_id, (user, topic, delay, copies) in enumerate(threads)
        for post in accepted_pair(pair_id, user, delay, tags=f"<{topic}>") * copies
    ]
    expected = ridge_factors(
        [(u, t, math.log(delay), n**2) for u, t, delay, n in threads]
    )
    result_df = tag_adjusted_speed(make_df(spark, "posts", posts))
    assert dict(rows(result_df, "owneruserid", "speed_factor")) == pytest.approx(
        expected, rel=1e-7
    )


def test_rank_intervals_contain_reported_rank(spark, small_site):
    rank_query = (
        "SELECT owneruserid, rank() OVER (ORDER BY mean_time_delta) FROM listed"
    )
    result_df = queries.rank_confidence(spark, small_site)
    intervals = rows(result_df, "owneruserid", "speed_rank", "rank_low", "rank_high")
    assert_same_rows([row[:2] for row in intervals], sql_rows(small_site, rank_query))
    assert all(low <= rank <= high for _, rank, low, high in intervals)


@pytest.mark.parametrize("spread", [0.7, 1.5])
def test_rank_intervals_cover_true_ranks_and_narrow_with_sample_size(spark, spread):
    rng = np.random.default_rng(0)
    answer_counts = np.array([2, 3, 10] * 200)
    mean_log_delays = rng.normal(11, 1, len(answer_counts))
    owners = np.repeat(np.arange(len(answer_counts)), answer_counts).tolist()
    delays = np.exp(rng.normal(mean_log_delays[owners], spread)).round().tolist()
    posts = [
        post
        for n, pair in enumerate(zip(owners, delays))
        for post in accepted_pair(n, *pair)
    ]
    users = [{"id": user} for user in range(len(answer_counts))]
    result_df = rank_confidence(
        make_df(spark, "posts", posts), make_df(spark, "users", users)
    )

    _, low, high = np.array(
        sorted(rows(result_df, "owneruserid", "rank_low", "rank_high"))
    ).T
    true_ranks = mean_log_delays.argsort().argsort() + 1
    is_covered = (low <= true_ranks) & (true_ranks <= high)
    assert all(is_covered[answer_counts == count].mean() >= 0.9 for count in (2, 3, 10))
    widths = [(high - low)[answer_counts == count].mean() for count in (2, 3, 10)]
    assert 0.8 * len(answer_counts) > widths[0] > widths[1] > widths[2]


def test_rank_intervals_do_not_depend_on_partitioning(spark, messy_site):
    posts_df, users_df = read_tables(spark, messy_site, "posts", "users")
    expected = rows(rank_confidence(posts_df, users_df, replicates=20))
    assert_same_rows(
        rows(rank_confidence(posts_df.repartition(7), users_df, replicates=20)),
        expected,
    )
    assert all(1 <= low <= high <= len(expected) for *_, low, high in expected)


def test_delay_model_beats_mean_baseline_and_scores_after_reload(
    spark, large_site, tmp_path
):
    posts_df = read_table(spark, large_site, "posts")
    result = predict_answer_delay(posts_df, str(tmp_path)).toPandas()
    holdout = result[result.held_out]
    train_mean = result[~result.held_out].log_delay.mean()
    rmse = math.sqrt(((holdout.predicted_log_delay - holdout.log_delay) ** 2).mean())
    baseline = math.sqrt(((train_mean - holdout.log_delay) ** 2).mean())
    assert rmse <= 0.96 * baseline
    expected = {"questions": len(holdout), "rmse": rmse, "baseline_rmse": baseline}
    assert load_values(spark, f"{tmp_path}/evaluation") == pytest.approx(expected)

    scored_df = DelayModel.load(spark, str(tmp_path)).predict(
        question_features(posts_df)
    )
    predictions = dict(rows(scored_df, "question_id", "predicted_log_delay"))
    assert [
        predictions[qid] for qid in result.question_id
    ] == result.predicted_log_delay.tolist()


def test_delay_labels_on_messy_rows(spark, messy_site):
    expected = sql_rows(
        messy_site,
        f"""SELECT question_id, min(question_ts) >= {HOLDOUT_CUTOFF}, ln(min(delay_seconds))
            FROM kept WHERE question_id IS NOT NULL GROUP BY question_id""",
    )
    result = rows(queries.predict_answer_delay(spark, messy_site))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(math.isfinite(row[3]) for row in result)


def test_acceptance_model_beats_chance_and_scores_after_reload(
    spark, large_site, tmp_path
):
    posts_df = read_table(spark, large_site, "posts")
    result = predict_accepted_answer(posts_df, str(tmp_path)).toPandas()
    result["answers"] = result.groupby("question_id").answer_id.transform("size")
    holdout = result[result.held_out & result.is_accepted]
    loss = -np.log(holdout.probability).mean()
    baseline = np.log(holdout.answers).mean()
    assert loss <= 0.92 * baseline
    expected = {"questions": len(holdout), "loss": loss, "baseline_loss": baseline}
    assert load_values(spark, f"{tmp_path}/evaluation") == pytest.approx(expected)

    thread = [
        question(1, 0),
        answer(2, 60, 5, parent=1),
        answer(3, 9 * DAY, 5, parent=1),
    ]
    model = AcceptanceModel.load(spark, str(tmp_path))
    scored_df = model.predict(answer_features(make_df(spark, "posts", thread)))
    probabilities = dict(rows(scored_df, "answer_id", "probability"))
    assert probabilities[2] > probabilities[3] == pytest.approx(1 - probabilities[2])


def test_acceptance_probabilities_on_messy_rows(spark, messy_site):
    expected = sql_rows(
        messy_site,
        f"""SELECT q.id, a.id, asked >= {HOLDOUT_CUTOFF}, a.id = accepted AS won
            FROM (SELECT id, min(created_ts) AS asked, max(acceptedanswerid) AS accepted
                  FROM dated_posts WHERE posttypeid = 1 GROUP BY id) q
            JOIN (SELECT DISTINCT parentid, id FROM dated_posts WHERE posttypeid = 2) a
              ON a.parentid = q.id
            WINDOW thread AS (PARTITION BY q.id)
            QUALIFY count(*) OVER thread > 1 AND bool_or(won) OVER thread""",
    )
    result = rows(queries.predict_accepted_answer(spark, messy_site))
    assert_same_rows([row[:4] for row in result], expected)
    totals = Counter()
    for question_id, *_, probability in result:
        assert probability > 0
        totals[question_id] += probability
    assert list(totals.values()) == pytest.approx([1] * len(totals))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (predict_answer_delay, ["question_id", "predicted_log_delay"]),
        (predict_accepted_answer, ["answer_id", "probability"]),
        (recommend_responders, ["question_id", "place", "owneruserid"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, job, columns):
    original, flipped = (
        rows(
            job(make_df(spark, "posts", contests(flip)), str(tmp_path / str(flip))),
            *columns,
        )
        for flip in (False, True)
    )
    assert original
    assert_same_rows(original, flipped)


def test_routing_beats_popularity_baseline(spark, large_site, tmp_path):
    recommended = defaultdict(set)
    routed_df = recommend_responders(
        read_table(spark, large_site, "posts"), str(tmp_path)
    )
    for question_id, _, user in rows(routed_df):
        recommended[question_id].add(user)
    pairs = sql_rows(
        large_site, "SELECT question_id, owneruserid, answer_ts FROM kept ORDER BY 2"
    )
    train_counts = Counter(
        user for _, user, ts in pairs if ts.date() < datetime.date(2023, 7, 1)
    )
    top_responders = {user for user, _ in train_counts.most_common(3)}
    holdout = [(qid, user) for qid, user, _ in pairs if qid in recommended]
    question_count = len({qid for qid, _ in holdout})
    hit_rate = (
        len({qid for qid, user in holdout if user in recommended[qid]}) / question_count
    )
    baseline = (
        len({qid for qid, user in holdout if user in top_responders}) / question_count
    )
    assert hit_rate > baseline
    expected = {
        "questions": question_count,
        "hit_rate": hit_rate,
        "baseline_hit_rate": baseline,
    }
    assert load_values(spark, f"{tmp_path}/evaluation") == pytest.approx(expected)

    unseen_df = make_df(
        spark, "posts", [question(1, 0, tags="<never seen>"), question(2, 0)]
    )
    assert (
        route_questions(unseen_df, spark.read.parquet(f"{tmp_path}/routes")).count()
        == 6
    )


def test_every_holdout_question_gets_three_training_responders(spark, messy_site):
    holdout_query = f"SELECT DISTINCT id FROM dated_posts WHERE posttypeid = 1 AND created_ts >= {HOLDOUT_CUTOFF}"
    train_users = sql_rows(
        messy_site, f"SELECT owneruserid FROM kept WHERE answer_ts < {HOLDOUT_CUTOFF}"
    )
    result = rows(queries.recommend_responders(spark, messy_site))
    expected = [
        (qid, rank)
        for (qid,) in sql_rows(messy_site, holdout_query)
        for rank in (1, 2, 3)
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert len({(qid, user) for qid, _, user in result}) == len(result)
    assert {row[2:] for row in result} <= set(train_users)


def test_routing_recommends_fewer_users_if_fewer_exist(spark, tmp_path):
    posts_df = make_df(
        spark, "posts", accepted_pair(1, 7) + accepted_pair(2, 8, asked=300 * DAY)
    )
    assert rows(recommend_responders(posts_df, str(tmp_path))) == [(4, 1, 7)]


def test_segments_are_converged_clusters(spark, large_site, tmp_path):
    segments_df = responder_segments(
        read_table(spark, large_site, "posts"), str(tmp_path / "model")
    )
    result = rows(segments_df)
    query = """SELECT owneruserid, answers_count, mean_time_delta
                FROM owners WHERE answers_count >= 2"""
    assert_same_rows([row[:3] for row in result], sql_rows(large_site, query))

    points, segments = np.log([row[1:3] for row in result]), np.array(
        [row[3] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()

    model = SegmentModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        rows(model.assign(segments_df.withColumn("segment", F.lit(-1)))), result
    )


def test_identical_responders_share_one_segment(spark, tmp_path):
    posts_df = make_df(
        spark, "posts", [post for n in range(6) for post in accepted_pair(n, n % 3)]
    )
    assert (
        rows(responder_segments(posts_df, str(tmp_path / "model")), "segment")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("job", [predict_answer_delay, predict_accepted_answer])
@pytest.mark.parametrize(
    "threads", [slice(0, 3), slice(-3, None)], ids=["trains", "held out"]
)
def test_models_handle_single_thread_input(spark, tmp_path, job, threads):
    result = rows(job(make_df(spark, "posts", contests(False)[threads]), str(tmp_path)))
    assert result and all(math.isfinite(row[-1]) for row in result)
