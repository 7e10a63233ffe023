"""Bootstrap confidence intervals for the report's responder ranks."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.functions.means import weighted_total
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import with_continuous_rank, with_rank
from answerpace.operators.pairs import kept_pairs
from answerpace.operators.responders import (
    delay_stats,
    having_min_answers,
    mean_delay_sort_key,
)
from answerpace.operators.users import filter_known_users
from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize

# Log delays are quantized to 1 / _LOG_SCALE, so sums are exact and residuals have low cardinality.
_LOG_SCALE = 256
_POOL_SIZE = 1_024

# Maximum residuals drawn per mean. Larger samples are approximated by rescaling the variance.
_MAX_DRAWS = 8


def rank_confidence(
    posts: DataFrame,
    users: DataFrame,
    confidence: float = 0.95,
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each eligible responder's ``speed_rank`` with bounds ``rank_low`` and ``rank_high``.

    A responder may have too few delays to estimate a variance, so this residual bootstrap pools
    the deviations of all log delays from their responder's mean. Each replicate perturbs a
    responder's mean log delay by the mean of one sampled residual per delay, then recomputes the
    ranks. Small-sample means are first shrunk towards the global mean (empirical Bayes), since
    their extremes are mostly noise. Duplicate pairs count as one observation. The interval always
    contains the observed rank.
    """
    if not 0 < confidence < 1 or replicates < 2:
        raise ValueError(
            "The confidence must lie between 0 and 1, over at least 2 replicates"
        )
    log_delay = (
        F.rint(F.log("delay_seconds") * _LOG_SCALE).cast("long").alias("log_delay")
    )
    pairs = kept_pairs(posts).select(
        "owneruserid", "delay_seconds", "weight", log_delay
    )
    pairs = materialize(pairs, "delays")
    log_means = pairs.groupBy("owneruserid").agg(
        F.count("*").alias("delays"),
        (weighted_total("log_delay", F.lit(1)).cast("double") / F.count("*")).alias(
            "level"
        ),
    )
    responders = filter_known_users(
        having_min_answers(delay_stats(pairs, "owneruserid")), users
    )
    responders = materialize(responders.join(log_means, "owneruserid"), "responders")

    means = _resampled_means(
        responders, _pooled_residuals(pairs, responders), replicates, seed
    )
    tail_size = math.floor((replicates - 1) * (1 - confidence) / 2)
    ranks = F.sort_array(F.collect_list("rank"))
    # A responder has one rank per replicate, spread across all tasks, so partial aggregation
    # would not reduce the shuffle.
    intervals = (
        with_continuous_rank(means, ["replicate"], "mean")
        .repartition("owneruserid")
        .groupBy("owneruserid")
        .agg(
            ranks[tail_size].alias("rank_low"),
            ranks[replicates - 1 - tail_size].alias("rank_high"),
        )
    )
    observed_ranks = with_rank(responders, mean_delay_sort_key()).select(
        "owneruserid",
        "answers_count",
        "mean_time_delta",
        F.col("rank").alias("speed_rank"),
    )
    return (
        observed_ranks.join(intervals, "owneruserid")
        .withColumn("rank_low", F.least("rank_low", "speed_rank"))
        .withColumn("rank_high", F.greatest("rank_high", "speed_rank"))
    )


def _pooled_residuals(pairs: DataFrame, responders: DataFrame) -> list[int]:
    """Return evenly spaced quantiles of all residuals, from a histogram of a few thousand bins.

    Residuals from a sample mean underestimate the variance, so Bessel's correction is applied.
    """
    sample_size = F.col("delays")
    residual = (F.col("log_delay") - F.col("level")) * F.sqrt(
        sample_size / (sample_size - 1)
    )
    repeat_responders = responders.filter(sample_size > 1).select(
        "owneruserid", "delays", "level"
    )
    histogram = (
        join_skewed(pairs, repeat_responders, ["owneruserid"])
        .groupBy(F.rint(residual))
        .count()
    )
    values, counts = zip(*sorted(histogram.collect()) or [(0, 1)])
    quantile_positions = (np.arange(_POOL_SIZE) + 0.5) / _POOL_SIZE * sum(counts)
    return [
        int(values[index])
        for index in np.searchsorted(np.cumsum(counts), quantile_positions)
    ]


def _resampled_means(
    responders: DataFrame, pool: list[int], replicates: int, seed: int
) -> DataFrame:
    """Sample a geometric ``mean`` delay for each responder in each ``replicate``.

    Sampling is hash-based, so it is deterministic across task retries and repartitioning.
    """
    residuals = F.split(F.lit(" ".join(map(str, pool))), " ").cast("array<int>")
    num_draws = F.least("delays", F.lit(_MAX_DRAWS))
    residual_sum = F.lit(0)
    for draw in range(_MAX_DRAWS):
        row_hash = F.xxhash64(F.lit(seed), F.lit(draw), "owneruserid", "replicate")
        sampled_residual = F.get(
            residuals, F.pmod(row_hash, F.lit(len(pool))).cast("int")
        )
        residual_sum += F.when(num_draws > draw, sampled_residual).otherwise(0)
    error = residual_sum / F.sqrt(num_draws * F.col("delays"))

    sampling_var = float(np.var(pool)) / F.col("delays")
    prior_mean, prior_var = (
        responders.agg(F.avg("level"), F.var_pop("level") - F.avg(sampling_var))
        .fillna(0)
        .first()
    )
    reliability = max(prior_var, 1.0) / (max(prior_var, 1.0) + sampling_var)
    log_mean = (
        prior_mean
        + reliability * (F.col("level") - prior_mean)
        - F.sqrt(reliability) * error
    )
    return (
        responders.repartition(
            shuffle_partitions(responders.sparkSession), "owneruserid"
        )
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .select("owneruserid", "replicate", F.exp(log_mean / _LOG_SCALE).alias("mean"))
    )
