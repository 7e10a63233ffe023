"""K-core decomposition of the help graph."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.graph.components import component_labels
from answerpace.graph.links import symmetrize_edges
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize, materialize_and_clean_up, release

# A chain search costs about as much as two cycles, so it only runs when convergence is slow.
_CYCLES_PER_CHAIN_SEARCH = 6


def help_core(links: DataFrame, sweeps_per_cycle: int = 6) -> DataFrame:
    """Compute each linked user's degree (``neighbours``) and exact ``core_number``.

    Estimates start at the degree and are repeatedly replaced by the h-index of the neighbours'
    estimates, which converges to the core numbers from above (Lu, Zhou, Zhang and Stanley, 2016).

    If no estimate drops below ``lower_bound`` in a cycle, none will in later cycles. Users at or
    below it have converged and are pruned, so the slow final sweeps only process the dense core.
    """
    edges = materialize(
        symmetrize_edges(links, "asker", "responder").distinct(), "neighbours"
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbours"))
    active = degrees.withColumn("estimate", F.col("neighbours"))
    converged, lower_bound, state = [], 1, active
    for cycle in count(1):
        initial_estimates = active.select("node", "estimate")
        if cycle % _CYCLES_PER_CHAIN_SEARCH == 0:
            initial_estimates = materialize_and_clean_up(
                partial(
                    _propagate_core_decrements, edges, initial_estimates, lower_bound
                ),
                "toppled",
            )
        estimates = initial_estimates
        for _ in range(sweeps_per_cycle):
            estimates = _h_index(edges, estimates, lower_bound)
        updated = active.withColumnRenamed("estimate", "previous").join(
            estimates, "node", "left"
        )
        prev_state = state
        state = materialize(updated.fillna({"estimate": lower_bound}), "estimates")
        release(prev_state, initial_estimates)
        decreased = state.filter(F.col("estimate") < F.col("previous"))
        min_decreased_estimate = decreased.agg(F.min("estimate")).first()[0]
        active = state.drop("previous")
        if min_decreased_estimate is None:
            release(edges)
            return union_by_name(*converged, active).toDF(
                "user_id", "neighbours", "core_number"
            )
        if min_decreased_estimate > lower_bound:
            lower_bound = min_decreased_estimate
            converged.append(
                materialize(active.filter(F.col("estimate") <= lower_bound), "settled")
            )
            active = active.filter(F.col("estimate") > lower_bound)
            prev_edges = edges
            edges = materialize(
                _induced_subgraph_edges(edges, active.select("node")), "edges"
            )
            release(prev_edges)


def _h_index(edges: DataFrame, estimates: DataFrame, lower_bound: int) -> DataFrame:
    """Return, per node, the largest h such that h neighbours have an estimate of at least h.

    Neighbours are pre-aggregated by estimate. The estimates sum to at most the number of edge rows,
    so a hub's window partition has no more rows than the square root of twice that number.
    """
    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("node").orderBy(F.desc("estimate"))
    )
    return (
        join_skewed(edges, estimates.toDF("neighbour", "estimate"), ["neighbour"])
        .groupBy("node", "estimate")
        .agg(F.count("*").alias("neighbours"))
        .select("node", F.least("estimate", cumulative_count).alias("supported"))
        .groupBy("node")
        .agg(F.greatest(F.max("supported"), F.lit(lower_bound)).alias("estimate"))
    )


def _propagate_core_decrements(
    edges: DataFrame, estimates: DataFrame, lower_bound: int
) -> DataFrame:
    """Decrement estimates along entire chains at once, instead of one node per sweep.

    A node's support is the number of neighbours whose estimate is at least its own. A critical node
    has no surplus support, so its estimate decreases when that of an equal-estimate neighbour does.
    A connected group of such nodes is therefore decremented if any has insufficient support.
    """
    node_estimate = F.col("estimate")
    neighbour_estimate = F.col("theirs")
    edge_estimates = join_skewed(
        edges, estimates.filter(node_estimate > lower_bound), ["node"]
    )
    edge_estimates = join_skewed(
        edge_estimates, estimates.toDF("neighbour", "theirs"), ["neighbour"]
    )
    surplus_support = (
        F.count_if(neighbour_estimate >= node_estimate) - F.max(node_estimate)
    ).alias("spare")
    critical_nodes = materialize(
        edge_estimates.groupBy("node").agg(surplus_support).filter(F.col("spare") <= 0),
        "brittle",
    )

    chain_edges = _induced_subgraph_edges(
        edge_estimates.filter(neighbour_estimate == node_estimate),
        critical_nodes.select("node"),
    )
    labels = component_labels(
        materialize(chain_edges.select("node", "neighbour"), "chains")
    )
    labels = materialize(labels, "chain-labels")
    labels_to_decrement = (
        labels.join(critical_nodes.filter(F.col("spare") < 0), "node")
        .select("label")
        .distinct()
    )
    nodes_to_decrement = join_skewed(
        labels, labels_to_decrement, ["label"], "left_semi"
    )
    new_estimate = node_estimate - F.isnotnull("label").cast("long")
    return estimates.join(nodes_to_decrement, "node", "left").select(
        "node", new_estimate.alias("estimate")
    )


def _induced_subgraph_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges = join_skewed(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    return edges
