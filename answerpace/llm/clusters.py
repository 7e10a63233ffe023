"""Cluster near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.graph.components import component_labels
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize


class DisjointSets:
    """Vectorised union-find over the rows of a single task.

    A task emits each row's root instead of its edges, so a dense cluster produces one edge per
    member rather than one per pair.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each node's connected component."""
    labels = component_labels(edges)
    labelled_nodes = materialize(
        nodes.select("node", "least_id").join(labels, "node"), "linked"
    )
    components = labelled_nodes.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    component_ids = join_skewed(labelled_nodes, components, ["label"]).select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "least_id")
    )
