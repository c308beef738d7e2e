"""Cluster near-duplicate links into connected components without enumerating all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklake.functions.keys import hash_bucket
from tracklake.operators.components import connected_components
from tracklake.scratch import staged

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 250_000


def local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def spanning_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce pairs of indices into ``nodes`` to a spanning forest of at most one link per node."""
    roots = nodes[local_component_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def find_component_roots(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` with its component ``root``, omitting the roots themselves.

    Each task first contracts a bounded bucket of links locally to reduce distributed iterations.
    """
    with staged(links) as staged_links:
        bucket = hash_bucket("node", slots=staged_links.count() // links_per_task + 1)
        buckets = staged_links.withColumn("share", bucket).groupBy("share")
        return connected_components(buckets.applyInArrow(_contract_links, LINKS_SCHEMA))


def _contract_links(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return spanning_links(nodes, *indices.reshape(2, -1))
