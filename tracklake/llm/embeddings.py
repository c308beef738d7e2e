"""Near-duplicate detection for embeddings using a robust-pruned nearest neighbour graph.

Identical vectors are deduplicated into one node. Each node is assigned to its nearest clusters,
and each cluster is split into shards of bounded size. A graph is built per shard, and each node's
adjacency lists are merged across shards. Every node then runs a range search over all shards of
its clusters, and candidates are verified in double precision. Tasks emit only counts and spanning
edges.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import rows_to_lists, to_lists, to_matrix
from tracklake.llm.frames import bounded_sample, is_finite
from tracklake.llm.linking import find_component_roots, local_component_roots
from tracklake.llm.vector_graph import (
    NO_NODE,
    build_graph,
    cluster_centres,
    range_search,
    l2_normalize,
)
from tracklake.operators.joins import repartition_for_fanout, lookup_join
from tracklake.scratch import IterationState, broadcast_if_small, materialize, staged

SAMPLE_PER_CENTRE = 16
CLUSTER_ITERATIONS = 6
ROWS_PER_BATCH = 1024
# Maximum total number of vector components in the audit blocks that share one table scan.
AUDIT_COMPONENTS = 2 << 20
# Also expand points this far below the threshold, since their neighbours may be in range.
RANGE_MARGIN = 0.05
LINK_STATS_SCHEMA = "node long, root long, n_nodes long, n_links long"


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for the graph index and its recall audit.

    A cluster is defined by a centroid plus an offset. There are at most ``max_centres`` of each,
    fitted on at most ``SAMPLE_PER_CENTRE`` times as many vectors; all vectors are still indexed.
    The audit compares blocks of about ``audit_rows`` vectors against all others by brute force,
    until ``audit_linked`` audited vectors have a neighbour or the input is exhausted. While recall
    is below ``target_recall``, ``overlap`` and ``beam`` are doubled, up to ``widenings`` times.
    """

    shard_size: int = 1024
    max_centres: int = 4096
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_rows: int = 2000
    target_recall: float = 0.95
    widenings: int = 3
    audit_linked: int = 100


def find_near_duplicates(
    df: DataFrame,
    threshold: float = 0.9,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link vectors found with cosine similarity >= ``threshold`` and label connected components.

    Returns one row per input row with its id, ``n_links`` (links to other rows), ``component_id``
    (the smallest id in its component), ``kept`` (whether that is the row's own id) and the audited
    ``recall`` of the run. Recall is null if there are multiple distinct vectors but no pair meets
    the threshold.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other and each appear in the
    output. Rows with a null id are linked but do not determine the component id. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector_col = F.col(vector)
    is_valid = is_finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    df = df.select(
        F.col(id_column).alias("id"), F.when(is_valid, vector_col).alias("vector")
    )
    by_vector = df.filter("vector IS NOT NULL").groupBy("vector")
    with staged(
        by_vector.agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    ) as distinct_df:
        numbered_df = distinct_df.withColumn("node", F.monotonically_increasing_id())
        nodes_df = materialize(numbered_df.withColumn("draw", F.xxhash64("vector")))
    link_stats_df, recall = _search_with_recall_audit(nodes_df, threshold, settings)

    roots_df = find_component_roots(
        link_stats_df.filter("node != root").select("node", "root")
    )
    counts_df = link_stats_df.groupBy("node").agg(F.sum("n_links").alias("found"))
    linked_df = (
        nodes_df.join(roots_df, "node", "left")
        .join(counts_df, "node", "left")
        .selectExpr(
            "vector",
            "least",
            "coalesce(root, node) AS root",
            "coalesce(found, 0) + copies - 1 AS links",
        )
    )
    component_ids_df = linked_df.groupBy("root").agg(F.min("least").alias("name"))
    component_id = F.coalesce("name", "id")
    return lookup_join(
        df, lookup_join(linked_df, component_ids_df, ["root"]), ["vector"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.expr("coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _search_with_recall_audit(
    nodes_df: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    n_nodes, dim = nodes_df.selectExpr("count(*)", "max(size(vector))").first()
    if n_nodes < 2:
        return (
            nodes_df.selectExpr(
                "node", "node AS root", "0L AS n_nodes", "0L AS n_links"
            ),
            1.0,
        )
    audit_sample = _sample_audit_nodes(nodes_df, n_nodes, dim, threshold, settings)
    state = IterationState()
    with staged(nodes_df.sparkSession.createDataFrame(audit_sample)) as ground_truth_df:
        centroids, offsets = _fit_clusters(nodes_df, n_nodes, dim, threshold, settings)
        for _ in range(settings.widenings + 1):
            clusters = _nearest_clusters(centroids, offsets, settings.overlap)
            with staged(
                nodes_df.drop("least").withColumn("clusters", clusters)
            ) as clustered_df:
                with staged(
                    _shard_counts(clustered_df, settings.shard_size)
                ) as shard_counts_df:
                    link_stats_df = state.advance(
                        _build_and_search_graph(
                            clustered_df, shard_counts_df, threshold, settings
                        )
                    )
            recall = _estimate_recall(link_stats_df, ground_truth_df)
            if recall is None or recall >= settings.target_recall:
                return link_stats_df, recall
            settings = replace(
                settings, overlap=2 * settings.overlap, beam=2 * settings.beam
            )
    warnings.warn(f"the audited recall is only {recall:.3f}", stacklevel=3)
    return link_stats_df, recall


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int = 1) -> np.ndarray:
    return l2_normalize(to_matrix(vectors, dim).astype(float))


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // ROWS_PER_BATCH + 1)


def _fit_clusters(
    nodes_df: DataFrame,
    n_nodes: int,
    dim: int,
    threshold: float,
    settings: GraphSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit centroids and shared residual offsets, so that a few of each define many clusters.

    Centroids, and clusters sharing a centroid, are separated by at least the link radius. Closer
    spacing would fragment a group of near duplicates across many clusters.
    """
    n_clusters = math.ceil(n_nodes * settings.overlap / settings.shard_size)
    n_centroids = min(n_clusters, settings.max_centres)
    n_offsets = min(math.ceil(n_clusters / n_centroids), settings.max_centres)
    sample_df = bounded_sample(
        nodes_df, F.col("draw"), SAMPLE_PER_CENTRE * n_centroids
    ).select("vector")
    points = _to_unit_vectors(sample_df.toArrow()["vector"], dim).astype(np.float32)
    centroids = _drop_similar_vectors(
        cluster_centres(points, n_centroids, CLUSTER_ITERATIONS), threshold
    )
    radius = math.sqrt(2 - 2 * threshold)
    assignments = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_into_batches(points)]
    )
    residuals = points - centroids[assignments]
    residuals = residuals[np.linalg.norm(residuals, axis=1) > radius]
    offsets = np.zeros((1, dim), np.float32)
    if n_offsets > 1 and len(residuals):
        directions = _drop_similar_vectors(
            cluster_centres(l2_normalize(residuals), n_offsets - 1, CLUSTER_ITERATIONS),
            0.5,
        )
        offsets = np.vstack([offsets, radius * directions])
    return centroids, offsets


def _drop_similar_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Keep unit vectors whose cosine similarity to every earlier one is below ``threshold``."""
    return vectors[~np.tril(vectors @ vectors.T >= threshold, -1).any(axis=1)]


def _nearest_clusters(
    centroids: np.ndarray, offsets: np.ndarray, overlap: int
) -> Column:
    """Return each vector's ``overlap`` nearest cluster ids, probing only its nearest centroids."""

    def top_k_indices(scores: np.ndarray) -> np.ndarray:
        k = min(overlap, scores.shape[1])
        return np.argpartition(-scores, k - 1)[:, :k]

    def assign_clusters(points: np.ndarray, cluster_bias: np.ndarray) -> np.ndarray:
        similarities = points @ centroids.T
        top_centroids = top_k_indices(similarities)
        scores = (
            np.take_along_axis(similarities, top_centroids, 1)[:, :, None]
            - cluster_bias[top_centroids]
        )
        scores += (points @ offsets.T)[:, None, :]
        probe_idx, offset_idx = np.divmod(
            top_k_indices(scores.reshape(len(points), -1)), len(offsets)
        )
        return (
            np.take_along_axis(top_centroids, probe_idx, 1) * len(offsets) + offset_idx
        )

    @F.arrow_udf("array<long>")
    def nearest_clusters_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cluster_bias = centroids @ offsets.T + (offsets**2).sum(axis=1) / 2
        for vectors in batches:
            for batch in _split_into_batches(
                _to_unit_vectors(vectors, centroids.shape[1]).astype(np.float32)
            ):
                yield rows_to_lists(assign_clusters(batch, cluster_bias))

    return nearest_clusters_udf("vector")


def _shard_counts(clustered_df: DataFrame, shard_size: int) -> DataFrame:
    """Compute the ``shards`` per ``cluster`` needed to keep shards within twice ``shard_size``."""
    by_cluster = clustered_df.select(F.explode("clusters").alias("cluster")).groupBy(
        "cluster"
    )
    return by_cluster.agg(F.expr(f"int(ceil(count(*) / {2 * shard_size})) AS shards"))


def _build_and_search_graph(
    clustered_df: DataFrame,
    shard_counts_df: DataFrame,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Build and search the graph, returning per-tile link statistics for each linked node."""
    shard_counts_df = broadcast_if_small(shard_counts_df)

    def assign_shards(nodes_df: DataFrame) -> DataFrame:
        exploded_df = nodes_df.withColumn("cluster", F.explode("clusters"))
        joined_df = lookup_join(exploded_df, shard_counts_df, ["cluster"])
        return joined_df.withColumn("shard", F.pmod("draw", "shards"))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        return _build_adjacency(shard.sort_by("draw"), settings)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile.sort_by("draw"), threshold, settings.beam)

    by_shard = repartition_for_fanout(
        assign_shards(clustered_df), "cluster", "shard"
    ).groupBy("cluster", "shard")
    adjacency_df = by_shard.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged_neighbours = F.expr(
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
    )
    graph_df = clustered_df.join(
        adjacency_df.groupBy("node").agg(merged_neighbours), "node"
    )
    # A tile is a single shard or a pair of shards from the same cluster.
    tile_sql = "explode(transform(sequence(0, shards - 1), other -> sort_array(array(shard, other))))"
    tiles_df = repartition_for_fanout(
        assign_shards(graph_df).withColumn("tile", F.expr(tile_sql)), "cluster", "tile"
    )
    return tiles_df.groupBy("cluster", "tile").applyInArrow(
        search_tile, LINK_STATS_SCHEMA
    )


def _build_adjacency(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    nodes = shard["node"].to_numpy()
    points = _to_unit_vectors(shard["vector"]).astype(np.float32)
    graph = build_graph(points, settings.degree, settings.beam, settings.alpha)
    rows, cols = np.nonzero(graph != NO_NODE)
    neighbours = to_lists(nodes[graph[rows, cols]], rows, len(nodes))
    return pa.table({"node": nodes, "neighbours": neighbours})


def _local_graph(nodes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return the subgraph induced by ``nodes``, with node ids mapped to local indices."""
    order = np.argsort(nodes)
    local_idx = order[np.searchsorted(nodes, neighbours, sorter=order) % len(nodes)]
    graph = np.sort(
        np.where(nodes[local_idx] == neighbours, local_idx, NO_NODE), axis=1
    )[:, ::-1]
    return graph[:, : (graph != NO_NODE).sum(axis=1).max(initial=1)]


def _count_tile_links(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Search within one shard, or in both directions between two shards, and count the links."""
    nodes, row_counts, shard_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "shard")
    )
    points_f64 = _to_unit_vectors(tile["vector"])
    neighbours = to_matrix(tile["neighbours"], fill=NO_NODE)
    points = points_f64.astype(np.float32)
    candidates = np.zeros((len(nodes), len(nodes)), bool)
    left_shard, right_shard = tile["tile"][0].as_py()
    for shard_pair in {(left_shard, right_shard), (right_shard, left_shard)}:
        query_idx, target_idx = (
            np.flatnonzero(shard_ids == shard_id) for shard_id in shard_pair
        )
        if len(target_idx):
            graph = _local_graph(nodes[target_idx], neighbours[target_idx])
            queries = None if left_shard == right_shard else points[query_idx]
            candidates[np.ix_(query_idx, target_idx)] = range_search(
                points[target_idx], graph, queries, beam_width, threshold - RANGE_MARGIN
            )

    # Count each pair only in its lowest shared cluster to avoid double counting.
    clusters = to_matrix(tile["clusters"])
    for lower_cluster in np.unique(clusters[clusters < tile["cluster"][0].as_py()]):
        member_idx = np.flatnonzero((clusters == lower_cluster).any(axis=1))
        candidates[np.ix_(member_idx, member_idx)] = False
    links = _verify_pairs(np.triu(candidates | candidates.T, 1), points_f64, threshold)
    links |= links.T
    linked_idx = np.flatnonzero(links.any(axis=1))
    roots = np.arange(len(nodes))
    for batch in np.array_split(linked_idx, len(linked_idx) // 128 + 1):
        left, right = np.nonzero(links[batch])
        roots = local_component_roots(len(nodes), roots[batch[left]], roots[right])[
            roots
        ]
    n_links = np.einsum("ij,j->i", links, row_counts)
    columns = {
        "node": nodes,
        "root": nodes[roots],
        "n_nodes": links.sum(1),
        "n_links": n_links,
    }
    return pa.table(columns).take(linked_idx)


def _verify_pairs(
    candidates: np.ndarray, points: np.ndarray, threshold: float
) -> np.ndarray:
    """Keep candidate pairs whose double-precision cosine similarity meets the threshold."""
    for row in np.flatnonzero(candidates.any(axis=1)):
        cols = np.flatnonzero(candidates[row])
        candidates[row, cols] = points[cols] @ points[row] >= threshold
    return candidates


def _sample_audit_nodes(
    nodes_df: DataFrame,
    n_nodes: int,
    dim: int,
    threshold: float,
    settings: GraphSettings,
) -> pa.Table:
    """Sample enough nodes with neighbours to audit recall. Empty only if no such nodes exist."""
    n_blocks = math.ceil(n_nodes / settings.audit_rows)
    block_id = F.pmod(F.xxhash64("draw"), F.lit(n_blocks))
    max_blocks_per_scan = AUDIT_COMPONENTS // (settings.audit_rows * dim)
    count_tables, n_sampled, start = [], 0, 0
    while start < n_blocks:
        end = start + max(1, min(start, max_blocks_per_scan))
        sample = (
            nodes_df.filter(block_id.between(start, end - 1))
            .select("node", "vector")
            .toArrow()
        )
        if len(sample):
            count_tables.append(
                _count_true_neighbours(nodes_df, sample, dim, threshold).toArrow()
            )
        n_sampled, start = n_sampled + len(sample), end
        if n_sampled >= settings.audit_rows and sum(map(len, count_tables)) >= max(
            settings.audit_linked, 1
        ):
            break
    # Combine chunks because Spark stops reading an Arrow table at its first empty chunk.
    return pa.concat_tables(count_tables).combine_chunks()


def _count_true_neighbours(
    nodes_df: DataFrame, sample: pa.Table, dim: int, threshold: float
) -> DataFrame:
    """Count each sampled node's neighbours within the threshold by brute force, as ``n_true``."""
    query_ids = sample["node"].to_numpy()
    queries = _to_unit_vectors(sample["vector"], dim)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            points = _to_unit_vectors(batch["vector"], dim)
            for batch_ids, batch_points in zip(
                _split_into_batches(node_ids), _split_into_batches(points)
            ):
                for rows in _split_into_batches(np.arange(len(query_ids))):
                    is_neighbour = (queries[rows] @ batch_points.T >= threshold) & (
                        query_ids[rows, None] != batch_ids
                    )
                    counts[rows] += is_neighbour.sum(axis=1)
        yield pa.record_batch({"node": query_ids, "in_range": counts}).filter(
            counts > 0
        )

    counts_df = nodes_df.select("node", "vector").mapInArrow(
        count_neighbours, "node long, in_range long"
    )
    return counts_df.groupBy("node").agg(F.sum("in_range").alias("n_true"))


def _estimate_recall(
    link_stats_df: DataFrame, ground_truth_df: DataFrame
) -> float | None:
    """Return the lower of per-link and per-node recall, so large groups cannot mask small ones."""
    audited_df = lookup_join(
        link_stats_df, broadcast_if_small(ground_truth_df), ["node"], "left_semi"
    )
    retrieved_df = audited_df.groupBy("node").agg(F.sum("n_nodes").alias("n_found"))
    comparison_df = ground_truth_df.join(retrieved_df, "node", "left").fillna(0)
    recall_sql = "if(count(*) > 0, least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1D), NULL)"
    return comparison_df.selectExpr(recall_sql).first()[0]
