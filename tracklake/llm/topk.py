"""Exact top-k search by integer inner product, over impact-ordered indexes.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one query block. Only the local top-k hits are shuffled and
merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import hash_bucket
from tracklake.llm.arrays import positions_in_runs, to_matrix
from tracklake.llm.frames import is_finite
from tracklake.operators.joins import repartition_for_fanout
from tracklake.operators.ranking import top_per_group

IMPACT_BITS = 7
QUERY_BATCH_SIZE = 128
RESCORED_PER_RESULT = 16
PAIR_BATCH_SIZE = 8192
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all are finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(F.col(vector)), scaled)


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` rows with the highest inner product per query, excluding its own id.

    Both inputs must have integer ids and integer vectors; other columns are ignored. The result
    has ``query_id``, a 1-based ``rank``, the row's id and ``score``. Ties go to the smaller id.

    Rows with a null id, vector or vector component are dropped. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. Duplicate corpus rows are preserved in the result.
    Queries are deduplicated by id, keeping the smallest vector. If either input is empty, the
    result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, queries = (
        _filter_valid_vectors(df, id_column, vector) for df in (corpus, queries)
    )
    n_shards = max(1, math.ceil(corpus.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    # Cap duplicates to avoid skew: they hash to the same shard, and at most k can be returned.
    capped_copies = F.explode(
        F.array_repeat(F.lit(0), F.least("count", F.lit(k)).cast("int"))
    )
    corpus = (
        corpus.groupBy("id", "vector")
        .count()
        .withColumn("count", capped_copies)
        .drop("count")
    )
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, hash_bucket("id", "vector", slots=n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return repartition_for_fanout(replicated, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = ImpactIndex(shard).search(block, k) if len(shard) and len(block) else []
        return pa.Table.from_batches(hits, HITS_SCHEMA)

    tiles = group_by_tile(corpus, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_hits.select("query_id", "rank", F.col("id").alias(id_column), "score")


class ImpactIndex:
    """Inverted index of one shard, with postings segmented by dimension and quantized impact.

    Segments are sorted by descending absolute impact and grouped into one tier per power of two.
    Each tier stores the norm of every vector's residual, the part not yet scored. By the
    Cauchy-Schwarz inequality, this bounds the remaining score error for a unit-length query.
    """

    def __init__(self, shard: pa.Table) -> None:
        self.ids = shard["id"].to_numpy()
        self.vectors = to_matrix(shard["vector"])
        weights = self.vectors.astype(float)
        self._largest = np.abs(weights).max()
        step = max(1.0, np.ceil(self._largest / (2**IMPACT_BITS - 1)))
        impacts = np.rint(weights / step)
        norms = np.linalg.norm(impacts * step, axis=1) + np.linalg.norm(weights, axis=1)
        rounding_error = (weights.shape[1] + 4) * np.finfo(np.float32).eps * norms
        self.tiers = []
        for bit in reversed(range(IMPACT_BITS)):
            included = np.where(np.abs(impacts) >= 2**bit, impacts, 0)
            segments = _build_segments(
                np.where(np.abs(included) < 2 ** (bit + 1), included * step, 0)
            )
            error_bound = (
                np.linalg.norm(weights - included * step, axis=1) + rounding_error
            )
            if segments or bit == 0:
                self.tiers.append((segments, error_bound.astype(np.float32)))

    def search(self, block: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the shard's exact top ``k`` hits for each query in the block."""
        n_dims = self.vectors.shape[1]
        for batch in block.to_batches(QUERY_BATCH_SIZE):
            ids = batch["id"].to_numpy()
            vectors = to_matrix(batch["vector"], n_dims)[:, :n_dims]
            for query_idx, row_idx in self.possible_members(ids, vectors, k):
                scores = self._rescore(vectors, query_idx, row_idx)
                order = np.lexsort((self.ids[row_idx], ~scores, query_idx))
                top = order[positions_in_runs(query_idx[order]) < k]
                yield pa.record_batch(
                    [ids[query_idx[top]], self.ids[row_idx[top]], scores[top]],
                    HITS_SCHEMA,
                )

    def possible_members(
        self, ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, row) index pairs using score-at-a-time accumulation.

        A row is pruned once its upper bound falls below the lower bounds of ``k`` other rows. A
        query terminates early only when few enough candidates remain to rescore.
        """
        norms = np.maximum(np.linalg.norm(vectors.astype(float), axis=1), 1)
        weights = np.ascontiguousarray(vectors.T / norms, np.float32)
        overflow_limits = (2.0**62 / norms).astype(np.float32)
        scores = np.where(self.ids[:, None] == ids, np.float32("-inf"), np.float32(0))
        active = np.arange(len(ids))
        kth = max(len(self.ids) - k, 0)
        for tier, (segments, error_bound) in enumerate(self.tiers, 1):
            for dimension, impact, postings in segments:
                scores[postings] += impact * weights[dimension]
            query_scores = np.ascontiguousarray(scores.T)
            threshold = np.partition(query_scores - error_bound, kth, axis=1)[
                :, kth, None
            ]
            # Scores outside the int64 range tie after clamping, so bounds there cannot prune rows.
            limit = overflow_limits[active, None]
            threshold = np.where(
                threshold > -limit,
                np.minimum(threshold, limit),
                np.finfo(np.float32).min,
            )
            is_candidate = query_scores + error_bound >= threshold
            done = (is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * k) | (
                tier == len(self.tiers)
            )
            if done.any():
                query_idx, row_idx = np.nonzero(is_candidate[done])
                yield active[done][query_idx], row_idx
                if done.all():
                    return
                active = active[~done]
                scores, weights = (
                    np.compress(~done, m, axis=1) for m in (scores, weights)
                )

    def _rescore(
        self, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        fits_int64 = (
            np.abs(vectors.astype(float)).sum(axis=1).max() * self._largest < 2**62
        )
        vectors = vectors if fits_int64 else vectors.astype(object)
        scores = np.empty(len(row_idx), np.int64)
        for start in range(0, len(row_idx), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            exact_scores = (
                vectors[query_idx[batch]] * self.vectors[row_idx[batch]]
            ).sum(axis=1)
            scores[batch] = exact_scores.clip(-(2**63), 2**63 - 1)
        return scores


def _build_segments(impacts: np.ndarray) -> list[tuple[int, float, np.ndarray]]:
    """Group non-zero entries into (dimension, impact, postings), largest absolute impact first."""
    rows, dimensions = np.nonzero(impacts)
    values = impacts[rows, dimensions]
    order = np.lexsort((dimensions, values, -np.abs(values)))
    rows, dimensions, values = rows[order], dimensions[order], values[order]
    is_segment_start = (np.diff(dimensions, prepend=-1) != 0) | (
        np.diff(values, prepend=0) != 0
    )
    starts = np.flatnonzero(is_segment_start)
    segment_keys = zip(dimensions[starts].tolist(), values[starts].tolist())
    return [
        (*key, postings)
        for key, postings in zip(segment_keys, np.split(rows, starts[1:]))
    ]


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return typed.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
