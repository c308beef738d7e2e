"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a fixed-length byte substring at a given offset. The corpus is too large to sort in
one task, so identical windows are first co-located, without missing any duplicates:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Identical windows have
   the same anchor, so a window whose anchor occurs nowhere else can be skipped.
2. All windows with the same anchor go to one *bucket* (the ``home`` column), keyed by a text block
   containing that anchor. Adjacent windows usually share a bucket, so they are shuffled together
   as one text *segment* (identified by the ``piece`` column).
3. Suffix and LCP arrays over each bucket's distinct segments identify the duplicate windows.
4. A bucket too large for one task is sorted in shards, whose distinct windows are then joined.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.keys import hash_bucket
from tracklake.llm.arrays import lengths_to_offsets, to_lists
from tracklake.llm.frames import pack_columns, unpack_columns, utf8_bytes
from tracklake.llm.suffixes import lcp_array, suffix_array
from tracklake.operators.joins import repartition_for_fanout, lookup_join
from tracklake.scratch import broadcast_if_small, materialize, staged
from tracklake.session import apply_default_settings

ROW_KEY = ["id", "digest"]
BLOCK_WINDOWS = 16 << 10
ARENA_BYTES = 128 << 10
HOME_BYTES = 1 << 20
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Delete each step's shuffle files once its output is materialized, to free disk space.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
FINDINGS = "piece binary, firsts array<int>, lasts array<int>, windows array<binary>, at array<int>"


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    home_bytes: int = HOME_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Adds ``spans``, the merged removed ranges as UTF-8 byte offsets (``start``, exclusive ``end``),
    and ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character.
    All occurrences are removed, including within a document. Matches never cross documents.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows
    count as repeats of each other. Ids may be null or non-unique. Output columns overwrite existing
    columns of the same name, and empty input gives empty output. ``home_bytes`` bounds per-task
    memory and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    packed = pack_columns(
        docs,
        id=F.col(id_column),
        digest=F.hash(utf8_bytes(text)),
        bytes=utf8_bytes(text),
    )
    texts = packed.drop("row")
    with apply_default_settings(docs.sparkSession, FREE_SHUFFLES), ExitStack() as stack:
        with staged(_find_anchors(texts, length)) as anchors:
            assignments = stack.enter_context(staged(_assign_buckets(anchors)))
        segments = stack.enter_context(
            staged(_pieces(texts, broadcast_if_small(assignments), length))
        )
        oversized_buckets = stack.enter_context(
            staged(_find_oversized_buckets(segments, home_bytes))
        )
        matches = stack.enter_context(
            staged(_sort_and_search_buckets(segments, oversized_buckets, length))
        )
        spans = broadcast_if_small(
            materialize(_find_repeated_spans(segments, matches, length))
        )

    gaps_sql = """zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    return unpack_columns(
        lookup_join(packed, spans, ROW_KEY, "left", match_nulls=True),
        spans=F.coalesce("spans", F.array()),
        kept=F.expr(f"IF(spans IS NULL, bytes, binary(array_join({gaps_sql}, '')))"),
    )


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Find runs of windows, ``first`` to ``last``, that share an ``anchor`` within a block."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in _batch_groups(
                [block] for block in _blocks(batch["bytes"], length)
            ):
                row_indices, runs = _find_anchor_runs(blocks, length)
                keys = batch.select(ROW_KEY).take(row_indices)
                yield pa.record_batch(dict(zip(ROW_KEY, keys.columns)) | runs)

    schema_template = texts.selectExpr(
        *ROW_KEY, "0L anchor", "0 first", "0 last", "false twice"
    )
    return texts.mapInArrow(process_batches, schema_template.schema.toNullable())


def _assign_buckets(anchors: DataFrame) -> DataFrame:
    """Return each text's segments as window ranges (``firsts``, ``lasts``) and buckets (``homes``)."""
    block_id_sql = f"xxhash64(id, digest, first DIV {BLOCK_WINDOWS})"
    buckets = anchors.groupBy("anchor").agg(
        F.expr(f"min({block_id_sql}) AS home"),
        F.expr("sum(IF(twice, 2, 1)) > 1 AS is_shared"),
    )
    bucketed = lookup_join(anchors, buckets.filter("is_shared"), ["anchor"])
    runs = F.expr("sort_array(collect_set(struct(first, last, home))) AS runs")

    def can_merge_sql(prev_run: str, next_run: str) -> str:
        adjacent_in_bucket = f"{prev_run}.home = {next_run}.home AND {prev_run}.last + 1 = {next_run}.first"
        return f"({adjacent_in_bucket} AND {next_run}.first % {BLOCK_WINDOWS} > 0)"

    boundaries = (
        bucketed.groupBy(*ROW_KEY)
        .agg(runs)
        .selectExpr(
            *ROW_KEY,
            f"filter(runs, (run, i) -> {can_merge_sql('get(runs, i - 1)', 'run')} IS NOT TRUE) AS opening",
            f"filter(runs, (run, i) -> {can_merge_sql('run', 'get(runs, i + 1)')} IS NOT TRUE) AS closing",
        )
    )
    return boundaries.selectExpr(
        *ROW_KEY,
        "opening.first AS firsts",
        "closing.last AS lasts",
        "opening.home AS homes",
    )


def _pieces(texts: DataFrame, assignments: DataFrame, length: int) -> DataFrame:
    """Return one row per segment with its ``start`` offset, bucket, ``bytes`` and digest."""
    bytes_sql = f"substring(bytes, start + 1, lasts[i] - start + {length}) AS bytes"
    explode_sql = f"inline(transform(firsts, (start, i) -> struct(start, homes[i] AS home, {bytes_sql})))"
    segments = lookup_join(texts, assignments, ROW_KEY, match_nulls=True).selectExpr(
        *ROW_KEY, explode_sql
    )
    return segments.withColumn("piece", F.unhex(F.sha2("bytes", 256)))


def _find_oversized_buckets(segments: DataFrame, home_bytes: int) -> DataFrame:
    """Return buckets larger than ``home_bytes``, with the number of shards needed (``parts``)."""
    sizes = segments.selectExpr("home", "piece", "length(bytes) AS size").distinct()
    n_shards = F.expr(f"ceil(sum(size) / {home_bytes}) AS parts")
    return sizes.groupBy("home").agg(n_shards).filter("parts > 1")


def _sort_and_search_buckets(
    segments: DataFrame, oversized_buckets: DataFrame, length: int
) -> DataFrame:
    segment_counts = segments.groupBy("home", "piece", "bytes").agg(
        F.count("*").alias("copies")
    )
    with_shard_counts = lookup_join(
        segment_counts, broadcast_if_small(oversized_buckets), ["home"], "left"
    ).fillna(1, "parts")
    shards = with_shard_counts.withColumn(
        "shard", F.xxhash64("home", hash_bucket("piece", slots=F.col("parts")))
    )
    sorted_shards = repartition_for_fanout(shards, "shard").sortWithinPartitions(
        "shard"
    )
    return sorted_shards.mapInArrow(partial(_search_shards, length=length), FINDINGS)


def _find_repeated_spans(
    segments: DataFrame, matches: DataFrame, length: int
) -> DataFrame:
    """Return the sorted, merged ``spans`` covered by duplicate windows in each text."""
    window_digests = matches.selectExpr(
        "piece", "inline(arrays_zip(windows, at)) AS (window, at)"
    )
    duplicate_digests = (
        window_digests.groupBy("window").count().filter("count > 1").drop("count")
    )
    cross_shard = lookup_join(
        window_digests.filter("at >= 0"), duplicate_digests, ["window"], "left_semi"
    )
    within_shard = matches.selectExpr(
        "piece", "inline(arrays_zip(firsts, lasts)) AS (first, last)"
    )
    runs = within_shard.union(cross_shard.select("piece", "at", "at"))
    segment_spans = runs.selectExpr(
        "piece", "first AS start", f"last + {length} AS end"
    )
    segment_offsets = segments.selectExpr(
        *ROW_KEY, "piece", "start AS shift"
    ).distinct()
    doc_spans = lookup_join(
        segment_offsets, _merge_spans(segment_spans, ["piece"]), ["piece"]
    ).selectExpr(
        *ROW_KEY,
        "inline(transform(spans, s -> (s.start + shift AS start, s.end + shift AS end)))",
    )
    return _merge_spans(doc_spans, ROW_KEY)


def _merge_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("number", F.count_if("opens").over(window_spec))
    span = F.expr("struct(min(start) AS start, max(end) AS end) AS span")
    merged = numbered.groupBy(*key, "number").agg(span)
    return merged.groupBy(*key).agg(F.expr("sort_array(collect_list(span)) AS spans"))


def _blocks(texts: pa.Array, length: int) -> Iterator[dict]:
    """Split texts into overlapping blocks so that each window falls in exactly one block."""
    for row_index in np.flatnonzero(
        pc.binary_length(texts).to_numpy() >= length
    ).tolist():
        text = texts[row_index].as_py()
        for start in range(0, len(text) - length + 1, BLOCK_WINDOWS):
            end = start + BLOCK_WINDOWS + length - 1
            yield {"row": row_index, "start": start, "bytes": text[start:end]}


def _batch_groups(groups: Iterable[list[dict]]) -> Iterator[list[dict]]:
    """Combine groups into batches large enough to vectorize efficiently, never splitting a group."""
    batch, batch_bytes = [], 0
    for group in groups:
        batch += group
        batch_bytes += sum(len(record["bytes"]) for record in group)
        if batch_bytes >= ARENA_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _concatenate(records: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """Return the concatenated bytes with each byte's record index, offset and window-start flag."""
    sizes = np.array([len(record["bytes"]) for record in records], np.int32)
    data = np.frombuffer(b"".join(record["bytes"] for record in records), np.uint8)
    record_indices = np.repeat(np.arange(len(records), dtype=np.int32), sizes)
    starts = lengths_to_offsets(sizes)[:-1].astype(np.int32)
    offsets = np.arange(len(data), dtype=np.int32) - np.repeat(starts, sizes)
    return data, record_indices, offsets, offsets <= np.repeat(sizes - length, sizes)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from 1 to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def _find_anchor_runs(
    blocks: list[dict], length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    data, block_indices, offsets, is_window_start = _concatenate(blocks, length)
    ngram_size = max(1, length // 3)
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(ngram_size):
        mixed = hashes[:-shift] * MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[shift:]
    min_hashes = hashes = hashes.view(np.int64)
    for shift in _doubling_shifts(length - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    is_window_start = is_window_start[: len(min_hashes)]
    run_continues = np.append(
        (min_hashes[:-1] == min_hashes[1:]) & (offsets[1 : len(min_hashes)] > 0), False
    )
    run_continues[:-1] &= is_window_start[1:]
    run_starts = np.flatnonzero(is_window_start & ~np.roll(run_continues, 1))
    run_ends = np.flatnonzero(is_window_start & ~run_continues)
    # If the anchor is unchanged after its n-gram leaves the window, that n-gram repeats in the run.
    anchor_repeats = np.logical_or.reduceat(
        run_continues & (hashes[: len(min_hashes)] == min_hashes), run_starts
    )
    row_indices, block_starts = np.array(
        [(b["row"], b["start"]) for b in blocks], np.int32
    )[block_indices[run_starts]].T
    first = block_starts + offsets[run_starts]
    last = block_starts + offsets[run_ends]
    return row_indices, {
        "anchor": min_hashes[run_starts],
        "first": first,
        "last": last,
        "twice": anchor_repeats,
    }


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for segment_batch in _batch_groups(
        list(shard) for _, shard in groupby(segments, itemgetter("shard"))
    ):
        yield _find_repeated_windows(segment_batch, length)


def _find_repeated_windows(segments: list[dict], length: int) -> pa.RecordBatch:
    """Find the runs of duplicate windows in each segment.

    For buckets split across shards, also emit one 128-bit digest per distinct window for
    cross-shard matching. ``at`` holds its start offset, or -1 if it is already a known duplicate.
    """
    data, segment_indices, offsets, is_window_start = _concatenate(segments, length)
    suffixes = suffix_array(data, length)
    group_ids = np.cumsum(lcp_array(data, suffixes, length) < length)
    has_full_window = is_window_start[suffixes]
    windows = suffixes[has_full_window]
    group_ids = group_ids[has_full_window]
    copy_counts, shard_counts = np.array(
        [(segment["copies"], segment["parts"]) for segment in segments]
    ).T
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[windows] = (
        np.bincount(group_ids, copy_counts[segment_indices[windows]])[group_ids] > 1
    )

    extends_run = is_duplicate & np.roll(is_duplicate, 1) & (offsets > 0)
    run_starts = np.flatnonzero(is_duplicate & ~extends_run)
    run_ends = np.flatnonzero(is_duplicate & ~np.roll(extends_run, -1))
    distinct_windows = windows[np.diff(group_ids, prepend=0) > 0]
    candidate_starts = np.sort(
        distinct_windows[shard_counts[segment_indices[distinct_windows]] > 1]
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start : start + length])
        for start in candidate_starts.tolist()
    ]
    columns = {
        "firsts": (offsets[run_starts], run_starts),
        "lasts": (offsets[run_ends], run_ends),
        "windows": (pa.array(digests, pa.binary()), candidate_starts),
        "at": (
            np.where(is_duplicate[candidate_starts], -1, offsets[candidate_starts]),
            candidate_starts,
        ),
    }
    list_columns = {
        name: to_lists(values, segment_indices[positions], len(segments))
        for name, (values, positions) in columns.items()
    }
    return pa.record_batch(
        {"piece": [segment["piece"] for segment in segments]} | list_columns
    )
