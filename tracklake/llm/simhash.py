"""SimHash near-duplicate detection using a byte-position index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
from (position, byte) to fingerprints counts the matching bytes of each pair, and only pairs that
reach that threshold are compared bit by bit.

A single index over the whole corpus would have only 2,048 posting lists, so the number of pairs to
count would grow quadratically. Distinct fingerprints are therefore partitioned into bounded-size
shards, each with its own index, such that every near-duplicate pair shares at least one shard.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import positions_in_runs, concat_ranges
from tracklake.llm.frames import alias_columns, pack_columns, unpack_columns, utf8_bytes
from tracklake.llm.linking import LINKS_SCHEMA, find_component_roots, spanning_links
from tracklake.operators.joins import repartition_for_fanout, lookup_join
from tracklake.scratch import broadcast_if_small, materialize, staged

BITS = 64
BYTES = 8
SHARD_SIZE = 1024
SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: str, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes (seed 42). Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8_bytes(text))


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``.
    Null and blank texts count as duplicates of each other. Duplicate rows each get a result. Rows
    with a null id are clustered too but never supply the ``component_id``, which is null if all
    ids in the cluster are null. Other columns are ignored, and empty input gives empty output.
    """
    clustered = _assign_components(docs, id_column, text, shingle_words, max_distance)
    component_ids = clustered.groupBy("root").agg(F.min("id").alias("component_id"))
    return lookup_join(clustered, component_ids, ["root"]).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    The texts are shuffled only if the set of keys to drop is too large to broadcast.
    """
    clustered = _assign_components(docs, id_column, text, shingle_words, max_distance)
    key_counts = clustered.groupBy(
        "root", F.struct("id", "digest").alias("key")
    ).count()
    canonical_key = F.min(F.struct(F.isnull("key.id"), "key"))["key"].alias("first")
    with_canonical = lookup_join(
        key_counts, key_counts.groupBy("root").agg(canonical_key), ["root"]
    )
    duplicate_keys = with_canonical.filter("key != first OR count > 1").selectExpr(
        "key", "key = first AS stays"
    )
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    packed = pack_columns(docs, key=F.struct(*_row_identity_columns(id_column, text)))
    deduplicated = lookup_join(packed, duplicate_keys, ["key"], "left_anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        canonical_copies = lookup_join(
            packed, repeated_canonical_keys, ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["key"])
        )
    return unpack_columns(deduplicated)


def cluster_fingerprints(
    prints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map each linked ``fingerprint`` to its component's ``root``. Roots themselves are omitted."""
    if not 0 <= max_distance < BYTES:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 1}")

    def find_links(shard: pa.Table) -> pa.Table:
        fingerprints = np.unique(shard["fingerprint"].to_numpy())
        left, right = np.nonzero(
            count_shared_bytes(fingerprints) >= BYTES - max_distance
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        return spanning_links(fingerprints, left[is_match], right[is_match])

    with _shard_fingerprints(
        prints.select("fingerprint").distinct(), max_distance, shard_size
    ) as shards:
        links = (
            repartition_for_fanout(shards, "shard")
            .groupBy("shard")
            .applyInArrow(find_links, LINKS_SCHEMA)
        )
        return find_component_roots(links).toDF("fingerprint", "root")


def count_shared_bytes(fingerprints: np.ndarray) -> np.ndarray:
    """Count the matching byte positions of each pair, as a strictly lower-triangular matrix."""
    counts = np.zeros((len(fingerprints), len(fingerprints)), np.uint8)
    for byte_values in fingerprints.view(np.uint8).reshape(-1, BYTES).T:
        postings = np.argsort(byte_values, kind="stable")
        n_preceding = positions_in_runs(byte_values[postings])
        match_indices = postings[
            concat_ranges(np.arange(len(fingerprints)) - n_preceding, n_preceding)
        ]
        counts[np.repeat(postings, n_preceding), match_indices] += 1
    return counts


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(42))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _row_identity_columns(id_column: str, text: str) -> list[Column]:
    """Return the composite key (id, text hash) that distinguishes rows with null or duplicate ids."""
    return alias_columns(
        {"id": F.col(id_column), "digest": F.xxhash64(utf8_bytes(text))}
    )


def _assign_components(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(*_row_identity_columns(id_column, text), fingerprint_col)
    )
    with_roots = lookup_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


@contextmanager
def _shard_fingerprints(
    prints: DataFrame, max_distance: int, shard_size: int
) -> Iterator[DataFrame]:
    """Replicate each ``fingerprint`` so that every near-duplicate pair shares a ``shard``.

    All fingerprints start in one cell (hash bucket). Oversized cells are split until each fits in
    a shard. This always terminates because each split consumes some of the bits that can differ.
    """
    pending = prints.selectExpr("fingerprint", "0L AS cell", "fingerprint AS open_bits")
    remaining_width = BITS
    completed = []
    total_rows = 0
    with ExitStack() as stack:
        while True:
            band_width = remaining_width // max(max_distance + 1, 2)
            cells = stack.enter_context(
                staged(_split_cells(pending, max_distance + 1, band_width))
            )
            remaining_width -= band_width
            total_rows += cells.count()
            cell_sizes = cells.groupBy("cell").count()
            oversized = cell_sizes.filter(
                F.col("count") > max(shard_size, 2**max_distance)
            )
            oversized_keys = stack.enter_context(staged(oversized.select("cell")))
            if oversized_keys.isEmpty():
                break
            completed.append(lookup_join(cells, oversized_keys, ["cell"], "left_anti"))
            pending = lookup_join(cells, oversized_keys, ["cell"], "left_semi")
        shard = F.pmod("cell", F.lit(total_rows // shard_size + 1)).alias("shard")
        yield reduce(DataFrame.union, completed, cells).select("fingerprint", shard)


def _split_cells(cells: DataFrame, n_bands: int, band_width: int) -> DataFrame:
    """Emit one subcell per band of ``open_bits``. Near duplicates match in at least one band."""
    bits, subcells = F.col("open_bits"), []
    for start in range(0, n_bands * band_width, band_width):
        shifted = F.shiftrightunsigned(bits, start)
        cell = F.xxhash64("cell", F.lit(start), shifted.bitwiseAND(2**band_width - 1))
        high_bits = F.shiftleft(F.shiftrightunsigned(shifted, band_width), start)
        remaining_bits = high_bits.bitwiseOR(bits.bitwiseAND(2**start - 1))
        subcells.append(F.struct(cell.alias("cell"), remaining_bits.alias("open_bits")))
    return cells.select("fingerprint", F.inline(F.array(*subcells)))
