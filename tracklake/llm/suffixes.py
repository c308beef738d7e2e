"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), within a single task.

Suffixes are compared on their first ``depth`` bytes, which is sufficient for finding repeated
substrings of that length.
"""

import numpy as np

from tracklake.llm.arrays import lengths_to_offsets, positions_in_runs

WORD_BYTES = 8


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes are sorted directly. They are placed at the end of their first byte's
    bucket, and a scan over the buckets then induces the order of the L-type suffixes.
    """
    is_s_type = s_type_mask(data)
    # Reverse the input so that a suffix truncated by the end of the data sorts first among ties.
    s_suffixes = _radix_sort_suffixes(
        _pack_words(data, depth), np.flatnonzero(is_s_type)[::-1], depth
    )
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_offsets = bucket_offsets[1:] - np.bincount(data[s_suffixes], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[s_offsets[data[s_suffixes]] + positions_in_runs(data[s_suffixes])] = (
        s_suffixes
    )
    write_offsets = bucket_offsets[:-1].copy()

    def induce(sorted_suffixes: np.ndarray) -> None:
        """Append the L-type predecessors of ``sorted_suffixes`` to their buckets, in order."""
        predecessors = sorted_suffixes[sorted_suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        shifts = write_offsets - lengths_to_offsets(counts)[:-1]
        suffixes[np.repeat(shifts, counts) + np.arange(len(predecessors))] = (
            predecessors
        )
        write_offsets[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := write_offsets[byte]):
            induce(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce(suffixes[scan_start : bucket_offsets[byte + 1]])
    return suffixes


def s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: smaller than the next suffix, as the next differing byte is greater."""
    changes = np.flatnonzero(data[:-1] != data[1:])
    is_increase = np.append(data[changes] < data[changes + 1], False)
    return np.repeat(is_increase, np.diff(changes, prepend=-1, append=len(data) - 1))


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, capped at ``depth``.

    If two adjacent suffixes start with the same byte and their successors are also adjacent, their
    LCP is one more than that of the successors. Only the last pair of each such chain is compared.
    """
    size = len(data)
    previous = np.empty(size, np.int64)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = np.diff(previous) == 1
    is_reducible[is_reducible] = data[is_reducible] == data[previous[is_reducible]]
    chain_ends = np.flatnonzero(~is_reducible)
    lcp = _common_prefix_lengths(
        _pack_words(data, depth), chain_ends, previous[chain_ends], depth
    )
    lcp = np.minimum(lcp, size - np.maximum(chain_ends, previous[chain_ends]))
    permuted_lcp = np.repeat(
        chain_ends + lcp, np.diff(chain_ends, prepend=-1)
    ) - np.arange(size)
    return np.minimum(permuted_lcp, depth)[suffixes]


def _pack_words(data: np.ndarray, depth: int) -> np.ndarray:
    """Pack the eight bytes at each offset into a big-endian integer, zero-padding past the end."""
    padded = np.append(data, np.zeros(depth + 2 * WORD_BYTES, np.uint8))
    windows = np.ndarray(len(padded) - WORD_BYTES, ">u8", padded, strides=1)
    return windows.astype(np.uint64)


def _radix_sort_suffixes(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Stably sort suffixes one word at a time, continuing only with those that are still tied."""
    sorted_starts = starts.copy()
    positions = np.arange(len(starts))
    is_group_start = positions == 0
    for offset in range(0, depth, WORD_BYTES):
        keys = words[offset:][starts]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(starts) + 1, bool)
        needs_sort[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        target = np.flatnonzero(needs_sort[group_ids])
        source = target[np.lexsort((keys[target], group_ids[target]))]
        sorted_starts[positions[target]], keys[target] = starts[source], keys[source]
        is_group_start[1:] |= keys[1:] != keys[:-1]
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
        starts = sorted_starts[positions]
    return sorted_starts


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix pair. Values below ``depth`` are exact."""
    lengths = np.full(len(left), depth)
    active_pairs = np.arange(len(left))
    for offset in range(0, depth, WORD_BYTES):
        difference = words[offset:][left] ^ words[offset:][right]
        equal = difference == 0
        unequal_bytes = (
            difference[~equal].astype(">u8").view(np.uint8).reshape(-1, WORD_BYTES) > 0
        )
        lengths[active_pairs[~equal]] = offset + unequal_bytes.argmax(axis=1)
        active_pairs = active_pairs[equal]
        left = left[equal]
        right = right[equal]
    return lengths
