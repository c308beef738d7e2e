"""Maximum-weight alignment of two sequences, exact at any length and in linear space.

Long sequences are split recursively where an optimal alignment crosses the midpoint (Hirschberg,
"A Linear Space Algorithm for Computing Maximal Common Subsequences", 1975).
"""

from collections.abc import Callable, Sequence

import numpy as np

# Up to this many cells, filling the full DP table is faster than divide and conquer.
MAX_DP_CELLS = 4096

WeightFunction = Callable[[int], dict[int, int]]


def max_weight_alignment(
    rows: Sequence[int], symbols: list[int], weight_fn: WeightFunction
) -> list[tuple[int, int]]:
    """Return aligned (row, index into ``symbols``) pairs.

    ``weight_fn`` maps a row to its match weight for each symbol.
    """
    if not rows or not symbols:
        return []
    if len(rows) == 1 or len(rows) * len(symbols) <= MAX_DP_CELLS:
        return _align_with_dp_table(rows, symbols, weight_fn)
    first_half = rows[: len(rows) // 2]
    second_half = rows[len(rows) // 2 :]
    split_scores = (
        _prefix_scores(first_half, symbols, weight_fn)
        + _prefix_scores(second_half[::-1], symbols[::-1], weight_fn)[::-1]
    )
    split = len(symbols) - int(split_scores[::-1].argmax())
    suffix_pairs = [
        (row, split + index)
        for row, index in max_weight_alignment(second_half, symbols[split:], weight_fn)
    ]
    return max_weight_alignment(first_half, symbols[:split], weight_fn) + suffix_pairs


def _prefix_scores(
    rows: Sequence[int], symbols: list[int], weight_fn: WeightFunction
) -> np.ndarray:
    """Return the optimal alignment score of ``rows`` against each prefix of ``symbols``."""
    unique_symbols, inverse = np.unique(symbols, return_inverse=True)
    scores = np.zeros(len(symbols) + 1, np.int64)
    for row_weights in map(weight_fn, rows):
        weights = np.array(
            [row_weights.get(symbol, 0) for symbol in unique_symbols.tolist()]
        )[inverse]
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights)
        )
    return scores


def _align_with_dp_table(
    rows: Sequence[int], symbols: list[int], weight_fn: WeightFunction
) -> list[tuple[int, int]]:
    weights = [
        [row_weights.get(symbol, 0) for symbol in symbols]
        for row_weights in map(weight_fn, rows)
    ]
    dp = [[0] * (len(symbols) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        for j in reversed(range(len(symbols))):
            dp[i][j] = max(dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + weights[i][j])
    pairs, i, j = [], 0, 0
    while dp[i][j]:
        if weights[i][j] and dp[i][j] == dp[i + 1][j + 1] + weights[i][j]:
            pairs.append((rows[i], j))
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs
