"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each transition is weighted by the current and previous piece. For a unigram vocabulary the weight
is the piece's log probability. A byte-pair (BPE) vocabulary has merge priorities instead, so a
transition is either valid or invalid: a sequence is the BPE tokenization if and only if every
adjacent pair, tokenized in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The same search therefore supports both model types.
"""

from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

NEG_INF = float("-inf")
UNKNOWN_PENALTY = 10.0


class MemoCache(dict):
    """A dict that memoizes a function, computing each value on first lookup."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        value = self[key] = self._function(key)
        return value


class Segmenter:
    """Segments text into the pieces in ``scores``. Each unknown character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], byte_pair: bool) -> None:
        self.window = max(map(len, scores), default=1)
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        weight_fn = self._merge_weight if byte_pair else self._unigram_weight
        self._steps = MemoCache(
            lambda piece: (piece, len(piece), MemoCache(partial(weight_fn, piece)))
        )
        self._moves = MemoCache(self._move)
        self._merges = MemoCache(self._merge_history)

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as the input is consumed.

        Path scores are kept for a sliding window the length of the longest piece. ``backpointers``
        holds the best last piece at each boundary since the last flush. When it outgrows the
        window, the pieces up to the point where the surviving paths converge are flushed.
        """
        path_scores = deque([0.0], maxlen=self.window)
        backpointers = [""]
        prefix = ""
        transition_cache = self._moves
        flush_threshold = self.window
        for character in characters:
            prefix, transitions = transition_cache[prefix + character]
            best_score = NEG_INF
            for piece, length, weight_by_previous in transitions:
                score = path_scores[-length] + weight_by_previous[backpointers[-length]]
                if score > best_score:
                    best_score, best_piece = score, piece
            path_scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > flush_threshold:
                boundary = _find_convergence_point(backpointers, len(prefix))
                yield from _path(backpointers, boundary)
                del backpointers[:boundary]
                # Back off exponentially while paths have not converged to keep the runtime linear.
                flush_threshold = max(self.window, 2 * len(backpointers))
        yield from _path(backpointers, len(backpointers) - 1)

    def forget(self) -> None:
        """Clear the transition caches to free memory."""
        self._moves.clear()
        self._steps.clear()

    def _move(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a piece prefix, and the transitions ending ``text``."""
        suffixes = [text[start:] for start in range(len(text))]
        prefix = next((s for s in suffixes if s in self._prefixes), "")
        return prefix, [
            self._steps[s] for s in suffixes if s in self._scores or len(s) == 1
        ]

    def _unigram_weight(self, piece: str, _previous: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_weight(self, piece: str, previous: str) -> float:
        """Replay adjacent pieces' merges, rejecting the transition if one crosses the boundary."""
        right_history = self._merges[piece]
        if right_history[-1][0] != piece:
            return NEG_INF
        if not previous:
            return 0.0
        left_history = self._merges[previous]
        left_idx = 0
        right_idx = 0
        while True:
            _, left_symbol, left_priority = left_history[left_idx]
            right_symbol, _, right_priority = right_history[right_idx]
            cross_priority = self._scores.get(left_symbol + right_symbol, NEG_INF)
            if cross_priority > left_priority and cross_priority >= right_priority:
                return NEG_INF
            if right_priority > left_priority:
                right_idx += 1
            elif left_priority > NEG_INF:
                left_idx += 1
            else:
                return 0.0

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) at each BPE step of ``piece``."""
        symbols, history = list(piece), []
        while True:
            priorities = [
                self._scores.get(a + b, NEG_INF) for a, b in pairwise(symbols)
            ]
            max_priority = max(priorities, default=NEG_INF)
            history.append((symbols[0], symbols[-1], max_priority))
            if max_priority == NEG_INF:
                return history
            idx = priorities.index(max_priority)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _find_convergence_point(backpointers: list[str], prefix_length: int) -> int:
    """Return the last boundary shared by all paths that can still be extended."""
    survivors = set(range(len(backpointers) - 1 - prefix_length, len(backpointers)))
    while len(survivors) > 1:
        furthest = max(survivors)
        survivors.remove(furthest)
        survivors.add(furthest - len(backpointers[furthest]))
    return survivors.pop()


def _path(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := backpointers[boundary])
        boundary -= len(piece)
    return pieces[::-1]
