"""Vectorised byte-pair encoding that merges many words in rounds over one flat symbol array."""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from tallyworks.llm.arrays import Ragged, lengths_to_offsets

_NO_MERGE_RANK = (1 << 31) - 1

# Process words in batches small enough for their arrays to fit in the CPU cache.
_WORDS_PER_BATCH = 16_384

# Each round applies one merge per word, so the cost is quadratic in word length. Words unfinished
# after this many rounds fall back to a heap, which applies the remaining merges in the same order.
_MAX_ROUNDS = 128


class MergeTable:
    """BPE merge rules for adjacent symbol pairs, applied lowest rank first."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        """``rules`` maps each (left, right) symbol pair to (rank, merged symbol)."""
        self._pairs = pd.Index(
            np.array([left << 32 | right for left, right in rules], np.int64)
        )
        # A pair without a rule gets index -1, which selects the trailing sentinel entry.
        self._ranks, self._merged = np.array(
            [*rules.values(), (_NO_MERGE_RANK, 0)], np.int64
        ).T.copy()

    def merge(self, words: Ragged) -> Ragged:
        """Merge each word's lowest-ranked pair, leftmost on ties, until no rule applies."""
        batches = np.array_split(
            np.arange(len(words)), len(words) // _WORDS_PER_BATCH + 1
        )
        return Ragged.stack(
            [self._merge_in_rounds(words.take(batch)) for batch in batches]
        )

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(self, words: Ragged) -> Ragged:
        symbols = words.values.astype(np.int64)
        active = np.flatnonzero(words.lengths)
        empty = np.flatnonzero(words.lengths == 0)
        lengths = words.lengths[active]
        ranks = self._ranks[self._rule(symbols, np.roll(symbols, -1))]
        ranks[words.offsets[active + 1] - 1] = _NO_MERGE_RANK
        order, finished = [empty], [words.take(empty)]

        for _ in range(_MAX_ROUNDS):
            if not len(active):
                break
            # Pack the position into the low bits so rank ties resolve to the leftmost pair.
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best < _NO_MERGE_RANK << 32
            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = self._merged[
                self._rule(symbols[merge_idx], symbols[merge_idx + 1])
            ]

            left_pairs = merge_idx[merge_idx > offsets[:-1][can_merge]] - 1
            right_pairs = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            ranks[merge_idx] = _NO_MERGE_RANK
            ranks[left_pairs] = self._ranks[
                self._rule(symbols[left_pairs], symbols[left_pairs + 1])
            ]
            ranks[right_pairs] = self._ranks[
                self._rule(symbols[right_pairs], symbols[right_pairs + 2])
            ]

            done = np.flatnonzero(~can_merge)
            order.append(active[done])
            finished.append(Ragged(symbols, offsets).take(done))
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1

        long_words = np.split(symbols, np.cumsum(lengths))[:-1]
        finished.append(
            Ragged.of_lists(
                [self._merge_off_heap(w.tolist()) for w in long_words], np.int64
            )
        )
        return Ragged.stack(finished).take(np.argsort(np.concatenate([*order, active])))

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _merge_off_heap(self, word: list[int]) -> list[int]:
        symbols: list[int | None] = [*word, None]
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 2))
        heap: list[tuple] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if None not in pair and (rule := self._rules.get(pair[0] << 32 | pair[1])):
                heapq.heappush(heap, (rule[0], left, right, pair, rule[1]))

        for position in range(len(word) - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, pair, merged = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged, None
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]
