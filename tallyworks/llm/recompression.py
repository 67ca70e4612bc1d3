"""Recompression of word sequences (Jeż, 2015), used to select anchors for sliding windows.

Each round replaces maximal runs of one symbol, then left-right symbol pairs, with new symbols.
A symbol's name is a hash of its parts, and one bit of that hash determines its side, so all tasks
name symbols consistently without a shared dictionary.

Each symbol tracks its context: the range of words that determined its creation. The same words
always produce the same symbol at the same relative position. Identical windows therefore have the
same interior symbols (those whose context is inside the window) and select the same
highest-priority symbol as their anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import hash_pairs, run_offsets

# Sentinel context bound for symbols that depend on words outside the input.
_UNKNOWN = 1 << 30


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes, spans in words and context ranges ``[low, high)``."""

    name: np.ndarray
    span: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def compute_interior_symbols(word_hashes: np.ndarray, max_context: int) -> Symbols:
    """Return the symbols from all rounds whose context is at most ``max_context`` words.

    ``word_hashes`` may contain several concatenated texts: if a symbol depends on two texts, its
    context does not fit inside any window of either one.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    symbol_batches = [symbols.take(positions[:0]), *_iter_rounds(symbols, max_context)]
    return Symbols(*map(np.concatenate, zip(*symbol_batches)))


def find_anchors(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Return the anchor's row index for the window starting at each word, or -1 if it has none.

    The anchor is the interior symbol that spans the most words. Ties are broken by name, round
    and position, all of which are consistent across identical windows.
    """
    span = np.minimum(symbols.span, 0x7FF).astype(np.int64)
    hash_prefix = symbols.name >> 44
    priority = span << 52 | hash_prefix.view(np.int64) << 32 | np.arange(len(span))
    first_window = np.maximum(symbols.high - window, 0)
    n_windows = symbols.low + 1 - first_window

    # Reverse sparse table: cover each symbol's windows with two power-of-two blocks, then
    # propagate each block's maximum priority to its halves.
    level = np.frexp(n_windows)[1] - 1
    max_priority = np.full(n_words, -1, np.int64)
    for power in range(level.max(initial=0), -1, -1):
        size = 1 << power
        rows = np.flatnonzero(level == power)
        max_priority[size:] = np.maximum(max_priority[size:], max_priority[:-size])
        np.maximum.at(max_priority, first_window[rows], priority[rows])
        np.maximum.at(
            max_priority, first_window[rows] + n_windows[rows] - size, priority[rows]
        )
    return np.where(max_priority < 0, -1, max_priority & 0xFFFFFFFF)


def _iter_rounds(symbols: Symbols, max_context: int) -> Iterator[Symbols]:
    """Yield the new symbols of each step. Contexts grow every round, ensuring termination."""
    side_bit = 0
    while (symbols.low >= symbols.high - max_context).any():
        runs, is_run = _compress_runs(symbols)
        symbols, is_pair = _compress_pairs(runs, side_bit)
        for output, is_new in ((runs, is_run), (symbols, is_pair)):
            yield output.take(
                np.flatnonzero(is_new & (output.low >= output.high - max_context))
            )
        side_bit = (side_bit + 1) % 64


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Replace each maximal run with one symbol. Maximality depends on both neighbours."""
    offsets = run_offsets(symbols.name)
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.int32)
    name, is_run = symbols.name[starts], lengths > 1
    name[is_run] = hash_pairs(name[is_run], lengths[is_run])
    low, high = _padded_contexts(symbols)
    return (
        Symbols(name, symbols.span[starts] * lengths, low[starts], high[offsets[1:]]),
        is_run,
    )


def _compress_pairs(symbols: Symbols, side_bit: int) -> tuple[Symbols, np.ndarray]:
    """Replace each left-right pair with one symbol.

    An unpaired symbol's context includes the neighbour it could have paired with.
    """
    is_left = (symbols.name & np.uint64(1 << side_bit)) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    name = symbols.name[starts]
    span = symbols.span[starts]
    is_pair = is_pair_start[starts]
    pair_indices = np.flatnonzero(is_pair)
    right_indices = starts[pair_indices] + 1
    name[pair_indices] = hash_pairs(name[pair_indices], symbols.name[right_indices])
    span[pair_indices] += symbols.span[right_indices]
    low, high = _padded_contexts(symbols)
    context_indices = starts + is_left[starts]
    return Symbols(name, span, low[context_indices], high[context_indices]), is_pair


def _padded_contexts(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return context bounds padded so that index ``i`` holds ``low[i - 1]`` and ``high[i]``."""
    return np.append(np.int32(-_UNKNOWN), symbols.low), np.append(
        symbols.high, np.int32(_UNKNOWN)
    )
