"""Recompression of word sequences (Jeż, JACM 2016), used to pick a representative symbol for each window.

Each level first replaces every run of a repeated symbol, then every pair of a "left" and a "right" symbol, with a
new symbol. A symbol's ID is a hash of what it replaces, and its side is a hash of its ID and the level. All tasks
therefore assign the same IDs without a shared dictionary, and identical passages get identical symbols except
near their boundaries.

To account for boundary effects, each symbol tracks its context: the range of words that determined it. Symbols
whose context lies inside a window depend only on that window's words. The highest-level such symbol is hashed
together with its context, since short word sequences recur by chance in a large corpus.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import combine_hashes, find_run_starts

MAX_LEVELS = 15
_SYMBOL_ID_BITS = 60
_CHUNK_WORDS = 2**18


class Symbols(NamedTuple):
    """A sequence of symbols, each with an ID in ``names`` and a context of words ``first`` to ``last``, inclusive."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(self.names[indices], self.first[indices], self.last[indices])


def window_symbols(word_hashes: np.ndarray, width: int, levels: int) -> np.ndarray:
    """Return the highest-level interior symbol of each sliding window of ``width`` words, with its level in the top bits.

    Identical windows always get the same symbol, regardless of position. Adjacent windows usually do too.
    """
    chunks = (
        word_hashes[start : start + _CHUNK_WORDS + width - 1]
        for start in range(0, len(word_hashes), _CHUNK_WORDS)
    )
    return np.concatenate(
        [
            word_hashes[:0],
            *(
                _find_highest_symbols(chunk, width, levels)
                for chunk in chunks
                if len(chunk) >= width
            ),
        ]
    )


def _find_highest_symbols(
    word_hashes: np.ndarray, width: int, levels: int
) -> np.ndarray:
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions)
    # Sparse table: best[k, i] is the best candidate symbol for all 2**k windows ending at words i to i + 2**k - 1.
    best = np.zeros((width.bit_length(), len(word_hashes) + width), np.uint64)
    hash_prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
    _update_best_symbols(best, symbols, hash_prefix_sums, 0, width)
    for level in range(1, levels + 1):
        symbols, new_indices = _compress_pairs(
            _compress_runs(symbols, len(word_hashes)), level, len(word_hashes)
        )
        _update_best_symbols(
            best, symbols.take(new_indices), hash_prefix_sums, level, width
        )
    for k in range(len(best) - 1, 0, -1):
        half = 2 ** (k - 1)
        np.maximum(best[k - 1], best[k], out=best[k - 1])
        np.maximum(best[k - 1, half:], best[k, :-half], out=best[k - 1, half:])
    return best[0, width - 1 : len(word_hashes)].copy()


def _update_best_symbols(
    best: np.ndarray,
    symbols: Symbols,
    hash_prefix_sums: np.ndarray,
    level: int,
    width: int,
) -> None:
    """Record each symbol as a candidate for the windows containing its context, as two overlapping power-of-two ranges."""
    in_bounds = (symbols.first >= 0) & (symbols.last + 1 < len(hash_prefix_sums))
    symbols = symbols.take(
        np.flatnonzero(in_bounds & (symbols.last - symbols.first < width))
    )
    n_windows = symbols.first + width - symbols.last
    k = np.frexp(n_windows)[1] - 1
    context_hashes = combine_hashes(
        symbols.names,
        hash_prefix_sums[symbols.last + 1] - hash_prefix_sums[symbols.first],
    )
    ranks = np.uint64(level << _SYMBOL_ID_BITS) | (
        context_hashes >> (64 - _SYMBOL_ID_BITS)
    )
    flat_indices = k * best.shape[1] + symbols.last
    np.maximum.at(best.reshape(-1), flat_indices, ranks)
    np.maximum.at(best.reshape(-1), flat_indices + n_windows - (1 << k), ranks)


def _neighbour_contexts(
    symbols: Symbols, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context start of each symbol's predecessor and the context end of its successor."""
    return np.insert(symbols.first[:-1], 0, -1), np.append(
        symbols.last[1:], np.int32(n_words)
    )


def _compress_runs(symbols: Symbols, n_words: int) -> Symbols:
    """Replace each run with one symbol.

    The context extends to both neighbours, since they determine where a run ends, even a run of length one.
    """
    starts = find_run_starts(symbols.names)
    lengths = np.diff(starts, append=len(symbols.names))
    symbol_ids = symbols.names[starts]
    repeated_indices = np.flatnonzero(lengths > 1)
    symbol_ids[repeated_indices] = combine_hashes(
        symbol_ids[repeated_indices], lengths[repeated_indices].astype(np.uint64)
    )
    prev_first, next_last = _neighbour_contexts(symbols, n_words)
    return Symbols(symbol_ids, prev_first[starts], next_last[starts + lengths - 1])


def _compress_pairs(
    symbols: Symbols, level: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    """Replace each left-right pair with one symbol, and return the sequence and the indices of the new symbols.

    A symbol's context extends only towards the neighbour it could pair with.
    """
    is_left = combine_hashes(symbols.names, ~np.uint64(level)) >> 63 == 1
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbol_ids = symbols.names.copy()
    symbol_ids[pair_starts] = combine_hashes(
        symbol_ids[pair_starts], symbol_ids[pair_starts + 1]
    )
    prev_first, next_last = _neighbour_contexts(symbols, n_words)
    extended = Symbols(
        symbol_ids,
        np.where(is_left, symbols.first, prev_first),
        np.where(is_left, next_last, symbols.last),
    )
    return extended.take(
        np.delete(np.arange(len(symbol_ids)), pair_starts + 1)
    ), pair_starts - np.arange(len(pair_starts))
