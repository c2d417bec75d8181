"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from dataclasses import dataclass
from typing import Self
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    mix64,
)

_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Kana and Basic Multilingual Plane ideographs. These scripts do not use spaces, so each character is a term.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        data, offsets = to_byte_buffer(texts)
        return cls._runs(data, offsets, (data != 0x20) & (data - 0x09 > 4), offsets)

    @classmethod
    def terms(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase runs of letters, marks and digits, discarding whitespace and punctuation."""
        data, offsets = to_byte_buffer(pc.utf8_lower(texts))
        is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        char_starts = np.flatnonzero(data >= 0xC0)
        char_sizes = (
            2
            + (data[char_starts] >= 0xE0)
            + (data[char_starts] >= 0xF0).astype(np.int64)
        )
        code_points = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_separator = np.isin(
            code_points,
            [cp for cp in np.unique(code_points) if category(chr(cp))[0] not in "LMN"],
        )
        is_word_byte[
            concat_ranges(char_starts[is_separator], char_sizes[is_separator])
        ] = False
        is_cjk = np.any(
            [(low <= code_points) & (code_points <= high) for low, high in _CJK_RANGES],
            axis=0,
        )
        return cls._runs(
            data,
            offsets,
            is_word_byte,
            np.concatenate(
                [offsets, char_starts[is_cjk], char_starts[is_cjk] + char_sizes[is_cjk]]
            ),
        )

    @classmethod
    def _runs(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_byte: np.ndarray,
        boundaries: np.ndarray,
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[boundaries] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(sizes.astype(np.uint64))
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = (
                np.flatnonzero(sizes > byte_offset) if byte_offset else slice(None)
            )
            chunk = (
                uint64_view[self.starts[remaining] + byte_offset]
                & _BYTE_MASKS[np.minimum(sizes[remaining] - byte_offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunk)
        for word_idx in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def where(self, mask: np.ndarray) -> Self:
        """Return a batch of the same texts with only the words selected by ``mask``."""
        return type(self)(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = from_byte_buffer(self.data, bounds, pa.string()).take(
            np.arange(0, 2 * len(self), 2)
        )
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, words), " ")
