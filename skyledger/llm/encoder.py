"""Wrapper around a ``tokenizers`` tokenizer file that speeds up corpus encoding by caching each distinct word's ids."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.arrays import from_byte_buffer, to_byte_buffer
from skyledger.llm.sharing import broadcast_with_code

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40

# Lead bytes of the UTF-8 characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_PUNCTUATION = ".,;:!?"
_LATIN_TO_CYRILLIC_CODE_POINTS = range(0x530)
_PROBE_TEXT = "It's 42  words,\n\n\tin a   row: \xa0 ÉTÉ!? \n end"


@dataclass(frozen=True)
class Segments:
    """Texts split at word boundaries. Text ``t`` consists of the segments ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    texts: pa.Array
    ids: pa.Array


class Encoder:
    """Encodes text to ids packed as little-endian 32-bit integers, without special tokens, truncation or padding.

    A segment starts at the last whitespace character before a word, or at the punctuation after it. It consists of
    whole pre-tokens, so its encoding is independent of context. Whether a character starts a segment depends only
    on that character and its two neighbours.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._added = [
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        self._starts_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)],
        )
        self._ends_word = np.isin(
            np.arange(256),
            [ord(char) for char in set(_PUNCTUATION).difference(*self._added)],
        )
        self._remembered: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map letters and a leading space to their pre-tokenized form. Empty unless such words are always one pre-token."""
        letters = (
            letter
            for letter in map(chr, _LATIN_TO_CYRILLIC_CODE_POINTS)
            if letter.isalpha()
        )
        char_map = {
            ord(letter): pre_tokens[0]
            for letter in letters
            if len(pre_tokens := self._pre_tokens(letter)) == 1
        }
        word = "".join(map(chr, char_map))
        char_map[ord(" ")] = self._pre_tokens(" a")[0][:-1]
        is_valid = all(
            self._pre_tokens(probe) == [probe.translate(char_map)]
            for probe in (word, f" {word[::-1]}")
        )
        return (
            char_map
            if is_valid and not any(token.strip().isalpha() for token in self._added)
            else {}
        )

    @cached_property
    def _plain_word(self) -> re.Pattern:
        letters = "".join(map(chr, self._spelling)).strip()
        return re.compile(f" ?[{letters}]+" if letters else "(?!)")

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        segments = self.segment(texts)
        data, offsets = to_byte_buffer(segments.ids)
        return from_byte_buffer(data, offsets[segments.offsets], pa.binary())

    def segment(self, texts: pa.Array) -> Segments:
        data, offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[self._starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        before_punctuation = np.flatnonzero(self._ends_word.take(data[1:]))
        is_boundary[
            before_punctuation[(data[before_punctuation] | 0x20) - ord("a") < 26] + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_texts = from_byte_buffer(data, boundaries, pa.string())
        dict_encoded = segment_texts.dictionary_encode()
        ids = self._encode_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return Segments(
            np.searchsorted(boundaries, offsets),
            segment_texts,
            pa.array(ids, pa.binary()).take(dict_encoded.indices),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids back to texts, including special tokens."""
        data, offsets = to_byte_buffer(packed_ids)
        ids, offsets = (
            np.frombuffer(data.tobytes(), TOKEN_ID_DTYPE),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._vocabulary.take(ids)), " "
            )
        sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [
                self._tokenizer.decode(sequence, skip_special_tokens=False)
                for sequence in sequences
            ],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        is_plain = self._plain_word.fullmatch
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        for i in cache_misses:
            word = words[i]
            if is_plain(word):
                ids[i] = np.array(
                    [token.id for token in tokenize(word.translate(char_map))],
                    TOKEN_ID_DTYPE,
                ).tobytes()
            else:
                ids[i] = self.encode_one(word).tobytes()
        # Frequent words tend to be cached early, so evict the most recently added entries (LIFO).
        for _ in range(
            min(
                len(self._remembered),
                len(self._remembered) + len(cache_misses) - _MAX_CACHED_WORDS,
            )
        ):
            self._remembered.popitem()
        self._remembered.update(
            (words[i], ids[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Load a tokenizer file and broadcast its encoder, so executors do not need access to the file.

    Raises ``ValueError`` if the tokenizer produces tokens that span the whitespace before a word.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    probe_encoder = Encoder(tokenizer_json)
    if (
        probe_encoder.encode(pa.array([_PROBE_TEXT]))[0].as_py()
        != probe_encoder.encode_one(_PROBE_TEXT).tobytes()
    ):
        raise ValueError(f"{tokenizer_file} does not split texts at white space")
    return broadcast_with_code(spark, Encoder(tokenizer_json))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
