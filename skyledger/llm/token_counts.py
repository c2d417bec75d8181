"""Exact, incrementally updated token counts, where the re-encoding cost scales with edit size rather than document size.

Each document has a segment tree. Its leaves are runs of whole pre-tokens, and each node stores the character and
token counts of its subtree. An edit locates the affected leaves by character count, re-encodes only those leaves
and updates their ancestors. The root holds the document's total.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from skyledger.llm.documents import clean_text, map_slices
from skyledger.llm.encoder import TOKEN_ID_DTYPE, Encoder, broadcast_encoder

LEAF_WORDS = 16

_TREE_SCHEMA = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"
_EDITS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, replacement: STRING>>"
_TOKEN_COUNTS_SCHEMA = f"doc_id BIGINT, text STRING, tree {_TREE_SCHEMA}, n_tokens BIGINT, n_tokens_before BIGINT, reencoded_chars BIGINT"

# An edit in a leaf's first two characters may remove the pre-token boundary with the previous leaf.
_CONTEXT_CHARS = 2


class SegmentTree:
    """Character and token sums in heap order: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> Self:
        capacity = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls(
            *(
                [0] * capacity + list(leaves) + [0] * (capacity - len(leaves))
                for leaves in (chars, tokens)
            )
        )
        tree._add_up(capacity, 2 * capacity - 1)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, or of the last leaf at the end of the text."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaf nodes ``first`` to ``last``, inclusive. Rebuild the tree if the new leaves do not fit."""
        free_slots = last - first + 1 - len(chars)
        capacity = len(self.chars) // 2
        self.chars[first : last + 1] = chars + [0] * free_slots
        self.tokens[first : last + 1] = tokens + [0] * free_slots
        if free_slots >= 0:
            self._add_up(first, last)
            return
        leaves = [node for node in range(capacity, len(self.chars)) if self.chars[node]]
        rebuilt = self.of_leaves(
            [self.chars[node] for node in leaves],
            [self.tokens[node] for node in leaves],
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    documents: DataFrame, tokenizer_file: str, edits: str | None = None
) -> DataFrame:
    """Tokenize each document in full and build its tree, then apply the ``edits`` column if one is given.

    Returns the same schema as ``apply_edits``. Persist the result to count later edits without a full re-encode.
    """
    return _compute_token_counts(documents, tokenizer_file, None, edits)


def apply_edits(
    token_counts: DataFrame, tokenizer_file: str, edits: str = "edits"
) -> DataFrame:
    """Apply edits to rows that have a ``tree`` column and update their token counts incrementally.

    Returns ``doc_id``, ``text``, ``tree``, ``n_tokens``, ``n_tokens_before`` and ``reencoded_chars``.

    ``edits`` names an array column of (start, end, replacement), with code point offsets and an exclusive end.
    Edits apply sequentially, each to the result of the previous one, so equal or overlapping positions do not
    conflict. Positions are clamped to the text. A null end inserts, a null replacement deletes, and a null start
    or edit is a no-op. Null text is treated as empty. A tree that is null or does not match the text length is
    rebuilt. Null IDs are preserved, duplicate rows produce duplicate results, and empty input produces empty
    output. No shuffle is required.
    """
    return _compute_token_counts(token_counts, tokenizer_file, "tree", edits)


def _compute_token_counts(
    df: DataFrame, tokenizer_file: str, tree_col: str | None, edits: str | None
) -> DataFrame:
    inputs = df.select(
        F.col("doc_id").cast("long"),
        clean_text(F.col("text")).alias("text"),
        (F.col(tree_col) if tree_col else F.lit(None)).cast(_TREE_SCHEMA).alias("tree"),
        (F.col(edits) if edits else F.lit(None)).cast(_EDITS_SCHEMA).alias("edits"),
    )
    return map_slices(
        inputs,
        "text",
        partial(
            _count_batch_tokens, broadcast_encoder(df.sparkSession, tokenizer_file)
        ),
        _TOKEN_COUNTS_SCHEMA,
    )


def _count_batch_tokens(shared: Broadcast, batch: pa.RecordBatch) -> list:
    """Count tokens for a batch, applying every document's n-th edit in the same round so each round needs one encoder call."""
    encoder = shared.value
    texts = batch["text"].to_pylist()
    trees = [stored and SegmentTree(**stored) for stored in batch["tree"].to_pylist()]
    stale_rows = [
        row
        for row, tree in enumerate(trees)
        if not tree or (tree.chars or [])[1:2] != [len(texts[row])]
    ]
    for row, leaves in zip(
        stale_rows,
        _build_leaves(encoder, batch["text"].take(np.array(stale_rows, np.int64))),
        strict=True,
    ):
        trees[row] = SegmentTree.of_leaves(*leaves)
    n_tokens_before = [tree.tokens[1] for tree in trees]
    reencoded_chars = [0] * len(texts)

    edits = [
        [edit for edit in row_edits or () if edit and edit["start"] is not None]
        for row_edits in batch["edits"].to_pylist()
    ]
    pending_rows = range(len(texts))
    for edit_index in count():
        pending_rows = [row for row in pending_rows if edit_index < len(edits[row])]
        if not pending_rows:
            break
        leaf_ranges, regions = [], []
        for row in pending_rows:
            texts[row], leaf_range, region = _apply_edit(
                texts[row], trees[row], **edits[row][edit_index]
            )
            reencoded_chars[row] += len(region)
            leaf_ranges.append(leaf_range)
            regions.append(region)
        for row, leaf_range, leaves in zip(
            pending_rows,
            leaf_ranges,
            _build_leaves(encoder, pa.array(regions, pa.string())),
            strict=True,
        ):
            trees[row].replace(*leaf_range, *leaves)
    return [
        batch["doc_id"],
        texts,
        list(map(vars, trees)),
        [tree.tokens[1] for tree in trees],
        n_tokens_before,
        reencoded_chars,
    ]


def _apply_edit(
    text: str, tree: SegmentTree, start: int, end: int | None, replacement: str | None
) -> tuple[str, tuple[int, int], str]:
    """Return the edited text, the first and last affected leaf, and the new text of that leaf range."""
    start = min(max(start, 0), len(text))
    end = min(max(end or 0, start), len(text))
    first_leaf, first_leaf_start = tree.leaf_at(max(start - _CONTEXT_CHARS, 0))
    last_leaf, last_leaf_start = tree.leaf_at(end)
    region = (
        text[first_leaf_start:start]
        + (replacement or "")
        + text[end : last_leaf_start + tree.chars[last_leaf]]
    )
    return (
        text[:start] + (replacement or "") + text[end:],
        (first_leaf, last_leaf),
        region,
    )


def _build_leaves(
    encoder: Encoder, texts: pa.Array
) -> list[tuple[list[int], list[int]]]:
    """Split each text into leaves of about ``LEAF_WORDS`` words and return their character and token counts."""
    segments = encoder.segment(texts)
    word_counts = np.diff(segments.offsets)
    leaf_counts = np.maximum((word_counts + LEAF_WORDS // 2) // LEAF_WORDS, 1)
    row_indices = offsets_to_segment_ids(lengths_to_offsets(leaf_counts))
    leaf_indices = concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
    boundaries = np.append(
        segments.offsets[row_indices]
        + leaf_indices * word_counts[row_indices] // leaf_counts[row_indices],
        segments.offsets[-1],
    )
    chars = np.diff(
        lengths_to_offsets(pc.utf8_length(segments.texts).to_numpy())[boundaries]
    ).tolist()
    tokens = np.diff(
        lengths_to_offsets(pc.binary_length(segments.ids).to_numpy())[boundaries]
        // TOKEN_ID_DTYPE.itemsize
    ).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(lengths_to_offsets(leaf_counts).tolist())
    ]
