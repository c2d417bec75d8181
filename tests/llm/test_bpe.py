"""Tests that tree-merging encoded chunks matches encoding each text in a single pass."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe
from skyledger.llm.encoder import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from skyledger.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import collect_sorted_rows

FUZZ_FRAGMENTS = [
    *"  \n\t'sΣİ漢😀7.\xa0\u2003\u0301\x1c\x85<",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "ab" * 90,
    " " * 150,
]


def generate_edge_case_texts(count):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(1, 150)))
        for _ in range(count)
    ]
    return [
        *texts,
        "a" * 3001,
        "=" * 2500,
        "".join(rng.choices("acgt", k=4000)),
        "7" * 999,
        "'s" * 500,
    ]


def test_merge_chunks_matches_full_encoding_for_any_chunk_boundary(tokenizer_file):
    rng = random.Random(6)
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for text in generate_edge_case_texts(250):
        chunk_size = rng.choice([7, 90, 333])
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        ids = (
            np.frombuffer(packed, TOKEN_ID_DTYPE)
            for packed in encoder.encode(pa.array(chunks)).to_pylist()
        )

        merged = bpe.merge_chunks(
            list(map(bpe.EncodedChunk, chunks, ids)), encoder.encode_one
        )

        assert merged.ids.tolist() == encoder.encode_one(text).tolist()


@pytest.mark.parametrize(
    ("text", "most_passes"),
    [(generate_text(1, 9000), 0.4), ("a" * 50_000, 8), ("-" * 50_000, 8)],
    ids=["prose", "a", "dash"],
)
def test_merging_sixteen_chunks_has_bounded_reencoding_cost(
    tokenizer_file, text, most_passes
):
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    chunk_size = len(text) // 16 + 2
    window_sizes = []
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]

    def encode_window(window):
        window_sizes.append(len(window))
        return encoder.encode_one(window)

    merged = bpe.merge_chunks(
        [bpe.EncodedChunk(chunk, encoder.encode_one(chunk)) for chunk in chunks],
        encode_window,
    )

    assert np.array_equal(merged.ids, encoder.encode_one(text))
    assert sum(window_sizes) <= most_passes * len(text)


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_edge_case_texts(20)),
        (99, "a" + "\u0316" * 900 + "\u0301 end"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, TOKEN_ID_DTYPE).tobytes(),
                tokenizer.decode(ids, False),
            )
        )

    encoded = materialize(
        bpe.encode(
            make_documents_df(spark, rows),
            tokenizer_file,
            leaf_chars=300,
            round_trip=True,
        )
    )

    assert (
        collect_sorted_rows(encoded)
        == collect_sorted_rows(bpe.decode(encoded.drop("text"), tokenizer_file))
        == sort_nulls_last(expected)
    )
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer_file), tokenizer_file
    ).isEmpty()


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    model = {"type": "BPE", "vocab": {"s": 0, " ": 1, "s ": 2}, "merges": [["s", " "]]}
    (tmp_path / "tiny.json").write_text(
        json.dumps({"added_tokens": [], "model": model})
    )

    with pytest.raises(ValueError, match="white space"):
        broadcast_encoder(spark, str(tmp_path / "tiny.json"))
