"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import pytest
import xxhash

from skyledger.llm.pivot_search import find_close_pairs, build_pivot_table
from skyledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
    tokenize_words,
)
from tests.support import make_df, collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    words = tokenize_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 2048), (3, 2048), (2, 60), (1, 20)]
)
def test_finds_all_close_pairs_despite_skewed_cells(spark, max_distance, cell_size):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2))]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(900)
    }
    if max_distance == 1:
        # These fingerprints share the same distance to each pivot, so no partitioning step can separate them.
        equidistant = [
            sum(rng.choice([1, 2]) << shift for shift in range(0, 64, 2))
            for _ in range(50)
        ]
        fingerprints |= {
            *equidistant,
            *(fp ^ 1 << rng.randrange(64) for fp in equidistant),
        }
    fingerprints = sorted(map(signed, fingerprints))
    pivot_table = build_pivot_table(
        make_df(spark, [(fp,) for fp in fingerprints], "fingerprint BIGINT")
    )

    actual = collect_sorted_rows(find_close_pairs(pivot_table, max_distance, cell_size))

    assert actual == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_groups_are_connected_components(spark):
    words = generate_text(1, 1500).split()
    sliding_window_rows = [
        (200 - step, " ".join(words[3 * step : 900 + 3 * step])) for step in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *sliding_window_rows,
        (1, "Two Words"),
        (2, "two\nwords"),
        (3, "ÉA b"),
        (4, "éa b"),
        (5, generate_text(904, 70)),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    canonical_ids = [
        sort_nulls_last(
            row[:1]
            for row, label in zip(rows, labels, strict=True)
            if label == component
        )[0]
        for component in labels
    ]
    documents_df = make_documents_df(spark, rows)

    groups_df = find_near_duplicate_groups(documents_df)
    deduplicated_df = drop_near_duplicates(documents_df)

    expected = [
        (row[0], fp, *canonical_id)
        for row, fp, canonical_id in zip(rows, fingerprints, canonical_ids, strict=True)
    ]
    assert collect_sorted_rows(groups_df) == sort_nulls_last(expected)
    assert any(
        distance(a[1], b[1]) > 2 and a[2] == b[2] != 905
        for a, b in combinations(expected, 2)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_nulls_last(
        dict(zip(labels, canonical_ids, strict=True)).values()
    )
    assert deduplicated_df.columns == documents_df.columns


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
