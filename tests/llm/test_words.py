"""Compare the array helpers with pure Python reference implementations."""

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.arrays import iter_slice_bounds, window_hashes
from skyledger.llm.words import WordBatch
from tests.llm.support import tokenize_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\v\f\r\x00\x1c.É\xa0—漢あ😀\u0301", max_size=60),
    max_size=6,
)


@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_never_span_texts(texts):
    words = WordBatch.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])

    assert words.joined().to_pylist() == [
        " ".join(tokenize_words(text)) for text in texts
    ]


@given(TEXTS_STRATEGY)
def test_terms_ignore_case_and_punctuation(texts):
    expected = [
        " ".join(regex.findall(r"[漢あ]|[abé\u0301]+", (text or "").lower()))
        for text in texts
    ]

    assert (
        WordBatch.terms(pa.array(texts, pa.string())).joined().to_pylist() == expected
    )


@given(
    st.lists(
        st.sampled_from(["a", "a\x00", "b", "a" * 8, "a" * 9, "a" * 40, "a" * 39 + "b"])
    ),
    st.integers(1, 7),
)
def test_window_hashes_match_iff_windows_are_equal(words, width):
    hashes = window_hashes(
        WordBatch.between_spaces(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]

    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_slice_bounds_cover_each_value_exactly_once():
    assert list(iter_slice_bounds(pa.array(["aaa", None, "b" * 9, "c", "d"]), 4)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(iter_slice_bounds(pa.array([], pa.string()))) == []
