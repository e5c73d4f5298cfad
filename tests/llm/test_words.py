import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from threadlens.llm import word_memo
from threadlens.llm.key_lookup import KeyLookup, add_up, take_least
from threadlens.llm.texts import slice_by_size
from threadlens.llm.words import Words

TEXT_FRAGMENTS = [
    b" ",
    b"\t",
    b"\r",
    b"\x0e",
    b"\x08",
    b"\x00",
    b"a",
    b"b",
    b"\xc3\xa9",
    b"x" * 23,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)


def assert_one_to_one(keys, values):
    assert len(keys) == len(values)
    assert len(set(keys)) == len(set(values)) == len(set(zip(keys, values)))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.spelled(np.arange(len(words))).to_pylist() == expected
    assert_one_to_one(words.keys().tolist(), expected)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4), st.booleans())
def test_windows_do_not_cross_text_boundaries(texts, width, keep_short):
    expected = []
    for tokens in map(bytes.split, texts):
        expected += [
            tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        ]
        expected += [tuple(tokens)] * (keep_short and 0 < len(tokens) < width)
    assert_one_to_one(Words(texts).windows(width, keep_short)[1].tolist(), expected)


def test_slice_by_size_covers_all_items_and_isolates_oversized_item():
    slices = list(slice_by_size(np.array([4, 4, 4, 100, 1, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slice_by_size(np.zeros(0, int), 10)) == []


@pytest.mark.parametrize(
    "memo_bytes, computed_again", [(2**20, []), (0, [b"bb", b"a"])]
)
def test_memo_recomputes_correctly_when_cache_is_full(
    monkeypatch, memo_bytes, computed_again
):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", memo_bytes)
    computed = []

    def compute_lengths(words):
        computed.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    memo = word_memo.WordMemo(compute_lengths)
    assert memo(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert memo(pa.array([], pa.binary())).to_pylist() == []
    assert memo(pa.array([b"ccc", b"bb", b"a", b"ccc"])).to_pylist() == [3, 2, 1, 3]
    assert computed == [b"a", b"bb", b"ccc", *computed_again]


@pytest.mark.parametrize(
    "blocks, hops", [(1, 1), (1024, 1), (1025, 2), (20_000_000, 3)]
)
def test_key_lookup_adds_hops_to_stay_within_fan_out_limit(blocks, hops):
    lookup = KeyLookup.among(blocks)
    assert lookup.hops == hops and lookup.radix <= 1024 and lookup.radix**hops >= blocks


def test_values_are_aggregated_per_key():
    values = np.array([[5, -2, 7, 3, 3], [10, 11, 12, 13, 14]])
    group_starts = np.array([0, 2, 3])
    assert add_up(values, group_starts).tolist() == [[3, 7, 6], [21, 12, 27]]
    assert take_least(values, group_starts).tolist() == [[-2, 7, 3], [11, 12, 13]]
