from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    empty,
    make_docs_df,
    edge_case_rows,
    prose,
    collect_sorted_rows,
)
from threadlens.llm import packing
from threadlens.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from threadlens.llm.word_memo import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(path):
    return packing._Encoder(path.read_text(encoding="utf-8"))


def reference_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    limits, residuals, placements = capacity.limits, [], []
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    for length in lengths:
        demand = np.array([length, 1, length**2])
        feasible_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if not feasible_bins:
            feasible_bins, residuals = [len(residuals)], [*residuals, limits.copy()]
        best_bin = min(
            feasible_bins, key=lambda i: ((residuals[i] - demand) ** 2 * scale).sum()
        )
        placements.append((best_bin, limits[0] - residuals[best_bin][0]))
        residuals[best_bin] -= demand
    return placements


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    " ",
    "\x85",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
]
TEXT_FRAGMENTS += ["a", "Word", "à", "é", "語", "😀", "12", ".", "<|endoftext|>"]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(encoder, texts):
    chunks, bounds = packing._split_into_chunks([text.encode() for text in texts])
    encoded = encoder.encode(chunks).to_pylist()
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert sum(encoded[start:end], []) == encoder.tokenizer.encode(text).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 12), max_size=50),
    st.integers(1, 8),
    st.integers(144, 400),
    st.tuples(*[st.sampled_from([0.0, 0.01, 1.0])] * 3),
)
def test_best_fit_matches_sequential_reference(
    lengths, max_pieces, max_attention, weights
):
    lengths = sorted(lengths, reverse=True)
    capacity = SequenceCapacity(24, max_pieces, max_attention, weights)
    placements = list(zip(*best_fit(np.array(lengths, int), capacity)))
    assert placements == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(128), SequenceCapacity(128, pieces=3, attention=6400)]
)
def test_packing_preserves_tokens_and_respects_capacity_limits(spark, path, capacity):
    rows = [
        *edge_case_rows(),
        *[(n, prose(n, n % 70)) for n in range(400)],
        (400, "a" + " a" * 126),
    ]
    pieces = tokenize_into_pieces(
        make_docs_df(spark, rows), path, capacity.longest_piece, end_id=2
    )
    packed = collect_sorted_rows(pack_pieces(pieces, capacity, pools=3))
    expected = sorted(reference_pieces(rows, path, capacity.longest_piece))
    assert sorted(row[:5] for row in packed) == expected

    sequences = defaultdict(list)
    for _, _, _, length, _, sequence_id, offset in sorted(
        packed, key=lambda row: row[-1]
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in map(np.array, sequences.values()):
        assert (
            [lengths.sum(), len(lengths), (lengths**2).sum()] <= capacity.limits
        ).all()
    if capacity.pieces is None:
        assert len(sequences) <= 1.02 * sum(row[3] for row in packed) / capacity.tokens


def test_sequences_are_assembled_in_order(spark):
    rows = [(1, 0, 1, b"a", "x"), (2, 0, 3, b"bbb", None), (3, 0, 4, b"cccc", "y")]
    schema = "doc_id long, piece int, length long, ids binary, offset string"
    packed_df = pack_pieces(
        spark.createDataFrame(rows, schema), SequenceCapacity(4), pools=1
    )
    expected = [(0, [3], [4], b"cccc"), (1, [2, 1], [3, 1], b"bbba")]
    assert collect_sorted_rows(assemble_sequences(packed_df)) == expected


def test_rejects_oversized_piece_and_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        best_fit(np.array([9]), SequenceCapacity(8))
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            empty(spark), resolve_tokenizer_path("word_bpe_49k.json"), 8, 2
        )


def test_empty_input(spark, path):
    num_pools = packing.count_pools(empty(spark), SequenceCapacity(), with_ids=True)
    assert (
        pack_pieces(
            tokenize_into_pieces(empty(spark), path, 1024, 2),
            SequenceCapacity(),
            num_pools,
        ).collect()
        == []
    )
