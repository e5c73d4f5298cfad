import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    empty,
    make_docs_df,
    edge_case_rows,
    prose,
    collect_sorted_rows,
)
from threadlens.llm import token_counts
from threadlens.llm.word_memo import resolve_tokenizer_path


def make_unigram_tokenizer(vocabulary):
    special_tokens = [
        ("<unk>", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
    ]
    tokenizer = Tokenizer(
        models.Unigram([*special_tokens, *vocabulary.items()], 0, True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def test_counts_match_reference_tokenizer(spark, pieces):
    texts = [
        " lead",
        "  two",
        "a▁b ▁c",
        "trail ",
        "𓀀𓀁 rare",
        "tab\tand\nline",
        "1234567890" * 9,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        *[(n, prose(n, 200)) for n in range(20, 60)],
    ]
    tokenizer = make_unigram_tokenizer(pieces)
    null_filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text).ids))
        for doc_id, text in null_filled_rows
    ]
    assert collect_sorted_rows(
        token_counts.count_tokens(make_docs_df(spark, rows), pieces)
    ) == sorted(expected)


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-3, -1).map(float),
        min_size=1,
    ),
    st.text("abé語", min_size=1, max_size=14),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(vocabulary, word):
    expected = len(make_unigram_tokenizer(vocabulary).model.tokenize(word))
    assert token_counts.PieceCounter(vocabulary).count(word) == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    vocabulary = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    counter = token_counts.PieceCounter(vocabulary)
    assert counter.count_all(pa.array([b"abcd", b"abc"])).to_pylist() == [3, 1]


def test_unigram_count_approximates_source_bpe_model(pieces):
    text = "Distributed systems tolerate unreliable hardware by recomputing lost partitions."
    bpe_model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    unigram_count = len(make_unigram_tokenizer(pieces).encode(text).ids)
    assert unigram_count == pytest.approx(len(bpe_model.encode(text)), rel=0.15)


def test_read_unigram_json_preserves_scores_and_rejects_other_models(tmp_path):
    make_unigram_tokenizer({"▁a": -1.5}).save(str(tmp_path / "unigram.json"))
    assert token_counts.read_unigram_json(tmp_path / "unigram.json")["▁a"] == -1.5
    with pytest.raises(ValueError, match="no unigram model"):
        token_counts.read_unigram_json(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input(spark, pieces):
    assert token_counts.count_tokens(empty(spark), pieces).collect() == []
