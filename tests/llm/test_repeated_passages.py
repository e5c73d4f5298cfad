import random
from itertools import groupby

import pyarrow as pa
import pytest

from tests.llm.support import (
    mutate_text,
    empty,
    make_docs_df,
    edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from threadlens.llm import repeated_passages
from threadlens.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, width=13):
    def enumerate_windows(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(width))))

    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens = words(text)
        removal_mask = [False] * len(tokens)
        for start, window in enumerate_windows(tokens):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removal_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        cleaned_text = " ".join(
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        )
        spans = [(run[0], len(run)) for run in runs]
        result.append((doc_id, len(tokens), sum(removal_mask), spans, cleaned_text))
    return sorted(result)


def make_corpus():
    shared_words = prose("shared", 80).split()
    rng = random.Random(1)
    excerpts = [
        " ".join(shared_words[rng.randrange(50) :][: rng.randint(11, 40)])
        for _ in range(60)
    ]
    return [
        *edge_case_rows(),
        *[
            (n, f"{prose(n, n % 20)} {excerpt}\n{prose(-n, n % 7)}")
            for n, excerpt in enumerate(excerpts)
        ],
        (100, prose("self", 20) + " " + prose("self", 20)),
        (101, prose("case", 30)),
        (102, prose("case", 30).upper()),
        (103, "la " * 500),
        (104, "la " * 13),
        (105, "la " * 12),
        (9500, mutate_text(prose("long", 30_000), 30, 0)),
        (
            9501,
            prose("lowest", 20) + " " + prose("highest", 20) + " " + prose("twice", 30),
        ),
    ]


@pytest.mark.parametrize("layout", [{}, {"block_bytes": 50_000, "fan_out": 4}])
def test_removal_matches_brute_force(spark, layout):
    cleaned_df = remove_repeated_passages(make_docs_df(spark, make_corpus()), **layout)
    assert collect_sorted_rows(cleaned_df) == brute_force(make_corpus())


def test_removes_overlapping_passages(spark):
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(150)]
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, rows), width=10, block_bytes=2000
    )
    assert collect_sorted_rows(cleaned_df) == brute_force(rows, width=10)


@pytest.mark.parametrize("automaton_words", [1, 100])
def test_removes_only_exact_matches_within_later_docs(monkeypatch, automaton_words):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", automaton_words)
    block = pa.table(
        {"doc_id": [1, 5, 6, 7], "text": [b"a b", b"x a", b"b aa b", b"a b y c d"]}
    )
    passages = pa.table({"origin": [1, 2, 3], "passage": [b"a b", b"c d", b"not here"]})
    cleaned = repeated_passages._remove_passages(block, passages)
    assert cleaned["text"].to_pylist() == [b"a b", b"x a", b"b aa b", b"y"]


def test_empty_input_and_docs_shorter_than_window(spark):
    assert remove_repeated_passages(empty(spark)).collect() == []
    rows = [(1, None), (2, "too short"), (3, "too short")]
    assert collect_sorted_rows(
        remove_repeated_passages(make_docs_df(spark, rows))
    ) == brute_force(rows)
