"""Tests for tag parsing, HTML stripping and tokenization."""

import random
import time
from html.entities import html5

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import by_hand
from threadlens.functions.html import plain_text, without_code
from threadlens.functions.lookup import lookup
from threadlens.functions.tags import parse_tags
from threadlens.sentiment.reading import TokenBatch
from threadlens.sentiment.word_lists import WordList


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def tokenize(texts):
    lexicon = WordList.in_memory(pa.table({"word": ["good"], "value": [2.0]}))
    modifiers = WordList.in_memory(pa.table({"word": ["not"], "value": ["negator"]}))
    batch = TokenBatch(pa.array(list(texts), pa.string()), lexicon, modifiers)
    return pa.ListArray.from_arrays(
        batch.bounds, batch.tokens.take(batch.forms)
    ).to_pylist()


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_tags_are_split_without_normalization(spark):
    cases = {
        "<c++><c#><.net>": ["c++", "c#", ".net"],
        "<a><a><A><a >": ["a", "a", "A", "a "],
        "<<a>>": ["<a>"],
        "<a>\n": ["a>\n"],
        "plain": ["plain"],
        "<>": [""],
        "": [],
        None: [],
    }
    assert_cases(spark, parse_tags, cases)
    assert_cases(
        spark, lambda raw_tags: parse_tags(raw_tags, ["a"]), {"<a><b><a>": ["a", "a"]}
    )
    assert_cases(spark, lambda raw_tags: parse_tags(raw_tags, []), {"<a>": []})


def test_markup_is_removed(spark):
    cases = {
        "<p>a</p><p>b</p>": "ab",
        "<pre><code>x &lt; 1</code></pre>": "x < 1",
        "1 < 2 and 3 > 2, <3": "1 < 2 and 3 > 2, <3",
        """<a title="x>y" alt = 'p>q'>z</a>""": "z",
        "<b don't>it isn't > 2": "it isn't > 2",
        '<a href="never closed>text': "text",
        '<SCRIPT>var t="</p>";</script ><!-- <b> --><style>p{}</STYLE>ok': "ok",
        "<scripts>kept</script>": "kept",
        "<script>kept": "kept",
        "<!-- open > kept": " kept",
        "<!DOCTYPE html><?php x ?>List<Name>": "List",
        "a <b and no end": "a <b and no end",
        None: "",
    }
    assert_cases(spark, plain_text, cases)


def test_entities_are_decoded_exactly_once(spark):
    invalid = "&zz; &amp &; & &#; &#x; &#0; &#xD800; &#1114112; &#99999999999; &#1x;"
    cases = {
        "&amp;lt; &#38;lt; &lt;b&gt;": "&lt; &lt; <b>",
        "&copy; &AMP; &#8364; &#X1f642; &#00000000065;": "© & € 🙂 A",
        "&#xFEFF;&#xFFFE;&#xFFFD;": "\ufeff\ufffe\ufffd",
        "&&amp;&": "&&&",
        "&l<b>t;": "<",
        invalid: invalid,
    }
    assert_cases(spark, plain_text, cases)
    assert_cases(
        spark,
        plain_text,
        {f"&{name}": text for name, text in html5.items() if name.endswith(";")},
    )


def test_code_elements_are_replaced_with_a_space(spark):
    cases = {
        "a<pre class='x'><code>kill\n</code></PRE>b<code>c</code>": "a b ",
        "<code>a</pre>": "<code>a</pre>",
        "<pre>a<code>b</code>": "<pre>a ",
        "<prefix>a</pre>": "<prefix>a</pre>",
        None: None,
    }
    assert_cases(spark, without_code, cases)


def test_tokenizer_strips_outer_punctuation_and_preserves_emoticons():
    cases = {
        '"(fine)," isn\'t a :-) D: !! x. ...y...': [
            "fine",
            "isn't",
            ":-)",
            "D:",
            "!!",
            "x.",
            "...y...",
        ],
        "no\xa0break\u3000wide\x85next\vlast": ["no", "break", "wide", "next", "last"],
        "🙂 🙂🙂 🙂! é “ok”": ["🙂🙂", "🙂!", "“ok”"],
        " \n": [],
    }
    assert dict(zip(cases, tokenize(cases))) == cases


def test_lookup_returns_mapped_value_or_null(spark):
    mapping = {f"wörd {number}": number for number in range(500)} | {
        "": -1,
        '"\\\n': -2,
        "🙂": -3,
    }
    assert_cases(
        spark,
        lambda key: lookup(mapping, key, "int"),
        mapping | {"other": None, None: None},
    )
    assert_cases(spark, lambda key: lookup({}, key, "int"), {"any": None})


def test_very_long_texts_are_fully_parsed(spark):
    cases = [
        "<p a='1' " + "b='>' " * 50_000 + ">end",
        "<b>&amp;" * 100_000,
        "<!--" + "x" * 500_000 + "-->end",
    ]
    assert apply(spark, plain_text, cases) == ["end", "&" * 100_000, "end"]
    assert apply(spark, plain_text, ["<p>" + "a<b " * 200_000]) == ["a<b " * 200_000]
    assert tokenize(["!" * 300_000 + "ab" + "?" * 300_000]) == [["ab"]]


@pytest.mark.parametrize(
    "remove, closed, unclosed, left",
    [
        (plain_text, "<!--x-->", "<!--a>\0b", "\0b"),
        (plain_text, "<script>x</script>", "<Script>a<style>b", "ab"),
        (without_code, "", "<code><pre>\0a", "<code><pre>\0a"),
    ],
)
def test_unclosed_elements_are_parsed_in_linear_time(
    spark, remove, closed, unclosed, left
):
    repeats = 1_000_000 // len(unclosed)
    start_time = time.monotonic()
    assert apply(spark, remove, [closed + unclosed * repeats]) == [left * repeats]
    # Scanning to the end of the input from each element would take over ten minutes.
    assert time.monotonic() - start_time < 20


@pytest.mark.parametrize("unclosed", ["<a", "<a b=c d='e' "])
def test_unclosed_tags_with_quoted_closing_bracket_are_parsed_in_linear_time(
    spark, unclosed
):
    tags = unclosed * (1_000_000 // len(unclosed))
    start_time = time.monotonic()
    assert apply(spark, plain_text, [f'<p>{tags} x="<b>y"']) == [f'{tags} x="y"']
    assert time.monotonic() - start_time < 20


def test_markup_removal_is_independent_of_text_length(spark):
    rng, padding = random.Random(0), "." * 3000
    fragments = [
        *"<>\"'= x",
        "<a",
        "<a",
        '="',
        "='",
        '=">"',
        "<!--",
        "-->",
        "<style>",
        "</style>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]
    padded_results = apply(spark, plain_text, [padding + text for text in texts])
    assert [text.removeprefix(padding) for text in padded_results] == apply(
        spark, plain_text, texts
    )


FRAGMENTS = [
    *"<>\"'=&;#!?/-. \n\xa0aX🙂",
    *[
        "<b",
        "</b>",
        "<!--",
        "-->",
        "<script",
        "</script>",
        "<STYLE>",
        "</style>",
        "&lt",
        "&#x41;",
        "amp;",
    ],
]
HTML_FUZZ_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(HTML_FUZZ_STRATEGY, min_size=60, max_size=60))
def test_parsing_matches_reference_on_fuzzed_text(spark, texts):
    assert apply(spark, plain_text, texts) == [
        by_hand.plain_text(text) for text in texts
    ]
    assert tokenize(texts) == [by_hand.tokens(text) for text in texts]
    padded_texts = ["x" * 2100 + text for text in texts]
    assert apply(spark, plain_text, padded_texts) == [
        by_hand.plain_text(text) for text in padded_texts
    ]
