"""Tests for the sentiment scorer, using synthetic sentences."""

import random
import re

import pyarrow as pa
import pytest

from tests.support import by_hand, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens.plans import scoring
from threadlens.sentiment import FLAGS, SCORES, IdiomRules, Rules, Scorer
from threadlens.sentiment.english import MODIFIER_KINDS
from threadlens.sources.folder import DataFolder
from threadlens.sources.lexicon import read_lexicon


@pytest.fixture(scope="module")
def scorer(spark, small_dir):
    return DataFolder(spark, small_dir).scorer


def make_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def random_texts(count):
    rng = random.Random(1)
    words = [
        *tables.LEXICON,
        *tables.MODIFIERS,
        *tables.MODIFIERS,
        "but",
        "isn't",
        "code",
        "a",
        "42",
    ]
    templates = ["{}"] * 6 + ["{}!", "({})?", "<b>{}</b>", "{}&nbsp;it"]

    def random_word():
        change_case = rng.choice([str, str, str.upper, str.title])
        return rng.choice(templates).format(change_case(rng.choice(words)))

    return [
        " ".join(random_word() for _ in range(rng.randint(0, 12))) for _ in range(count)
    ]


def test_scores_match_hand_computed_values(spark, scorer):
    cases = [
        (None, 0, 0, 0, 0, 0, 0),
        ("<p></p>", 0, 0, 0, 0, 0, 0),
        ("plain text!", 0, 0, 1, 0, 0, 0),
        ("good", 0, 1, 0, 0.4588, 1, 0),
        ("GOOD", 0, 1, 0, 0.4588, 1, 0),
        ("bad", 1, 0, 0, -0.4588, 0, 1),
        ("not good", 0.713, 0, 0.287, -0.357, 0, 1),
        ("very good", 0, 0.767, 0.233, 0.5095, 1, 0),
        ("slightly bad", 0.73, 0, 0.27, -0.4033, 0, 1),
        ("GOOD code", 0, 0.789, 0.211, 0.5766, 1, 0),
        ("good code!!", 0, 0.782, 0.218, 0.555, 1, 0),
        ("bad code??", 0.771, 0, 0.229, -0.5204, 0, 1),
        ("good but bad", 0.571, 0.286, 0.143, -0.4588, 0, 1),
        ("good bad!!!", 0.5, 0.5, 0, 0, 0, 0),
        ("slightly meh!", 0, 0, 1, 0, 0, 0),
        ("okay", 0, 1, 0, 0.05, 0, 0),
        ("good" + " xx" * 45, 0, 0.063, 0.938, 0.4588, 1, 0),
    ]
    scored_df = scorer.add_sentiment(
        make_text_df(spark, [case[0] for case in cases]), "text"
    )
    assert scored_df.columns == ["text", *SCORES, *FLAGS]
    assert sorted(collect_tuples(scored_df), key=str) == sorted(cases, key=str)


def test_scores_match_exact_arithmetic_reference(spark, scorer):
    texts = [*random_texts(4000), "very good xx yy very bad xx yy " * 40_000 + "!"]
    actual = collect_tuples(
        scorer.add_sentiment(make_text_df(spark, texts), "text"), "text", *SCORES
    )
    assert_same_rows(
        actual, [(text, *by_hand.scores(text)) for text in texts], tolerance=0
    )
    for _, *shares, _ in actual:
        assert sum(shares) == 0 or sum(shares) == pytest.approx(1, abs=0.0016)


def test_explanations_match_exact_arithmetic_reference(spark, scorer):
    texts = random_texts(1500)
    expected = [
        (text, token_no, token, float(valence))
        for text in texts
        for token_no, (token, valence) in by_hand.valences(
            by_hand.plain_text(text)
        ).items()
    ]
    assert_same_rows(
        collect_tuples(scorer.explain(make_text_df(spark, texts), "text")),
        expected,
        tolerance=0,
    )


def test_file_backed_and_inline_word_lists_score_identically(spark, small_dir, scorer):
    data = DataFolder(spark, small_dir)
    file_backed = Scorer.from_tables(
        data.lexicon, data.modifier_words, max_inline_words=3
    )
    assert file_backed.lexicon.file_names and file_backed.modifiers.file_names
    text_df = make_text_df(spark, [None, *random_texts(300) * 2])
    results = (
        collect_dicts(s.add_sentiment(text_df, "text")) for s in (file_backed, scorer)
    )
    assert_same_rows(*results, tolerance=0)


def test_scoring_works_without_modifier_table(spark, tmp_path):
    posts = [{"_Id": 1, "_Body": "not good"}, {"_Id": 2, "_Body": "hardly bad"}]
    tables.write_table(tmp_path / "Posts.parquet", "forum_posts", posts)
    (tmp_path / "lexicon.txt").write_text("good\t2\nbad\t-2\n")
    scored_df = scoring.post_sentiment_scores(spark, str(tmp_path))
    assert dict(collect_tuples(scored_df, "_Id", "compound")) == {1: -0.357, 2: -0.4033}


def test_english_modifier_scores_match_reference_on_sample(spark, tiny_dir):
    lexicon, _ = tables.read_word_lists(tiny_dir)
    expected = [
        (source, post["_Id"], *by_hand.scores(post["_Body"], lexicon, MODIFIER_KINDS))
        for source in ("forum_posts", "lounge_posts")
        for post in tables.read_table(tiny_dir, source)
    ]
    scored_df = scoring.lexicon_only_sentiment(spark, tiny_dir).drop(*FLAGS)
    assert_same_rows(collect_tuples(scored_df), expected, tolerance=0)


def test_rules_are_configurable(spark, scorer):
    rules = Rules(contrast_word="though", negation_factor=-1.0, polarity_threshold=0.9)
    text_df = make_text_df(spark, ["not good xx yy though great"])
    assert collect_tuples(
        scorer.with_rules(rules).explain(text_df, "text"), "valence"
    ) == [(-1.0,), (4.5,)]
    assert collect_tuples(
        scorer.with_rules(rules).add_sentiment(text_df, "text"), *FLAGS
    ) == [(0, 0)]


def test_add_sentiment_overwrites_scores_and_ensure_sentiment_reuses_them(
    spark, scorer
):
    scored_df = scorer.add_sentiment(make_text_df(spark, ["good"]), "text").replace(
        "good", "bad"
    )
    assert collect_tuples(scorer.add_sentiment(scored_df, "text"), "compound") == [
        (-0.4588,)
    ]
    assert collect_tuples(scorer.ensure_sentiment(scored_df, "text"), "compound") == [
        (0.4588,)
    ]


def test_idiom_rules_match_hand_computed_valences(spark, scorer):
    cases = {
        "kind person": [2.4],
        "it is kind of good": [2 - 0.293],
        "it is sort of xx bad": [-2 - 0.293],
        "never this good": [2 * 1.5],
        "never so good": [(2 + 0.293) * 1.5],
        "never this xx good": [2 * 1.25],
        "it is this good": [2 * 1.25],
        "never xx good": [2 * -0.74],
        "least good": [2 * -0.74],
        "the least good": [2 * -0.74],
        "at least good": [2.0],
        "this is the bomb": [3.0],
        "the bomb": [-2.2],
        "it is one bad ass": [1.5],
        "the kiss of death": [-1.5],
        "oh well then yeah right": [-2.0],
        "oh well then yeah": [1.2],
        "not good xx yy zz good!": [2 * -0.74, 2 * -0.74],
        "not good xx yy zz Good": [2 * -0.74, 2.0],
        "good but never good": [2 * 0.5, 2 * 1.5],
        "kind of xx kind person": [],
    }
    actual = collect_tuples(
        scorer.with_rules(IdiomRules()).explain(make_text_df(spark, cases), "text"),
        "text",
        "valence",
    )
    assert_same_rows(
        actual,
        [(text, valence) for text, valences in cases.items() for valence in valences],
    )


def test_idiom_rules_only_affect_posts_with_special_cases(spark, sample_dir):
    baseline = {
        row["_Id"]: row
        for row in collect_dicts(scoring.post_sentiment_scores(spark, sample_dir))
    }
    idiom_rows = collect_dicts(scoring.idiom_aware_sentiment(spark, sample_dir))
    bodies = {
        post["_Id"]: post["_Body"]
        for post in tables.read_table(sample_dir, "forum_posts")
    }
    changed_ids = [row["_Id"] for row in idiom_rows if row != baseline[row["_Id"]]]
    assert len(idiom_rows) == len(baseline) and 0 < len(changed_ids) < len(baseline) / 4
    word_lists = tables.read_word_lists(sample_dir)
    for text in (by_hand.plain_text(bodies[post_id]) for post_id in changed_ids):
        scored_tokens = [
            token for token, _ in by_hand.valences(text, *word_lists).values()
        ]
        assert len(set(scored_tokens)) < len(scored_tokens) or re.search(
            r"\b(so|this|least|of|enough)\b", text
        )


def test_prose_scores_exclude_code_elements(spark, tmp_path):
    bodies = [
        "good<code>bad bad</code>it",
        "great<pre>slow</pre>",
        "bad <code>bad",
        None,
    ]
    posts = [{"_Id": post_id, "_Body": body} for post_id, body in enumerate(bodies)]
    result_df = scoring.prose_only_sentiment(
        spark, tables.write_data_folder(tmp_path, forum_posts=posts)
    )
    expected = [
        (0, 0.0, 0.4588, True),
        (1, 0.0, 0.6124, True),
        (2, -0.7184, -0.7184, False),
        (3, 0.0, 0.0, False),
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_prose_scores_match_reference_on_sample(spark, sample_dir):
    word_lists = tables.read_word_lists(sample_dir)
    expected = []
    for post in tables.read_table(sample_dir, "forum_posts"):
        body = post["_Body"] or ""
        prose = re.sub(r"(?is)<pre[\s>].*?</pre>|<code[\s>].*?</code>", " ", body)
        compound_scores = [
            by_hand.scores(text, *word_lists)[3] for text in (body, prose)
        ]
        polarities = {
            (compound > 0.05) - (compound < -0.05) for compound in compound_scores
        }
        expected.append((post["_Id"], *compound_scores, len(polarities) == 2))
    assert_same_rows(
        collect_tuples(scoring.prose_only_sentiment(spark, sample_dir)), expected
    )


def test_reads_lexicon_from_file(spark, tmp_path):
    lines = [
        "good\t1.0\t0.5\t[1, 1]",
        " good\t+2\r",
        "good\tn/a",
        "Good\t-0.5",
        '"yay\t0.5',
        "gave up\t-2.5",
        "flat\t0",
        "",
        "loop 1.5",
        "nan\tNaN",
        "short\t.5",
        "big\t1e3",
    ]
    (tmp_path / "lexicon.txt").write_text("\n".join(lines))
    expected = {"good": 2.0, "Good": -0.5, '"yay': 0.5, "gave up": -2.5, "flat": 0.0}
    assert (
        dict(collect_tuples(read_lexicon(spark, str(tmp_path / "lexicon.txt"))))
        == expected
    )
