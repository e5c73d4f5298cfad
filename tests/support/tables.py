"""Write and read data folders without Spark."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens import definitions, schemas

SCHEMAS = {
    "forum_posts": schemas.POSTS,
    "forum_comments": schemas.COMMENTS,
    "forum_users": schemas.USERS,
    "lounge_posts": schemas.LOUNGE_POSTS,
    "dump_lines": schemas.LINES,
    "lexicon_lines": StructType(schemas.LINES.fields[1:]),
    "modifier_words": schemas.MODIFIER_WORDS,
    "bean_samples": schemas.BEAN_SAMPLES,
    "bean_arff_lines": schemas.LINES,
}

# Synthetic word lists. "no" and "super" are both modifiers and lexicon words.
LEXICON = {
    "good": "2",
    "great": "3",
    "bad": "-2",
    "okay": "0.194",
    "meh": "0.293",
    "slow": "-1.25",
    "no": "-1.2",
    "super": "2.9",
    "kind": "2.4",
    "bomb": "-2.2",
    "death": "-2.9",
    "yeah": "1.2",
    "table": "0",
    ":)": "2",
    "d:": "-2.9",
    "ошибка": "-3",
}
MODIFIERS = {
    "very": "booster",
    "so": "booster",
    "super": "booster",
    "slightly": "dampener",
    "not": "negator",
    "never": "negator",
    "no": "negator",
}


def make_line_rows(texts, file_name=None):
    """Build one row per line of text, with line numbers starting at 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def write_table(path, name, rows):
    """Write dicts to a single Parquet file, filling missing columns with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_data_folder(folder, **overrides):
    """Write a data folder. Word lists default to those above; other tables default to empty."""
    table_rows = {
        "lexicon_lines": make_line_rows(
            f"{token}\t{valence}" for token, valence in LEXICON.items()
        ),
        "modifier_words": [
            {"word": word, "kind": kind} for word, kind in MODIFIERS.items()
        ],
    } | overrides
    for name in SCHEMAS:
        if table_rows.get(name, []) is not None:
            write_table(
                Path(folder) / f"{name}.parquet", name, table_rows.get(name, [])
            )
    return str(folder)


def read_table(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def connect_duckdb(folder):
    """Open an in-memory DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def read_beans(folder):
    """Read bean samples into pandas, indexed by ``sample_id``, replacing infinities with NaN."""
    beans_pdf = (
        pd.read_parquet(f"{folder}/bean_samples.parquet")
        .set_index("sample_id")
        .sort_index()
    )
    return beans_pdf.replace([float("inf"), -float("inf")], float("nan"))


def read_word_lists(folder):
    """Read a folder's lexicon and modifier words in the format of ``LEXICON`` and ``MODIFIERS``."""
    entries = (
        connect_duckdb(folder)
        .execute(definitions.build_query("lexicon_scan"))
        .fetchall()
    )
    modifiers = {
        row["word"]: row["kind"] for row in read_table(folder, "modifier_words")
    }
    return {token: str(valence) for token, valence in entries}, modifiers


def write_null_heavy_folder(folder):
    """Write a few mostly null rows, with two answer-to-question links and empty word lists."""
    posts = [{"_Id": post_id, "_PostTypeId": 1} for post_id in (1, 5)]
    posts += [
        {"_Id": -parent_id, "_PostTypeId": 2, "_ParentId": parent_id}
        for parent_id in (1, 5)
    ]
    return write_data_folder(
        folder,
        forum_posts=[*posts, {"_Id": 2**63 - 1}, {"_Id": -(2**63)}],
        forum_comments=[{"_Id": 1}, {"_Id": 1}],
        forum_users=[{"_Id": 1}],
        dump_lines=make_line_rows(['<row Id="1"/>'], "Posts.xml"),
        lexicon_lines=[],
        modifier_words=[],
        bean_samples=[{"sample_id": 1, "Class": "A"}, {"sample_id": 2}],
        bean_arff_lines=make_line_rows(
            ["@attribute other real", "@data", "?"], "a.arff"
        ),
    )


def write_messy_folder(folder, seed=0):
    """Write synthetic forum data with nulls, ties, duplicates, orphaned rows and skewed keys."""
    rng = random.Random(seed)
    words = [
        *LEXICON,
        *MODIFIERS,
        "but",
        "isn't",
        "code",
        "it",
        "a",
        "GOOD",
        "VERY",
        "bad!",
        "why??",
    ]
    tags = (
        ["hot"] * 12
        + ["", "Hot", "hot ", "c++", "é", "🙂", "ｚ"]
        + [f"t{n}" for n in range(24)]
    )

    def maybe_null(value):
        return value if rng.random() > 0.1 else None

    def skewed_key(hot_key, max_key):
        return maybe_null(hot_key if rng.random() < 1 / 3 else rng.randint(1, max_key))

    def random_text():
        return maybe_null(" ".join(rng.choices(words, k=rng.randint(0, 9))))

    def random_timestamp():
        month_start = datetime(
            rng.choice([2019, 2020, 2021, 2024]), rng.choice([1, 2, 6]), 1, tzinfo=UTC
        )
        return maybe_null(
            month_start
            + timedelta(
                minutes=30 * rng.randint(-9, 9), microseconds=rng.randint(-1, 1)
            )
        )

    posts = [
        {
            "_Id": post_id,
            "_PostTypeId": (
                1 if post_id == 3 else maybe_null(rng.choice([1, 1, 2, 2, 2, 5]))
            ),
            "_ParentId": skewed_key(3, 950),
            "_AcceptedAnswerId": skewed_key(8, 950),
            "_OwnerUserId": skewed_key(7, 170),
            "_AnswerCount": maybe_null(rng.randint(0, 1)),
            "_CommentCount": maybe_null(rng.randint(0, 1)),
            "_Score": maybe_null(rng.randint(-3, 9)),
            "_Body": random_text(),
            "_Title": random_text(),
            "_Tags": maybe_null(
                "".join(f"<{tag}>" for tag in rng.choices(tags, k=rng.randint(0, 4)))
            ),
            "_CreationDate": random_timestamp(),
        }
        for post_id in range(1, 900)
    ]
    posts[2]["_Tags"] = "<hot><c++><hot>"
    for answer in posts[::2]:
        if (answer["_ParentId"] or 900) < 900:
            posts[answer["_ParentId"] - 1]["_AcceptedAnswerId"] = answer["_Id"]
    comments = [
        {
            "_Id": comment_id,
            "_PostId": skewed_key(3, 950),
            "_UserId": skewed_key(7, 170),
            "_Text": random_text(),
            "_CreationDate": random_timestamp(),
        }
        for comment_id in range(1, 900)
    ]
    users = [
        {
            "_Id": user_id,
            "_DisplayName": maybe_null(f"user {user_id % 50}"),
            "_Reputation": maybe_null(
                rng.choice([-5, 0, 1, 9, 10, 999, 1000, 10**18 - 1, 10**18])
            ),
            "_UpVotes": maybe_null(rng.randint(0, 9)),
            "_DownVotes": maybe_null(rng.randint(0, 2)),
        }
        for user_id in range(-1, 150)
    ]
    missing_values = [None, float("nan"), float("inf"), -float("inf")]
    beans = [
        {
            name: rng.choice([*missing_values, *[rng.gauss(5, 2)] * 40])
            for name in schemas.BEAN_FEATURES
        }
        | {
            "sample_id": sample_id,
            "Class": maybe_null(rng.choice("AAAAaB")),
            "Compactness": maybe_null(0.1),
        }
        for sample_id in range(-20, 300)
    ]
    return write_data_folder(
        folder,
        forum_posts=posts,
        forum_comments=comments + comments[:100] + comments[:1] * 400,
        forum_users=users,
        bean_samples=[*beans, {"sample_id": 301, "Class": "lonely", "Area": 1.0}],
    )
