"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string"
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "keep_id group_size kept shard slot score rate copies count digest length block group node "
    "root sketch ids piece offset domain n_tokens confirmed component_id"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def prose(seed, num_words, alphabet="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(text, num_changes, seed):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_changes):
        tokens[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def edge_case_rows():
    """Return rows with null, empty, blank, unusual and very long text, extreme ids and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "one"),
        (9006, "É é à 東京 😀 \x00 nul\x00 a b\x85c\x1cd  two  spaces \n\n end "),
        (9007, "z" * 70_000),
        (9008, prose("long", 30_000)),
        (-(2**63), prose("lowest", 20)),
        (2**63 - 1, prose("highest", 20)),
        (9009, prose("twice", 30)),
        (9009, prose("twice", 30)),
    ]


def make_docs_df(spark, rows):
    """The rows, a row without an id, and columns whose names clash and whose values are null."""
    docs = spark.createDataFrame([*rows, (None, "a row without an id")], SCHEMA)
    return docs.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))
