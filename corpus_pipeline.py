"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including any extra ones. Every stage treats null text
as an empty string, reads text without truncation, drops rows with a null ``doc_id``, and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import jobs
from threadlens.llm.exact_dedup import drop_exact_duplicates
from threadlens.llm.near_dedup import drop_near_duplicates
from threadlens.storage.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents scoring 0.5 or higher.

    Duplicate rows are kept or dropped together. If no label is toxic, all documents are kept.
    """
    return jobs.fit_toxicity_model(
        docs, jobs.read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample that matches the target language weights without upsampling.

    Rows with a null ``lang`` are classified by their text, like all other rows.
    """
    classifier, mixture = jobs.fit_language_mixture(docs, max_rate=1.0)
    return mixture.apply(docs, classifier)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each, with its ids, to a 1,024-token sequence."""
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
