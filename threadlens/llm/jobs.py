"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
)

from threadlens.llm import mixing, neighbours, packing, sharding, token_counts
from threadlens.llm.exact_dedup import mark_exact_duplicates
from threadlens.llm.learning import assign_fold
from threadlens.llm.lm_scoring import score_texts
from threadlens.llm.near_dedup import find_near_duplicate_groups
from threadlens.llm.repeated_passages import remove_repeated_passages
from threadlens.llm.texts import text_bytes
from threadlens.llm.toxicity import (
    ToxicityModel,
    find_duplicate_groups,
    estimate_toxic_prior,
    train_toxicity,
)
from threadlens.llm.word_memo import resolve_tokenizer_path
from threadlens.storage import files

# Target fraction of tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SHARDS = 24
# Storage overhead per record, excluding the text.
RECORD_BYTES = 8
END_ID = 2
# Folds held out from training.
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
# Fallback toxic class prior, used when the labels have no negative examples.
DEFAULT_TOXIC_SHARE = 0.1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def fit_language_mixture(
    docs: DataFrame, max_rate: float
) -> tuple[mixing.DomainClassifier, mixing.Mixture]:
    """Train a classifier on rows with a ``lang`` label, then fit rates to ``LANGUAGE_WEIGHTS``."""
    classifier = mixing.train_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("domain"))
    )
    config = mixing.MixtureConfig(LANGUAGE_WEIGHTS, max_rate)
    return classifier, mixing.fit_mixture(
        classifier.memberships(docs), classifier.domains, config
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all but the test fold. Negative labels are only used to estimate the class prior."""
    is_train = assign_fold() != TOXICITY_TEST_FOLD
    labels = labels.filter(is_train).select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    )
    docs = docs.filter(is_train)
    groups = find_duplicate_groups(docs)
    estimated_prior = estimate_toxic_prior(labels, groups) or 0
    prior = estimated_prior if 0 < estimated_prior < 1 else DEFAULT_TOXIC_SHARE
    return train_toxicity(docs, labels.filter(col("toxic") == 1), prior, groups=groups)


def tokenize_and_pack(
    docs: DataFrame, tokenizer_dir: str | None = None, ids: bool = True
) -> DataFrame:
    """Tokenize documents into pieces and pack them into 1,024-token sequences.

    Returns each piece's position, the CRC-32 of its token ids and, if ``ids`` is true, the ids.
    """
    capacity = packing.SequenceCapacity(tokens=1024)
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, path, capacity.longest_piece, END_ID)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    n_pools = packing.count_pools(docs, capacity, with_ids=ids)
    return packing.pack_pieces(pieces if ids else pieces.drop("ids"), capacity, n_pools)


def mixing_rates(
    spark: SparkSession, data_dir: str, max_rate: float = 4.0
) -> DataFrame:
    """Return each document's predicted language, its probability, sampling rate and copy count."""
    _, mixture = fit_language_mixture(
        read_table(spark, data_dir, "documents"), max_rate
    )
    domains = lit(list(mixture.targets)).cast("array<string>")
    predicted_domain = get(
        domains, array_position("posterior", array_max("posterior")) - 1
    )
    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        predicted_domain.alias("domain"),
        array_max("posterior").alias("domain_chance"),
        "rate",
        "copies",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    records = docs.select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assignments = sharding.assign_shards(
        records, sharding.exact_duplicate_links(docs), shards
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and its text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    marked = mark_exact_duplicates(docs.select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    pieces = token_counts.read_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scores.select(
        "doc_id",
        (assign_fold() == TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours by inner product, querying with every 100th ``vec_id``."""
    vectors = neighbours.quantise(read_table(spark, data_dir, "embeddings"))
    return neighbours.top_inner_products(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, train_on=assign_fold() != LANGUAGE_MODEL_TEST_FOLD)
    return scores.select(
        "doc_id", (~col("trained_on")).alias("held_out"), *scores.columns[2:]
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit bin packing."""
    return tokenize_and_pack(
        read_table(spark, data_dir, "documents"), tokenizer_dir, ids=False
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group near-duplicate documents that share 75% of their five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 13-word windows; return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
