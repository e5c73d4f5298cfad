"""Test the jobs and the pipeline on the sample corpus against brute-force implementations."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import (
    test_exact_dedup,
    test_lm_scoring,
    test_near_dedup,
    test_neighbours,
    test_packing,
    test_repeated_passages,
    test_sharding,
)
from tests.llm.support import make_docs_df, edge_case_rows, collect_sorted_rows, words
from threadlens.llm import jobs
from threadlens.llm.word_memo import resolve_tokenizer_path
from threadlens.storage.scratch import materialize_as_parquet


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def reference_packing_plan(rows):
    pieces = test_packing.reference_pieces(
        rows, resolve_tokenizer_path("byte_bpe_50k.json"), 1024
    )
    return sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)


def test_exact_dedup_matches_brute_force(spark, sample_dir, rows):
    duplicate_flags = test_exact_dedup.brute_force(rows)
    expected = [
        (*flags, sha256(text)) for flags, (_, text) in zip(duplicate_flags, rows)
    ]
    assert collect_sorted_rows(jobs.exact_copies(spark, sample_dir)) == expected


def test_near_dedup_matches_brute_force(spark, sample_dir, rows):
    assert collect_sorted_rows(
        jobs.near_copies(spark, sample_dir)
    ) == test_near_dedup.brute_force(rows)


def test_passage_removals_match_brute_force(spark, sample_dir, rows):
    expected = [
        (*row[:3], sha256(row[4])) for row in test_repeated_passages.brute_force(rows)
    ]
    assert collect_sorted_rows(jobs.passage_removals(spark, sample_dir)) == expected


def test_language_model_outperforms_baseline_on_held_out_docs(spark, sample_dir, rows):
    scores = collect_sorted_rows(jobs.language_model_scores(spark, sample_dir))
    expected = test_lm_scoring.brute_force(
        rows, lambda doc_id: expected_fold(doc_id) != 1
    )
    assert scores == [
        (doc_id, not is_train, *rest) for doc_id, is_train, *rest in expected
    ]
    gains = [
        score - base_score for _, held_out, *_, base_score, score in scores if held_out
    ]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_nearest_vectors_match_brute_force(spark, sample_dir):
    vectors = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = test_neighbours.brute_force(vectors, lambda vec_id: vec_id % 100 == 0)
    assert collect_sorted_rows(jobs.nearest_vectors(spark, sample_dir)) == expected


def test_packed_sequences(spark, sample_dir, rows):
    packed = collect_sorted_rows(jobs.packed_sequences(spark, sample_dir))
    assert [row[:5] for row in packed] == reference_packing_plan(rows)
    assert (
        len({row[5] for row in packed}) <= 1.02 * sum(row[3] for row in packed) / 1024
    )


def test_document_shards(spark, sample_dir, rows):
    sharded_df = materialize_as_parquet(jobs.document_shards(spark, sample_dir))
    shard_by_id = test_sharding.validate_and_collect_shards(
        sharded_df, [doc_id for doc_id, _ in rows], 24
    )
    assert len({(text, shard_by_id[doc_id]) for doc_id, text in rows}) == len(
        {text for _, text in rows}
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected


def test_unigram_token_counts(spark, sample_dir, rows):
    counts = collect_sorted_rows(jobs.unigram_token_counts(spark, sample_dir))
    for (doc_id, text), (actual_id, num_bytes, num_tokens) in zip(
        rows, counts, strict=True
    ):
        assert (
            doc_id == actual_id
            and 0 < num_tokens <= num_bytes + 1 == len(text.encode()) + 1
        )


def test_mixing_rates_match_language_weights(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    tokens_by_lang = Counter()
    for row in jobs.mixing_rates(spark, sample_dir).join(docs, "doc_id").collect():
        tokens_by_lang[row.lang] += row.rate * len(words(row.text))
    shares = {
        language: count / tokens_by_lang.total()
        for language, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.02)


def test_toxicity_scores_are_accurate_and_ignore_held_out_labels(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = collect_sorted_rows(jobs.toxicity_scores(spark, sample_dir))
    label_by_id = dict(collect_sorted_rows(labels, "doc_id", "toxic"))
    assert all(
        held_out == (expected_fold(doc_id) == 0) for doc_id, held_out, _, _ in scores
    )
    confusion_matrix = Counter(
        (label_by_id[doc_id], pred)
        for doc_id, held_out, _, pred in scores
        if held_out and doc_id in label_by_id
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[0, 1] <= 1
    )

    flipped_labels = [
        (doc_id, 1 - toxic if expected_fold(doc_id) == 0 else toxic)
        for doc_id, toxic in label_by_id.items()
    ]
    model = jobs.fit_toxicity_model(
        docs, spark.createDataFrame(flipped_labels, "doc_id long, toxic int")
    )
    assert collect_sorted_rows(model.score(docs)) == [
        (doc_id, score) for doc_id, _, score, _ in scores
    ]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, rows):
    docs = source_df = jobs.read_table(spark, sample_dir, "documents")
    stage_rows = [rows]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sample_dir))
        stage_rows.append(collect_sorted_rows(docs, "doc_id", "text"))
        assert docs.dtypes == source_df.dtypes and set(stage_rows[-1]) < set(
            stage_rows[-2]
        )
    _, non_toxic, exact_deduped, near_deduped, mixed = stage_rows
    dedup_steps = (non_toxic, exact_deduped, test_exact_dedup), (
        exact_deduped,
        near_deduped,
        test_near_dedup,
    )
    for before, after, reference in dedup_steps:
        assert [row[0] for row in after] == [
            row[0] for row in reference.brute_force(before) if row[3]
        ]
    packed = collect_sorted_rows(corpus_pipeline.run(spark, sample_dir))
    assert [(*row[:4], zlib.crc32(row[4])) for row in packed] == reference_packing_plan(
        mixed
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, stage):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs = make_docs_df(spark, edge_case_rows()).selectExpr(
        "*", "if(doc_id = 9004, 'en', null) AS lang"
    )
    dropped_ids = {"exact_dedup": {9001}, "near_dedup": {9005}}.get(stage, set())
    output_ids = {
        row.doc_id
        for row in run_stage(spark, docs, sample_dir).select("doc_id").collect()
    }
    assert output_ids == {doc_id for doc_id, _ in edge_case_rows()} - dropped_ids
    assert run_stage(spark, docs.limit(0), sample_dir).collect() == []


@pytest.fixture(scope="module")
def poor_dirs(tmp_path_factory):
    """Return data directories keyed by row count: empty tables, and tables with only ids set."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    }
    data_dirs = {count: tmp_path_factory.mktemp("poor") for count in (0, 3)}
    for count, data_dir in data_dirs.items():
        for name, fields in schemas.items():
            id_rows = [{next(iter(fields)): row_id} for row_id in range(count)]
            pq.write_table(
                pa.Table.from_pylist(id_rows, pa.schema(fields)),
                data_dir / f"{name}.parquet",
            )
    return data_dirs


@pytest.mark.parametrize("count", [0, 3])
@pytest.mark.parametrize(
    "job",
    [
        jobs.mixing_rates,
        jobs.document_shards,
        jobs.exact_copies,
        jobs.unigram_token_counts,
        jobs.toxicity_scores,
        jobs.nearest_vectors,
        jobs.language_model_scores,
        jobs.packed_sequences,
        jobs.near_copies,
        jobs.passage_removals,
    ],
)
def test_job_handles_empty_tables_and_nulls(
    spark, request, ahead, poor_dirs, job, count
):
    result = ahead(
        request.node, lambda job, count: job(spark, str(poor_dirs[count])).collect()
    )
    assert len(result) == (0 if job is jobs.nearest_vectors else count)
