"""Tests that streaming output is unaffected by arrival order, restarts and batch replays."""

import json
import random
import shutil
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import by_hand, odd_export, small_forum, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens import catalog, definitions
from threadlens.plans import audits, merges
from threadlens.schemas import EXPORT_TABLES
from threadlens.sentiment.word_lists import MAX_INLINE_WORDS
from threadlens.streaming import Pace, comments, export, posts
from threadlens.streaming.runner import ROCKSDB_STATE_CONF, STATE_PROVIDER_KEY


def run_stream_with_restart(
    spark, job, source_dir, table, rows, tmp_path, force_first_batch=lambda row: False
):
    """Stream shuffled rows as three files, restarting and replaying a batch before the last."""
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    static_tables = {
        name: tables.read_table(source_dir, name) for name in tables.SCHEMAS
    }
    tables.write_data_folder(data_dir, **static_tables | {table: None})
    rng = random.Random(0)
    batches = [[], [], []]
    for row in rng.sample(rows, len(rows)):
        batches[0 if force_first_batch(row) else rng.randrange(3)].append(row)

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            tables.write_table(
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
                table,
                batches[batch_id],
            )
        return job(spark, str(data_dir), str(out_dir), Pace(files_per_batch=1))

    run_batches(0, 1)
    # Simulate a crash after the second batch was published but before its checkpoint commit.
    for commit_file in (out_dir / "checkpoint" / "commits").iterdir():
        if commit_file.name in ("1", ".1.crc"):
            commit_file.unlink()
    result_df = run_batches(2)
    assert (out_dir / "checkpoint" / "commits" / "2").exists()
    return result_df


@pytest.mark.parametrize(
    "job_name, table",
    [
        ("stream_tag_counts", "forum_posts"),
        ("stream_accepted_answers", "forum_posts"),
        ("stream_tag_leaders", "forum_posts"),
        ("stream_daily_comment_sentiment", "forum_comments"),
        ("stream_tag_comment_sentiment", "forum_comments"),
        ("stream_comment_bursts", "forum_comments"),
    ],
)
def test_rows_are_processed_exactly_once(
    spark, request, ahead, messy_dir, tmp_path, job_name, table
):
    def run(job_name, table):
        def affects_top_tags(row):
            return job_name == "stream_tag_leaders" and bool(row["_Tags"])

        job = catalog.discover_jobs()[job_name]
        rows = tables.read_table(messy_dir, table)
        job_dir = tmp_path / job_name
        return collect_tuples(
            run_stream_with_restart(
                spark, job, messy_dir, table, rows, job_dir, affects_top_tags
            )
        )

    expected = (
        tables.connect_duckdb(messy_dir)
        .execute(definitions.build_query(job_name))
        .fetchall()
    )
    assert expected
    assert_same_rows(ahead(request.node, run), expected)


def test_ingest_accounts_for_each_export_line_exactly_once(spark, sample_dir, tmp_path):
    lines = tables.read_table(sample_dir, "dump_lines") + odd_export.LINES
    summary_df = run_stream_with_restart(
        spark, export.stream_dump_ingest, sample_dir, "dump_lines", lines, tmp_path
    )

    expected, rejected = [], []
    for table, schema in EXPORT_TABLES.items():
        valid_records, invalid_records = by_hand.parse_export_records(lines, table)
        rejected += invalid_records
        stored_df = spark.read.parquet(f"{tmp_path}/out/{table}.parquet").drop(
            "batch_no"
        )
        assert stored_df.schema == schema
        assert_same_rows(
            collect_tuples(stored_df),
            [[record[name] for name in schema.names] for record in valid_records],
        )
        file_names = [
            line["file_name"]
            for line in lines
            if line["file_name"].split("/")[-1] == f"{table}.xml"
        ]
        for name in set(file_names):
            ids = [
                record["_Id"] for record in valid_records if record["file_name"] == name
            ]
            rejected_count = sum(
                record["file_name"] == name for record in invalid_records
            )
            skipped_count = file_names.count(name) - len(ids) - rejected_count
            expected.append(
                (
                    name,
                    table,
                    len(ids),
                    rejected_count,
                    skipped_count,
                    min(ids, default=None),
                    max(ids, default=None),
                )
            )
    assert_same_rows(collect_tuples(summary_df), expected)
    assert_same_rows(
        collect_dicts(
            spark.read.parquet(f"{tmp_path}/out/quarantine").drop("batch_no")
        ),
        rejected,
    )


def test_upsert_ignores_late_arriving_older_versions(spark, sample_dir, tmp_path):
    lines = tables.read_table(sample_dir, "dump_lines") + odd_export.LINES
    result_df = run_stream_with_restart(
        spark, export.stream_posts_upsert, sample_dir, "dump_lines", lines, tmp_path
    )

    def recency_key(record):
        return (
            str(record["_LastActivityDate"] or ""),
            record["file_name"],
            record["line_no"],
        )

    versions, _ = by_hand.parse_export_records(lines, "Posts")
    latest_by_id = {
        record["_Id"]: record for record in sorted(versions, key=recency_key)
    }
    assert len(latest_by_id) < len(versions)
    assert_same_rows(
        collect_tuples(result_df),
        [
            [record[name] for name in result_df.columns]
            for record in latest_by_id.values()
        ],
    )


@pytest.mark.parametrize(
    "chosen, used", [(None, "RocksDB"), ("HDFSBacked", "HDFSBacked")]
)
def test_state_store_defaults_to_rocksdb(
    spark, settings, small_dir, tmp_path, chosen, used
):
    if chosen:
        settings(
            STATE_PROVIDER_KEY,
            ROCKSDB_STATE_CONF[STATE_PROVIDER_KEY].replace("RocksDB", chosen),
        )
    original_provider = spark.conf.get(STATE_PROVIDER_KEY, None)
    assert posts.stream_tag_counts(spark, small_dir, tmp_path).count() == 4
    offset_metadata = (
        (tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[1]
    )
    assert used in json.loads(offset_metadata)["conf"][STATE_PROVIDER_KEY]
    assert spark.conf.get(STATE_PROVIDER_KEY, None) == original_provider


def test_existing_table_without_checkpoint_is_rejected(spark, small_dir, tmp_path):
    posts.stream_tag_counts(spark, small_dir, tmp_path / "first")
    shutil.copytree(
        tmp_path / "first" / "tag_counts", tmp_path / "second" / "tag_counts"
    )
    with pytest.raises(FileExistsError, match="no checkpoint"):
        posts.stream_tag_counts(spark, small_dir, tmp_path / "second")


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    def write_batch(batch_id):
        staging_path = tmp_path / "forum_posts.parquet" / "_incoming"
        tables.write_table(
            staging_path, "forum_posts", [{"_Id": batch_id, "_Tags": "<a>"}]
        )
        staging_path.rename(staging_path.with_name(f"{batch_id}.parquet"))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while not (
            tmp_path / "out" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    def run():
        results.append(
            posts.stream_tag_counts(
                spark, str(tmp_path), f"{tmp_path}/out", Pace("0.1 seconds")
            )
        )

    results = []
    stream_thread = threading.Thread(target=run)
    write_batch(0)
    stream_thread.start()
    try:
        wait_for_batch(0)
        write_batch(1)
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_tuples(results[0], "_Tags", "counts") == [("a", 2)]


def test_bursts_are_published_incrementally_and_merged_on_late_data(spark, tmp_path):
    data_dir = tables.write_data_folder(tmp_path, forum_comments=None)
    out_dir = f"{tmp_path}/out"

    def write_batch(name, *comment_groups):
        rows = [
            {"_Id": 1000 * post_id + minute, "_PostId": post_id, "_Text": text}
            | {
                "_CreationDate": datetime(2024, 1, 1, tzinfo=UTC)
                + timedelta(minutes=minute)
            }
            for post_id, text, minutes in comment_groups
            for minute in minutes
        ]
        staging_path = tmp_path / "forum_comments.parquet" / "_incoming"
        tables.write_table(staging_path, "forum_comments", rows)
        staging_path.rename(staging_path.with_name(f"{name}.parquet"))

    def read_bursts_after_batch(batch_id):
        deadline = time.monotonic() + 90
        while not (
            tmp_path / "out" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.05)
        bursts_df = comments.read_bursts(spark, out_dir)
        return sorted(
            collect_tuples(bursts_df, "_PostId", "comment_count", "is_heated")
        )

    job_args = spark, data_dir, out_dir, Pace("0.1 seconds")
    stream_thread = threading.Thread(
        target=comments.stream_comment_bursts, args=job_args
    )
    write_batch(
        "early", (1, "bad", [0, 1, 2]), (1, "good", [60, 61, 62]), (2, "bad", [5, 6, 7])
    )
    stream_thread.start()
    try:
        assert read_bursts_after_batch(0) == [(1, 3, False), (1, 3, True), (2, 3, True)]
        write_batch("late", (1, "good", [31]))
        assert read_bursts_after_batch(1) == [(1, 7, False), (2, 3, True)]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


@pytest.fixture(scope="module")
def wordy_dir(messy_dir, tmp_path_factory):
    """The messy forum dataset, with unused words making its lexicon too large to inline in a task."""
    padding_lines = [f"unused{i}\t1" for i in range(MAX_INLINE_WORDS)]
    lines = [row["line_text"] for row in tables.read_table(messy_dir, "lexicon_lines")]
    forum_tables = {
        name: tables.read_table(messy_dir, name)
        for name in ("forum_posts", "forum_comments")
    }
    lexicon = tables.make_line_rows(padding_lines + lines)
    return tables.write_data_folder(
        tmp_path_factory.mktemp("wordy"), lexicon_lines=lexicon, **forum_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_accepted_answers",
        "stream_comment_bursts",
        "stream_daily_comment_sentiment",
        "stream_tag_comment_sentiment",
    ],
)
def test_streams_support_lexicons_above_inline_limit(
    spark, request, ahead, messy_dir, wordy_dir, name
):
    actual = ahead(
        request.node,
        lambda name: collect_tuples(catalog.discover_jobs()[name](spark, wordy_dir)),
    )
    assert_same_rows(
        actual,
        tables.connect_duckdb(messy_dir)
        .execute(definitions.build_query(name))
        .fetchall(),
    )


def test_merge_into_data_dir_does_not_affect_streams_or_audits(spark, tmp_path):
    data_dir = small_forum.write(tmp_path)
    merges.posts_dump_merge(spark, data_dir, data_dir)
    merges.comments_dump_merge(spark, data_dir, data_dir)
    assert posts.stream_tag_counts(spark, data_dir).count() == 4
    assert comments.stream_tag_comment_sentiment(spark, data_dir).count() == 5
    assert audits.converted_posts_check(spark, data_dir).first().column_count == 22
