"""Tests for sinks, versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col, desc, lit
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows, collect_tuples
from threadlens.operators.ranking import latest_per_key
from threadlens.storage import scratch
from threadlens.storage.sinks import read_csv_report, write_csv_report, write_table
from threadlens.storage.versions import VERSION_COLUMN, VersionedTable

SCHEMA = StructType().add("id", "long").add("step", "integer")


def make_step_df(spark, step):
    return spark.range(step, step + 2).withColumn("step", lit(step))


def test_overwriting_table_requires_replace_flag(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(1), path)
    with pytest.raises(AnalysisException):
        write_table(spark.range(2), path)
    assert write_table(spark.range(3), path, replace=True).count() == 3


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(1), path)
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).filter("assert_true(id < 5) IS NULL"), path, replace=True
        )
    assert spark.read.parquet(path).count() == 1


def test_unrelated_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv_report(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_csv_report_round_trips_special_characters(spark, tmp_path):
    rows = list(
        enumerate(
            [
                "a,b",
                'say "hi"',
                " outer ",
                "back\\",
                'x\\"y',
                "two\nlines",
                "é🙂",
                "#",
                None,
            ]
        )
    )
    df = spark.createDataFrame(rows, "place int, name string")
    write_csv_report(df, str(tmp_path / "report"), [desc("place")])
    assert (
        collect_tuples(read_csv_report(spark, str(tmp_path / "report"), df.schema))
        == rows[::-1]
    )


def test_changes_are_merged_and_compacted_into_snapshot(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: latest_per_key(df, ["id"], [VERSION_COLUMN]),
        2,
    )
    assert table.read().isEmpty()
    for step in range(5):
        table.apply(make_step_df(spark, step))
    assert_same_rows(
        collect_tuples(table.read()), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    )
    assert_same_rows(collect_tuples(table.read(before=2)), [(0, 0), (1, 1), (2, 1)])
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"0000000003-full", "0000000004-changes"}


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_step_df(spark, 0))
    with pytest.raises(PySparkException):
        table.replace(
            make_step_df(spark, 1).filter(assert_true(col("id") < 2).isNull())
        )
    assert_same_rows(collect_tuples(table.read()), [(0, 0), (1, 0)])

    table.replace(make_step_df(spark, 1))
    table.replace(make_step_df(spark, 9), version=1)
    assert_same_rows(collect_tuples(table.read()), [(1, 1), (2, 1)])


def mock_session_without_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_default_output_dir_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.resolve_output_dir(spark, None, "x").startswith(checkpoint_dir)
    assert scratch.resolve_output_dir(spark, "/chosen", "x") == "/chosen"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(mock_session_without_folder(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert scratch.ensure_checkpoint_dir(
        mock_session_without_folder("local[2]")
    ).startswith(str(tmp_path))
