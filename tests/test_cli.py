"""End-to-end CLI tests, from raw files to reports."""

import pytest

from tests.support.compare import collect_tuples
from threadlens import cli

# Synthetic export; the second post is deliberately corrupted.
EXPORT = {
    "Posts": [
        '<row Id="1" PostTypeId="1" Tags="&lt;a&gt;" Body="not good" />',
        '<row Id="2',
    ],
    "Comments": ['<row Id="1" PostId="1" Text="good" />'],
    "Users": ['<row Id="1" Reputation="5" />'],
    "Badges": ['<row Id="1" Name="First" />'],
    "Tags": ['<row Id="1" TagName="a" />'],
}


@pytest.fixture
def xml_dir(tmp_path):
    (tmp_path / "xml").mkdir()
    for name, rows in EXPORT.items():
        (tmp_path / "xml" / f"{name}.xml").write_text(
            "\n".join([f"<{name}>", *rows, f"</{name}>"])
        )
    return tmp_path / "xml"


def run(spark, *args):
    cli.main([str(arg) for arg in args], spark)


def test_converts_and_analyses_export(spark, xml_dir, tmp_path):
    data_dir = tmp_path / "data"
    run(spark, "convert_export", xml_dir, data_dir)
    (data_dir / "lexicon.txt").write_text("good\t2\n")
    (data_dir / "modifier_words.csv").write_text("word,kind\nnot,negator\n")
    run(
        spark,
        "forum_analysis_run",
        data_dir,
        "--question",
        2,
        "--out-dir",
        tmp_path / "reports",
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/tag_sentiment_report")
    assert collect_tuples(report_df, "_Tags", "average_compound") == [("a", -0.357)]


def test_convert_file_infers_schema_and_refuses_to_overwrite(
    spark, xml_dir, tmp_path, capsys
):
    target = tmp_path / "posts.parquet"
    run(spark, "convert_file", xml_dir / "Posts.xml", target)
    assert collect_tuples(spark.read.parquet(str(target))) == [
        ("not good", 1, 1, "<a>")
    ]
    quarantine_df = spark.read.parquet(f"{target}.quarantine")
    assert collect_tuples(quarantine_df, "line_no", "reason") == [(3, "malformed")]
    with pytest.raises(SystemExit):
        run(spark, "convert_file", xml_dir / "Posts.xml", target)
    assert "is not overwritten" in capsys.readouterr().err


def test_reads_posts_partitioned_by_type(spark, xml_dir, tmp_path):
    target = tmp_path / "Posts.parquet"
    options = ["--table", "Posts", "--partition-by", "_PostTypeId"]
    run(spark, "convert_file", xml_dir / "Posts.xml", target, *options)
    assert (target / "_PostTypeId=1").is_dir()
    run(spark, "top_tag_questions", tmp_path, "--save", tmp_path / "questions")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/questions")) == [
        (1, "not good", "a")
    ]


def test_prints_or_saves_result(spark, small_dir, tmp_path, capsys):
    run(spark, "top_tags_report", small_dir, "--tag-limit", 1)
    stdout = capsys.readouterr().out
    assert "python" in stdout and "spark" not in stdout
    options = ["--files-per-batch", 1, "--out-dir", tmp_path / "stream"]
    run(spark, "stream_tag_counts", small_dir, *options, "--save", tmp_path / "counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4


def test_job_that_writes_output_requires_out_dir(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        run(spark, "dump_to_parquet", small_dir)
    assert "required: --out-dir" in capsys.readouterr().err


def test_every_command_has_help():
    assert "tag_sentiment_report" in cli.build_parser().format_help()
