"""Tests for reading, validating and converting XML exports."""

import gzip
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import by_hand, odd_export, tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from threadlens.operators import conversion as converter
from threadlens.plans import conversion
from threadlens.schemas import EXPORT_TABLES, POSTS
from threadlens.sources.folder import DataFolder
from threadlens.sources.lines import read_lines
from threadlens.sources.xml import read_xml


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), dump_lines=odd_export.LINES
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_records(folder, table):
    return by_hand.parse_export_records(tables.read_table(folder, "dump_lines"), table)


def expected_summary(folder):
    summary = []
    for table, schema in EXPORT_TABLES.items():
        valid, invalid = expected_records(folder, table)
        for field in schema:
            non_null = [
                record[field.name] for record in valid if record[field.name] is not None
            ]
            counts = len(valid), len(invalid), len(non_null), len(set(non_null))
            summary.append((table, field.name, field.dataType.simpleString(), *counts))
    return summary


def test_converted_posts_match_reference_xml_parser(spark, folder, tmp_path):
    valid, invalid = expected_records(folder, "Posts")
    df = conversion.posts_xml_to_parquet(spark, folder, tmp_path)
    assert df.schema == POSTS
    assert_same_rows(
        collect_tuples(df), [[record[name] for name in POSTS.names] for record in valid]
    )
    assert_same_rows(
        collect_dicts(spark.read.parquet(f"{tmp_path}/quarantine/Posts")), invalid
    )
    with pytest.raises(FileExistsError):
        conversion.posts_xml_to_parquet(spark, folder, tmp_path)


def test_reports_every_bad_record_with_reason(spark, folder):
    expected = [
        record
        for table in EXPORT_TABLES
        for record in expected_records(folder, table)[1]
    ]
    assert {record["reason"] for record in expected} == {
        "malformed",
        "missing_id",
        "bad_value",
    }
    assert_same_rows(
        collect_dicts(conversion.dump_bad_records(spark, folder)), expected
    )


def test_converts_all_export_tables(spark, folder):
    assert_same_rows(
        collect_tuples(conversion.dump_to_parquet(spark, folder)),
        expected_summary(folder),
    )


def test_infers_types_from_all_records(spark, folder):
    values_by_column = defaultdict(list)
    for line in tables.read_table(folder, "dump_lines"):
        table = line["file_name"].split("/")[-1].removesuffix(".xml")
        for name, value in (
            by_hand.parse_row_attributes(line["line_text"]) or {}
        ).items():
            values_by_column[table, f"_{name}"].append(value)

    def infer_type(values):
        for dtype in ("bigint", "double", "boolean", "timestamp"):
            if any(values) and all(
                by_hand.parse_typed_value(text, dtype) is not None
                for text in values
                if text
            ):
                return dtype
        return "string"

    expected = [
        (*key, infer_type(values), len(values))
        for key, values in values_by_column.items()
        if key[0] in EXPORT_TABLES
    ]
    assert_same_rows(
        collect_tuples(conversion.xml_schema_inference(spark, folder)), expected
    )


def test_inferred_schema_includes_every_attribute(spark, sample_dir):
    df = conversion.untyped_xml_to_parquet(spark, sample_dir)
    lines = [
        line
        for line in tables.read_table(sample_dir, "dump_lines")
        if "Comments" in line["file_name"]
    ]
    parsed = [by_hand.parse_row_attributes(line["line_text"]) or {} for line in lines]
    expected = [
        [
            by_hand.parse_typed_value(row[name[1:]], dtype) if name[1:] in row else None
            for name, dtype in df.dtypes
        ]
        for row in parsed
        if row.get("Id")
    ]
    assert set(df.columns) == {f"_{name}" for row in parsed for name in row}
    assert_same_rows(collect_tuples(df), expected)


def test_resumed_conversion_skips_completed_tables(spark, tiny_dir, tmp_path):
    source = f"{tiny_dir}/dump_lines.parquet"
    converter.convert_export(
        spark,
        source,
        str(tmp_path),
        {name: EXPORT_TABLES[name] for name in ("Posts", "Users")},
    )
    # Simulate a crash between committing the data files and writing the _SUCCESS marker.
    (tmp_path / "Users.parquet" / "_SUCCESS").unlink()
    committed_files = sorted((tmp_path / "Posts.parquet").iterdir())

    converted = converter.convert_export(spark, source, str(tmp_path))
    assert converted == ["Badges", "Comments", "Tags", "Users"]
    assert sorted((tmp_path / "Posts.parquet").iterdir()) == committed_files
    summary_df = conversion.dump_to_parquet(spark, tiny_dir, tmp_path)
    assert_same_rows(collect_tuples(summary_df), expected_summary(tiny_dir))


def test_line_numbers_are_correct_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 9_000)
    settings("spark.sql.files.openCostInBytes", 10)
    texts = ["" if i % 7 == 0 else f"line é {i}" * (i % 5) for i in range(4000)]
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.xml").write_text("\n".join(texts))
    (tmp_path / "deep" / "b c.xml").write_text("\r\n".join(texts[:999]) + "\r\n")
    (tmp_path / "d.xml.gz").write_bytes(gzip.compress("\n".join(texts[:9]).encode()))
    (tmp_path / "notes.txt").write_text("not wanted")

    df = read_lines(spark, str(tmp_path), "*.xml*")
    # A new scan would now use different split boundaries, as happens when a cluster is resized.
    settings("spark.sql.files.maxPartitionBytes", 5_000)
    assert df.rdd.getNumPartitions() > 8
    actual = [
        (name.split("/")[-1][0], line_no, text)
        for name, line_no, text in collect_tuples(df)
    ]
    line_counts = {"a": 4000, "b": 999, "d": 9}
    assert_same_rows(
        actual,
        [
            (name, i + 1, texts[i])
            for name in line_counts
            for i in range(line_counts[name])
        ],
    )


def test_raw_file_conversion_matches_dump_lines_table(spark, tiny_dir, tmp_path):
    for line in sorted(
        tables.read_table(tiny_dir, "dump_lines"), key=lambda line: line["line_no"]
    ):
        path = tmp_path / "export" / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    assert_same_rows(
        collect_tuples(conversion.dump_to_parquet(spark, str(tmp_path))),
        expected_summary(tiny_dir),
    )


def test_large_records_are_validated_and_not_truncated(spark, tmp_path):
    template = '<row Id="1" Body=" ' + "&lt;p>🙂]]>\t&#xA;" * 100_000 + '{}" {}/>'
    suffixes = [
        ("", ""),
        (" ", 'Other="x"'),
        ("&", ""),
        ("<b/>", ""),
        ("", 'Body="again"'),
    ]
    lines = tables.make_line_rows(
        [template.format(*suffix) for suffix in suffixes], "Posts.xml"
    )
    df = conversion.posts_xml_to_parquet(
        spark, tables.write_data_folder(tmp_path, dump_lines=lines)
    )
    valid, _ = by_hand.parse_export_records(lines, "Posts")
    assert len(valid) == 2
    assert sorted(map(hash, collect_tuples(df, "_Body"))) == sorted(
        hash((record["_Body"],)) for record in valid
    )


def test_preserves_attributes_that_differ_only_by_case(spark, tmp_path):
    rows = [
        '<row Id="1" Score="5" score="x" score_2="y"/>',
        '<row Id="2" score="z" id="9"/>',
    ]
    folder = tables.write_data_folder(
        tmp_path, forum_posts=None, dump_lines=tables.make_line_rows(rows, "Posts.xml")
    )
    df = conversion.untyped_xml_to_parquet(spark, folder, "Posts", out_dir=folder)
    assert df.columns == ["_Id", "_Score_3", "_id_2", "_score", "_score_2"]
    assert_same_rows(
        collect_tuples(df), [(1, 5, None, "x", "y"), (2, None, 9, "z", None)]
    )
    assert dict(collect_tuples(DataFolder(spark, folder).posts, "_Id", "_Score")) == {
        1: 5,
        2: None,
    }
    with pytest.raises(ValueError, match="max_columns"):
        conversion.untyped_xml_to_parquet(spark, folder, "Posts", max_columns=4)


def test_missing_source_file_produces_empty_table(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "Tags.xml").write_text('<row Id="1" />')
    summary_df = conversion.dump_to_parquet(spark, str(tmp_path))
    assert dict(collect_tuples(summary_df, "table_name", "row_count")) == dict.fromkeys(
        EXPORT_TABLES, 0
    ) | {"Tags": 1}


def test_read_xml_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = tmp_path / "Votes.xml"
    rows = [
        '<row On="2024-01-02T03:04:05" Up="True" Weight="1" />',
        '<row Weight="0.5" Note=" x" />',
    ]
    path.write_text("\n".join(["<votes>", *rows, "</votes>"]))
    inferred_df = read_xml(spark, str(path))
    assert inferred_df.schema == StructType.fromDDL(
        "_Note string, _On timestamp, _Up boolean, _Weight double"
    )
    expected = [
        (None, datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC), True, 1.0),
        (" x", None, None, 0.5),
    ]
    assert_same_rows(collect_tuples(inferred_df), expected)
    assert collect_tuples(
        read_xml(spark, str(path), StructType.fromDDL("_Weight int"))
    ) == [(1,)]
    with pytest.raises(ValueError, match="leading _"):
        read_xml(spark, str(path), StructType.fromDDL("Weight int"))


def test_read_xml_supports_multiline_records(spark, tmp_path):
    (tmp_path / "Posts.xml").write_text(
        '<posts><row Id="1"\n Body="a " /><row\n Id="2"/></posts>'
    )
    df = read_xml(spark, str(tmp_path / "Posts.xml"))
    assert Counter(collect_tuples(df, "_Id", "_Body")) == {(1, "a "): 1, (2, None): 1}
