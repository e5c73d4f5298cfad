"""Tests for XML records that share a line or span several, using synthetic, partly corrupt input."""

import logging
import random
import re

import pytest

from tests.support import by_hand, odd_export, tables
from tests.support.compare import assert_same_rows, collect_tuples
from threadlens import cli
from threadlens.plans import conversion
from threadlens.sources.xml import explode_attributes
from threadlens.sources.xml_layout import find_records, read_xml_parts

FRAGMENTS = [
    *["\n"] * 8,
    *['<row Id="1"/>', "<row>\n \n</row\n>"] * 2,
    *['<row\nId="2"\n\n A="x\ny\t&amp;lt;&#xA;&apos;>"\n/>'] * 2,
    *[
        "<row",
        "<row ",
        "<rows>",
        "/>",
        ">",
        "</row>",
        " B='3'",
        '"',
        "text",
        "<p>",
        "<row a='&'/>",
    ],
    *["<!--", "-->", "<!-->", "<!-- <row/> -->"],
]


def reference_parse_file(name, text):
    comments = [match.span() for match in re.finditer("(?s)<!--.*?-->", text)]
    starts = [match.start() for match in re.finditer("<row[ \t\r\n/>]", text)]
    starts = [start for start in starts if not any(a <= start < b for a, b in comments)]
    for record_no, start in enumerate(starts, 1):
        rest, attributes = text[start : start + 200_000].split("<row")[1], None
        for end in re.finditer(r"/>|>[ \t\r\n]*</row[ \t\r\n]*>", rest):
            if not re.search(
                "[<>]", re.sub("\"[^\"]*\"|'[^']*'", "", rest[: end.start()])
            ):
                attributes = by_hand.parse_row_attributes("<row" + rest[: end.end()])
            if attributes is not None:
                break
        metadata = (
            name,
            record_no,
            text.count("\n", 0, start) + 1,
            attributes is not None,
        )
        fields = [(f"_{key}", value) for key, value in (attributes or {}).items()]
        yield from ((*metadata, *field) for field in fields or [("", None)])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fuzzed = {
        f"{n}.xml": "".join(rng.choices(FRAGMENTS, k=rng.randrange(50)))
        for n in range(80)
    }
    return fuzzed | {
        "odd.xml": "\n".join(odd_export.POSTS),
        "crlf.xml": '<row\r\nA="x\r\ny"/>',
    }


def expected(texts):
    return [
        row for name, text in texts.items() for row in reference_parse_file(name, text)
    ]


@pytest.mark.parametrize("chunk_parts", [1, 3])
def test_finds_records_across_chunk_boundaries(spark, tmp_path, texts, chunk_parts):
    lines = [
        row
        for name, text in texts.items()
        for row in tables.make_line_rows(text.split("\n"), name)
    ]
    tables.write_table(tmp_path / "lines.parquet", "dump_lines", lines)
    records = find_records(
        read_xml_parts(spark, f"{tmp_path}/lines.parquet"), chunk_parts
    )
    assert_same_rows(collect_tuples(explode_attributes(records)), expected(texts))


def test_reads_raw_files_in_splits_without_line_breaks(
    spark, settings, tmp_path, texts
):
    settings("spark.sql.files.maxPartitionBytes", 4_000)
    settings("spark.sql.files.openCostInBytes", 10)
    rows = "".join(f'<row Id="{n}"/>' + "\n" * (n % 700 == 0) for n in range(1500))
    texts = texts | {"long.xml": f"<posts>{rows}</posts>"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    actual = collect_tuples(
        explode_attributes(find_records(read_xml_parts(spark, str(tmp_path)), 4))
    )
    assert_same_rows(
        [(name.split("/")[-1], *rest) for name, *rest in actual], expected(texts)
    )


def test_scan_parses_sample_export_and_quarantines_malformed_records(
    spark, tiny_dir, tmp_path
):
    files = {}
    for line in sorted(
        tables.read_table(tiny_dir, "dump_lines"), key=lambda line: line["line_no"]
    ):
        files.setdefault(line["file_name"], []).append(line["line_text"])
    rows = expected({name: "\n".join(lines) for name, lines in files.items()})
    assert_same_rows(
        collect_tuples(conversion.xml_any_layout_scan(spark, tiny_dir, tmp_path)), rows
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/any_layout").drop(
        "line_text"
    )
    assert_same_rows(
        collect_tuples(quarantine_df), [row[:3] for row in rows if not row[3]]
    )


def test_cli_detects_layout_and_warns_when_line_layout_is_forced(
    spark, tmp_path, caplog
):
    source = tmp_path / "Posts.xml"
    source.write_text(
        '<posts><row Id="1"/><row\nId="2"></row><row Id="3" Cut="</posts>'
    )
    cli.main(["convert_file", str(source), f"{tmp_path}/found"], spark)
    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/found"))) == [
        (1,),
        (2,),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/found.quarantine"), "line_no"
    ) == [(2,)]
    with caplog.at_level(logging.WARNING):
        cli.main(
            ["convert_file", str(source), f"{tmp_path}/lost", "--layout", "lines"],
            spark,
        )
    assert "inside line 1" in caplog.text
