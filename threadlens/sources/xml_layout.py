"""Extract records from XML files in which records may share a line or span multiple lines.

Each file is processed in parallel chunks. A chunk depends on its neighbours in only three ways: it
may start inside a comment, a comment it opens may close in a later chunk, and its last record may
cross the chunk boundary. Each chunk is therefore first reduced to a small summary row. A file's
summaries resolve these dependencies, and each chunk then extracts its own records.
"""

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from threadlens.sources.lines import is_stored_table, read_lines, read_parts
from threadlens.storage.shipping import ship_library

PARTS_PER_CHUNK = 8192

_WHITESPACE = "[ \t\r\n]"
_COMMENT_OR_RECORD = re.compile(rf"<!--|<row(?={_WHITESPACE}|[/>])")
_RECORD = re.compile(
    rf"""<row(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?:(?<=/)>|>{_WHITESPACE}*+</row{_WHITESPACE}*+>)|<[^<]*+"""
)
# A record never extends across this boundary.
_RECORD_BOUNDARY = re.compile("<(?!/row)")
_LINE_END = re.compile("\r\n?|\n")

_CHUNK_SUMMARY_SCHEMA = (
    "file_name string, chunk_no long, has_comment_end boolean, head string, has_barrier boolean, "
    "record_counts array<long>, ends_in_comment array<boolean>"
)
_CHUNK_CONTEXT_SCHEMA = (
    "file_name string, chunk_no long, in_comment boolean, closes_later boolean, "
    "records_before long, sequel string"
)
_RECORDS_SCHEMA = "file_name string, record_no long, line_no long, line_text string"


def read_xml_parts(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read raw files or a stored table of their lines at ``path`` as input for ``find_records``.

    Raw files are split before each ``<row``, so even one without line breaks is read in parallel.
    """
    if not is_stored_table(path):
        return read_parts(spark, path, pattern, "<row")
    text = concat(lit("\n"), "line_text").alias("text")
    part_no = col("line_no").alias("part_no")
    return read_lines(spark, path).select("file_name", part_no, "line_no", text)


def find_records(parts: DataFrame, parts_per_chunk: int = PARTS_PER_CHUNK) -> DataFrame:
    """Return ``(file_name, record_no, line_no, line_text)``, normalizing each record to one line.

    Outside closed comments, each ``<row`` followed by whitespace, ``/`` or ``>`` starts a record.
    If it is not an empty element, the record extends to the next ``<`` and is malformed.
    """
    ship_library(parts.sparkSession)
    chunk_keys = ("file_name", "chunk_no")
    chunks = parts.withColumn(
        "chunk_no", expr(f"part_no div {parts_per_chunk:d}")
    ).groupBy(*chunk_keys)
    summaries = chunks.applyInArrow(_summarize_chunk, _CHUNK_SUMMARY_SCHEMA)
    contexts = summaries.groupBy("file_name").applyInArrow(
        _resolve_chunk_contexts, _CHUNK_CONTEXT_SCHEMA
    )
    return chunks.cogroup(contexts.groupBy(*chunk_keys)).applyInArrow(
        _extract_records, _RECORDS_SCHEMA
    )


def _find_record_starts(
    text: str, in_comment: bool, closes_later: bool
) -> Iterator[int | None]:
    """Yield each record's start offset, then None if the text ends inside a comment."""
    offset, last_comment_end = 0, text.rfind("-->")
    while True:
        if in_comment and offset <= last_comment_end:
            offset = text.index("-->", offset) + len("-->")
        elif in_comment and closes_later:
            yield None
            return
        match = _COMMENT_OR_RECORD.search(text, offset)
        if not match:
            return
        offset = match.end()
        in_comment = match[0] == "<!--"
        if not in_comment:
            yield match.start()


def _summarize_chunk(parts: pa.Table) -> pa.Table:
    """Summarize a chunk for each of its eight possible contexts.

    It may start inside a comment, a later chunk may close a comment, and a newline may follow it.
    """
    text = "".join(parts.sort_by("part_no")["text"].to_pylist())
    boundary = _RECORD_BOUNDARY.search(text)
    starts_by_case = [
        list(_find_record_starts(text + suffix, in_comment, closes_later))
        for in_comment, closes_later, suffix in product(
            (False, True), (False, True), ("", "\n")
        )
    ]
    ends_in_comment = [starts[-1:] == [None] for starts in starts_by_case]
    summary = parts.select(["file_name", "chunk_no"]).slice(0, 1).to_pylist()[0] | {
        "has_comment_end": "-->" in text,
        "head": text[: boundary.end()] if boundary else text,
        "has_barrier": boundary is not None,
        "record_counts": [
            len(starts) - has_sentinel
            for starts, has_sentinel in zip(starts_by_case, ends_in_comment)
        ],
        "ends_in_comment": ends_in_comment,
    }
    return pa.Table.from_pylist([summary])


def _resolve_chunk_contexts(summaries: pa.Table) -> pa.Table:
    """Resolve the context of each chunk in a file with a backward pass, then a forward pass."""
    chunks = summaries.sort_by("chunk_no").to_pylist()
    closes_later, lookahead = False, ""
    for chunk in reversed(chunks):
        chunk |= {
            "closes_later": closes_later,
            "sequel": lookahead if chunk["has_barrier"] else "",
        }
        closes_later |= chunk["has_comment_end"]
        lookahead = chunk["head"] if chunk["has_barrier"] else chunk["head"] + lookahead
    in_comment, record_count = False, 0
    for chunk in chunks:
        chunk |= {"in_comment": in_comment, "records_before": record_count}
        case = (
            4 * in_comment
            + 2 * chunk["closes_later"]
            + chunk["sequel"].startswith("\n")
        )
        in_comment = chunk["ends_in_comment"][case]
        record_count = record_count + chunk["record_counts"][case]
    columns = [
        "file_name",
        "chunk_no",
        "in_comment",
        "closes_later",
        "records_before",
        "sequel",
    ]
    return pa.Table.from_pylist(chunks).select(columns)


def _extract_records(parts: pa.Table, settings: pa.Table) -> pa.Table:
    (context,), parts = settings.to_pylist(), parts.sort_by("part_no")
    texts = parts["text"].to_pylist()
    part_ends = np.cumsum([len(text) for text in texts])
    text = "".join([*texts, context["sequel"]])
    chunk_text = text[: part_ends[-1] + 1]
    offsets = _find_record_starts(
        chunk_text, context["in_comment"], context["closes_later"]
    )
    starts = [start for start in offsets if start is not None]
    records = [_LINE_END.sub(" ", _RECORD.match(text, start)[0]) for start in starts]
    return pa.table(
        {
            "file_name": pa.repeat(context["file_name"], len(starts)),
            "record_no": context["records_before"] + 1 + np.arange(len(starts)),
            "line_no": parts["line_no"].take(
                np.searchsorted(part_ends, starts, "right")
            ),
            "line_text": pa.array(records, pa.string()),
        }
    )
