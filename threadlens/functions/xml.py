"""Parse one line of an XML export, such as ``<row Id="1" Score="3" />``.

Parsing uses Spark's ``from_xml``, which on its own is too permissive for validation: it accepts
any element name, ignores trailing content, and matches names case-insensitively. It also rejects
very long attribute values. The patterns here work around those limitations.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    concat,
    from_xml,
    instr,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

CORRUPT_RECORD_COLUMN = "_corrupt_record"

# The parser rejects attribute values over 524,288 characters, but element text has no limit.
MAX_ATTRIBUTE_BYTES = 500_000

_SPACE = r"[ \t\r\n]"
_NAME = r"[^ \t\r\n=<>/]+"
_VALUE = rf"""{_SPACE}*={_SPACE}*(?:"[^"<]*"|'[^'<]*')"""
_START_TAG = rf"^\s*<row(?>{_SPACE}+{_NAME}{_VALUE})*+{_SPACE}*"
_ELEMENT = rf"(?s){_START_TAG}(?:/>|>(.*)</row{_SPACE}*>)\s*\z"
_NEXT_ATTRIBUTE = rf"\G(?:\s*<row)?({_SPACE}+{_NAME}{_VALUE})"
_NAME_AND_VALUE = rf"(?s)^\s+({_NAME})\s*=\s*.(.*).\z"

# The serialized format of each type in an export, from the narrowest type to the widest.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def is_record(line: Column) -> Column:
    """Check whether a line starts like a record rather than a declaration or a root tag."""
    return line.rlike(r"^[ \t]*<row")


def contains_record_start(line: Column) -> Column:
    """Check whether a record starts anywhere in a line."""
    return line.rlike(rf"<row({_SPACE}|[/>]|\z)")


def is_irregular(line: Column) -> Column:
    """Check for a comment, or a record that is not a self-closing element alone on its line."""
    is_single_record = line.rlike(rf"^[ \t]*<row[^<]*/>{_SPACE}*\z")
    return line.contains("<!--") | (contains_record_start(line) & ~is_single_record)


def extract_raw_attributes(line: Column) -> Column:
    """Extract each attribute of a well-formed row element verbatim, with its leading whitespace."""
    return regexp_extract_all(line, lit(_NEXT_ATTRIBUTE), 1)


def _fits_attribute_limit(text: Column) -> Column:
    return octet_length(text) <= MAX_ATTRIBUTE_BYTES


def _build_row_element(attributes: Column, content: Column) -> Column:
    """Build a row element, moving each oversized value into a child named after its column."""

    def to_attribute(raw_attr: Column) -> Column:
        empty_attr = regexp_replace(raw_attr, _NAME_AND_VALUE, ' $1=""')
        return when(_fits_attribute_limit(raw_attr), raw_attr).otherwise(empty_attr)

    def to_child(raw_attr: Column) -> Column:
        # Unlike text, attribute values allow "]]>" and normalize line breaks and tabs to spaces.
        escaped = replace(regexp_replace(raw_attr, _SPACE, " "), lit(">"), lit("&gt;"))
        return when(
            ~_fits_attribute_limit(raw_attr),
            regexp_replace(escaped, _NAME_AND_VALUE, "<_$1>$2</_$1>"),
        )

    tag, children = (
        array_join(transform(attributes, fn), "") for fn in (to_attribute, to_child)
    )
    return concat(lit("<row"), tag, lit(">"), children, content, lit("</row>"))


def is_row_element(line: Column) -> Column:
    """Check whether a line is one well-formed ``row`` element, ignoring surrounding whitespace."""
    element = when(
        _fits_attribute_limit(line), regexp_extract(line, "(?s)<.*>", 0)
    ).otherwise(
        _build_row_element(
            extract_raw_attributes(line), regexp_extract(line, _ELEMENT, 1)
        )
    )
    wrapped = concat(lit("<export-line>"), element, lit("</export-line>"))
    parsed = from_xml(wrapped, "row array<struct<_: string>>")
    return line.rlike(_ELEMENT) & array_size(parsed["row"]).eqNullSafe(1)


def split_attribute(raw_attr: Column) -> tuple[Column, Column]:
    """Split an attribute from ``extract_raw_attributes`` into its name and undecoded value."""
    equals_pos = instr(raw_attr, "=")
    whitespace = lit(" \t\r\n")
    quoted = btrim(substr(raw_attr, equals_pos + 1), whitespace)
    name = btrim(left(raw_attr, equals_pos - 1), whitespace)
    return name, substr(quoted, lit(2), length(quoted) - 2)


def parse_declared_attributes(line: Column, attributes: Mapping[str, str]) -> Column:
    """Parse a line into a struct with a decoded ``_<name>`` field per entry in ``attributes``.

    The ``CORRUPT_RECORD_COLUMN`` field is null if and only if the line is one well-formed row
    element.
    """
    names = list(attributes)
    renamed = {
        name: attribute for name, attribute in attributes.items() if name != attribute
    }

    def build_attribute_pattern(attr_names: Iterable[str]) -> str:
        return rf"{_SPACE}+(?:{'|'.join(map(re.escape, attr_names))}){_VALUE}"

    def rename_attribute(raw_attr: Column) -> Column:
        for name, attribute in renamed.items():
            pattern = rf"^{_SPACE}+{re.escape(attribute)}(?={_SPACE}*=)"
            raw_attr = regexp_replace(raw_attr, pattern, f" {name}")
        return raw_attr

    unchanged_pattern = build_attribute_pattern(
        name for name in names if name not in renamed
    )
    can_parse_directly = line.rlike(
        rf"^{_SPACE}*<row(?>{unchanged_pattern})*+{_SPACE}*/>\s*\z"
    )
    declared_pattern = "^" + build_attribute_pattern(attributes.values())
    declared_attrs = F.filter(
        extract_raw_attributes(line), lambda attr: attr.rlike(declared_pattern)
    )
    declared_attrs = (
        transform(declared_attrs, rename_attribute) if renamed else declared_attrs
    )
    element = (
        when(_fits_attribute_limit(line) & can_parse_directly, line)
        .when(is_row_element(line), _build_row_element(declared_attrs, lit("")))
        .otherwise("<")
    )
    fields = [f"`_{name}` string" for name in names] + [
        f"{CORRUPT_RECORD_COLUMN} string"
    ]
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return from_xml(element, ", ".join(fields), options)


def cast_attribute(text: Column, data_type: str) -> Column:
    """Cast attribute text to ``data_type``, returning null if malformed. Timestamps are UTC."""
    if data_type not in TYPE_PATTERNS:
        return text.try_cast(data_type)
    value = concat(text, lit("Z")) if data_type == "timestamp" else text
    return when(
        text.rlike(rf"^{TYPE_PATTERNS[data_type]}\z"), value.try_cast(data_type)
    )
