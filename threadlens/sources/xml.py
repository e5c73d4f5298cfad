"""Parse typed records from an XML export that has one ``<row ... />`` per line.

Line-based parsing lets Spark split a large file across tasks, which its XML source cannot do, and
keeps a malformed record from affecting any other.
"""

import logging
from collections.abc import Collection
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructField, StructType

from threadlens.functions import xml
from threadlens.functions.binding import evaluate_once, expand_struct
from threadlens.functions.entities import decode_entities
from threadlens.operators.sizing import repartition_if_small
from threadlens.sources.lines import read_lines
from threadlens.sources.xml_layout import find_records, read_xml_parts

log = logging.getLogger(__name__)

# Record layouts: one record per line, arbitrary, or detected by an initial scan.
LAYOUTS = ("lines", "any", "auto")
QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "bad_attribute", "line_text")

# More attribute names than this usually indicate a corrupt file rather than a wide table.
MAX_INFERRED_COLUMNS = 10_000


def table_name() -> Column:
    """Derive the table name from ``file_name`` by stripping the directory and ``.xml``."""
    return regexp_extract("file_name", r"(?:^|/)([^/]*)\.xml\z", 1).alias("table_name")


def filter_table_lines(lines: DataFrame, tables: Collection[str]) -> DataFrame:
    """Keep the lines from files named ``<table>.xml``, in any directory."""
    file_name = col("file_name")
    # Both predicates push down to Parquet, which can then skip the row groups of other tables.
    predicates = [
        (file_name == f"{table}.xml") | file_name.endswith(f"/{table}.xml")
        for table in tables
    ]
    return lines.filter(reduce(or_, predicates))


def read_records(
    spark: SparkSession, path: str, layout: str, tables: Collection[str] | None = None
) -> DataFrame:
    """Read the XML at ``path`` as lines using one of ``LAYOUTS``, optionally only for ``tables``.

    ``any`` normalizes each record to one line, which requires a shuffle. ``auto`` does so only if
    it detects an irregular line.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"the layout must be one of {', '.join(LAYOUTS)}, got {layout!r}"
        )
    pattern = f"{{{','.join(tables)}}}.xml" if tables else "*"

    def filter_tables(df: DataFrame) -> DataFrame:
        return filter_table_lines(df, tables) if tables else df

    if layout != "any":
        lines = filter_tables(read_lines(spark, path, pattern))
        if (
            layout == "lines"
            or lines.filter(xml.is_irregular(col("line_text"))).isEmpty()
        ):
            return lines
    return find_records(filter_tables(read_xml_parts(spark, path, pattern))).drop(
        "record_no"
    )


def read_export(
    spark: SparkSession, path: str, tables: Collection[str], layout: str = "lines"
) -> DataFrame:
    """Read the lines of ``tables`` from the export at ``path`` without opening other raw files."""
    return read_records(spark, path, layout, tables)


def attribute_of(column: StructField) -> str:
    """Return a column's XML attribute name from its metadata, or else its name without the ``_``."""
    return column.metadata.get("attribute", column.name[1:])


def other_lines(lines: DataFrame) -> DataFrame:
    """Return the non-record lines: declarations, root tags and blank lines."""
    return lines.filter(~xml.is_record(col("line_text")))


def parse_records(
    lines: DataFrame, schema: StructType, needs_id: bool = True
) -> DataFrame:
    """Parse records into source position, ``schema`` columns, ``reason`` and ``bad_attribute``.

    Column ``_X`` maps to attribute ``X``; other attributes are ignored. ``reason`` is null for a
    valid record, or else the first failed check: ``malformed``, ``missing_id`` (if ``needs_id`` is
    set and the schema has ``_Id``) or ``bad_value``. For ``bad_value``, ``bad_attribute`` is the
    first attribute in name order that fails its cast. Only invalid records keep ``line_text``.
    """
    types = {field.name[1:]: field.dataType.simpleString() for field in schema}
    if [f"_{name}" for name in types] != schema.names:
        raise ValueError(
            "the columns of an XML schema are attribute names with a leading _"
        )
    line = col("line_text")
    attributes = dict(zip(types, map(attribute_of, schema)))
    raw_struct = evaluate_once(xml.parse_declared_attributes(line, attributes), "texts")
    parsed = repartition_if_small(lines.filter(xml.is_record(line))).select(
        "*", raw_struct
    )

    raw_values = {name: col("texts")[f"_{name}"] for name in types}
    values = [
        xml.cast_attribute(raw_values[name], dtype).alias(f"_{name}")
        for name, dtype in types.items()
    ]
    typed = parsed.select("*", expand_struct(struct(*values)))

    cast_failures = [
        when((raw_values[name] != "") & col(f"`_{name}`").isNull(), name)
        for name in sorted(types)
        if types[name] != "string"
    ]
    bad_attribute = coalesce(*cast_failures, lit(None).cast("string"))
    is_id_required = needs_id and "Id" in types
    is_id_missing = (
        coalesce(raw_values["Id"], lit("")) == "" if is_id_required else lit(False)
    )
    is_malformed = col("texts")[xml.CORRUPT_RECORD_COLUMN].isNotNull()
    record_error = when(is_malformed, "malformed").when(is_id_missing, "missing_id")
    validated = typed.select(
        "*",
        record_error.when(bad_attribute.isNotNull(), "bad_value").alias("reason"),
        when(record_error.isNull(), bad_attribute).alias("bad_attribute"),
    )
    return validated.drop("texts").withColumn(
        "line_text", when(col("reason").isNotNull(), line)
    )


def good_records(records: DataFrame) -> DataFrame:
    """Return the valid rows of ``parse_records``: typed columns, ``file_name`` and ``line_no``."""
    return records.filter(col("reason").isNull()).drop(
        "line_text", "reason", "bad_attribute"
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the rejected rows of ``parse_records``, projected to ``QUARANTINE_COLUMNS``."""
    return records.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def infer_columns(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(*group_cols, column_name, data_type, present_count)`` for each attribute found.

    The inferred type is the narrowest that fits all non-empty values in well-formed records.
    """
    line = col("line_text")
    attributes = when(xml.is_row_element(line), xml.extract_raw_attributes(line))
    exploded = repartition_if_small(lines).select(
        *group_cols, explode(attributes).alias("written")
    )
    name, text = xml.split_attribute(col("written"))
    raw_values = exploded.select(*group_cols, name.alias("name"), text.alias("raw"))
    raw = col("raw")
    # Named entities decode to characters that are only valid in strings, so skip decoding them.
    may_have_encoded_digits = raw.rlike(r"^[^&<> ]*+&#")
    value = when(may_have_encoded_digits, decode_entities(raw, {})).otherwise(raw)
    values = raw_values.select(*group_cols, "name", evaluate_once(value, "value"))

    is_non_empty = col("value") != ""
    type_checks = [
        bool_and(
            when(is_non_empty, xml.cast_attribute(col("value"), dtype).isNotNull())
        ).alias(dtype)
        for dtype in xml.TYPE_PATTERNS
    ]
    narrowest_type = coalesce(*[when(col(dtype), dtype) for dtype in xml.TYPE_PATTERNS])
    return (
        values.groupBy(*group_cols, "name")
        .agg(F.count("*").alias("present_count"), *type_checks)
        .select(
            *group_cols,
            concat(lit("_"), "name").alias("column_name"),
            coalesce(narrowest_type, lit("string")).alias("data_type"),
            "present_count",
        )
    )


def infer_schema(
    lines: DataFrame, max_columns: int = MAX_INFERRED_COLUMNS
) -> StructType:
    """Infer one table's schema, sorted by column name; just ``_Id`` if there are no records.

    Spark column names are case-insensitive. Given both ``Score`` and ``score``, the less frequent
    gets a numeric suffix, as in ``_score_2``, and its column metadata stores the attribute name.
    """
    inferred = infer_columns(lines).take(max_columns + 1)
    if len(inferred) > max_columns:
        raise ValueError(
            f"found over {max_columns} attribute names; raise max_columns to go on"
        )
    inferred.sort(key=lambda row: (-row.present_count, row.column_name))
    reserved = {row.column_name.lower() for row in inferred}
    columns = {}
    for row in inferred:
        name, metadata = row.column_name, {}
        if name.lower() in columns:
            candidates = (f"{row.column_name}_{suffix}" for suffix in count(2))
            metadata = {"attribute": name[1:]}
            name = next(
                alias
                for alias in candidates
                if alias.lower() not in reserved | columns.keys()
            )
        dtype = StructType.fromDDL(row.data_type)
        columns[name.lower()] = StructField(name, dtype, metadata=metadata)
    fields = sorted(columns.values(), key=lambda field: field.name)
    return StructType(fields) if fields else StructType.fromDDL("_Id bigint")


def conform_to_schema(
    df: DataFrame, schema: StructType, description: str, *extra_cols: str
) -> DataFrame:
    """Select and cast a converted table's columns to ``schema``, whatever their inferred types.

    Missing columns and values that do not match the target type's format become null. Columns
    stored with a different type are logged.
    """
    source_fields = {
        attribute_of(field): field for field in df.schema if field.name[0] == "_"
    }

    def conform_column(target: StructField) -> Column | str:
        field = source_fields.get(attribute_of(target))
        target_type = target.dataType.simpleString()
        if field is None:
            return lit(None).cast(target_type).alias(target.name)
        if (field.name, field.dataType) == (target.name, target.dataType):
            return target.name
        value = col(f"`{field.name}`")
        source_type = field.dataType.simpleString()
        if source_type in (target_type, "int", "void") or source_type.startswith(
            target_type
        ):
            return value.cast(target_type).alias(target.name)
        log.warning(
            "%s: %s is stored as %s, read as %s",
            description,
            field.name,
            source_type,
            target_type,
        )
        if source_type == "double":
            integer_text = when(value % 1 == 0, value.try_cast("bigint").cast("string"))
            value = coalesce(integer_text, value.cast("string"))
        return xml.cast_attribute(value.cast("string"), target_type).alias(target.name)

    return df.select(*map(conform_column, schema), *extra_cols)


def explode_attributes(records: DataFrame) -> DataFrame:
    """Explode ``line_text`` into rows of ``is_good``, ``column_name`` and ``attribute_value``.

    A malformed record, or one without attributes, yields one row with an empty name and null value.
    """
    line = col("line_text")
    is_well_formed = col("is_good")
    name, text = xml.split_attribute(col("written"))
    value = decode_entities(translate(text, "\t", " "), {"apos": "'"})
    return (
        repartition_if_small(records)
        .select("*", evaluate_once(xml.is_row_element(line), "is_good"))
        .withColumn(
            "written",
            explode_outer(when(is_well_formed, xml.extract_raw_attributes(line))),
        )
        .withColumn("column_name", coalesce(concat(lit("_"), name), lit("")))
        .withColumn("attribute_value", value)
        .drop("line_text", "written")
    )


def read_xml(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    layout: str = "auto",
) -> DataFrame:
    """Read the valid ``row`` elements of the XML at ``path``, inferring ``schema`` if omitted."""
    lines = read_records(spark, path, layout)
    records = good_records(parse_records(lines, schema or infer_schema(lines)))
    return records.drop("file_name", "line_no")
