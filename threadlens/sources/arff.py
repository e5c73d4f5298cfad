"""Parse dense ARFF files into typed rows. Each file declares its own schema in a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    array_position,
    bool_and,
    btrim,
    col,
    collect_list,
    concat,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from threadlens.functions.binding import let, expand_struct
from threadlens.functions.numbers import finite
from threadlens.operators.sizing import estimate_narrow_row_count, repartition_if_small
from threadlens.operators.skew import salted_join
from threadlens.sources.lines import read_lines
from threadlens.storage.scratch import materialize

NUMERIC_TYPES = ("integer", "real", "numeric")
MISSING_VALUE = "?"
MAX_INFERRED_COLUMNS = 10_000

_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ATTRIBUTE_PATTERN = r"(?is)^@attribute\s*('[^']*'|[^\s{]*)\s*(.*)"
# Matches one field and its trailing comma. Commas inside single quotes are part of the field.
_FIELD_PATTERN = r"\G((?>[^,']+|'[^']*'|')*+),"
_CLEAN_LINE_PATTERN = r"^[^ \t\r\n\f\x0b'?]*\z"


def _trim(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n\f\v"))


def _unquote(text: Column) -> Column:
    is_quoted = text.startswith("'") & text.endswith("'") & (text != "'")
    return when(is_quoted, substr(text, lit(2), length(text) - 2)).otherwise(text)


def _split_values(text: Column) -> Column:
    """Split a line into its comma-separated values, mapping ``?`` to null."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1)
    trimmed = transform(fields, _trim)
    cleaned = transform(
        transform(trimmed, _unquote), lambda x: when(x != MISSING_VALUE, x)
    )
    return when(text.rlike(_CLEAN_LINE_PATTERN), split(text, ",")).otherwise(cleaned)


def _parse_number(value: Column) -> Column:
    return when(value.rlike(_NUMBER_PATTERN), let(value.try_cast("double"), finite))


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Parse the header of each file that has a ``@DATA`` line.

    ``data_start`` is that line's number and ``attributes`` lists the attributes declared before
    it. Each has a ``name``, ``is_numeric``, and ``labels`` if it is nominal.
    """
    text = col("text")
    keyword_lines_df = lines_df.filter(col("line_text").contains("@")).select(
        "file_name", "line_no", _trim(col("line_text")).alias("text")
    )
    data_starts_df = (
        keyword_lines_df.filter(text.rlike(r"(?i)^@data(\s|\z)"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("data_start"))
    )
    type_spec = regexp_extract(text, _ATTRIBUTE_PATTERN, 2)
    labels = array_compact(
        _split_values(regexp_extract(type_spec, r"(?s)^\{(.*)\}", 1))
    )
    attribute = struct(
        "line_no",
        _unquote(regexp_extract(text, _ATTRIBUTE_PATTERN, 1)).alias("name"),
        lower(regexp_extract(type_spec, r"^\w*", 0))
        .isin(*NUMERIC_TYPES)
        .alias("is_numeric"),
        when(type_spec.startswith("{"), labels).alias("labels"),
    )
    return (
        data_starts_df.join(keyword_lines_df, "file_name")
        .filter(col("line_no") <= col("data_start"))
        .groupBy("file_name", "data_start")
        .agg(
            sort_array(
                collect_list(when(text.rlike(r"(?i)^@attribute(\s|\z)"), attribute))
            ).alias("attributes")
        )
    )


def parse_arff(
    lines_df: DataFrame,
    schema: StructType | None = None,
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Parse each data line into the ``schema`` columns and a rejection ``reason``, null if valid.

    Columns are matched by name to the attributes of the line's file, and are null if undeclared.
    Without a schema, every declared attribute becomes a double or string column. The rejection
    reasons are ``field_count``, ``bad_number`` and ``unknown_label``.
    """
    headers_df = materialize(read_headers(lines_df))
    schema = schema or _schema_from_headers(headers_df, max_columns)
    header_row_estimate = estimate_narrow_row_count(headers_df)
    attribute_indices = [
        array_position(col("attributes.name"), name) - 1 for name in schema.names
    ]
    layouts_df = headers_df.withColumn(
        "places", array(*attribute_indices).cast("array<int>")
    )

    text = col("text")
    data_lines_df = (
        salted_join(
            repartition_if_small(lines_df),
            layouts_df,
            "file_name",
            row_id="line_no",
            few_bound=header_row_estimate,
        )
        .withColumn("text", _trim(col("line_text")))
        .filter(
            (col("line_no") > col("data_start")) & (text != "") & ~text.startswith("%")
        )
    )

    def get_field_error(attribute: Column, value: Column, number: Column) -> Column:
        is_unknown = ~array_contains(attribute.labels, value)
        bad_number = when(number.isNull() & value.isNotNull(), "bad_number")
        return when(attribute.is_numeric, bad_number).when(is_unknown, "unknown_label")

    def build_row(values: Column, numbers: Column) -> Column:
        columns = []
        for index, field in enumerate(schema):
            source = values if field.dataType == StringType() else numbers
            value = get(source, col("places")[index])
            columns.append(value.try_cast(field.dataType).alias(field.name))
        errors = transform(
            "attributes", lambda attr, i: get_field_error(attr, values[i], numbers[i])
        )
        field_count_matches = size(values) == size("attributes")
        reason = when(field_count_matches, array_min(errors)).otherwise("field_count")
        return struct(*columns, reason.alias("reason"))

    parsed = let(
        _split_values(text),
        lambda values: let(
            transform(values, _parse_number), lambda numbers: build_row(values, numbers)
        ),
    )
    return data_lines_df.select(
        "file_name", "line_no", "line_text", expand_struct(parsed)
    )


def _schema_from_headers(headers_df: DataFrame, max_columns: int) -> StructType:
    columns = (
        headers_df.select("file_name", inline("attributes"))
        .groupBy("name")
        .agg(
            bool_and("is_numeric").alias("is_numeric"),
            F.min(struct("file_name", "line_no")).alias("first_seen"),
        )
        .orderBy("first_seen")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(
            f"the files declare over {max_columns} columns; raise max_columns"
        )
    schema = StructType()
    for column in columns:
        schema.add(column.name, "double" if column.is_numeric else "string")
    return schema


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_arff``, keyed by ``file_name`` and ``line_no``."""
    return parsed_df.filter(col("reason").isNull()).drop("line_text", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_arff``, with file, line number, reason and text."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select("file_name", "line_no", "reason", "line_text")


def read_arff(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the valid rows from the ARFF files, or Parquet table of their lines, at ``path``."""
    return get_valid_rows(parse_arff(read_lines(spark, path), schema))
