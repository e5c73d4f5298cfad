"""Decode HTML and XML entities such as ``&amp;`` and ``&#8364;``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    lit,
    lpad,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from threadlens.functions.binding import let
from threadlens.functions.lookup import lookup

# Fast path: nearly all entities are one of these, so check them before the full lookup table.
COMMON_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"'}


def _parse_code_point(name: Column) -> Column:
    """Parse the code point from a name like ``#8364`` or ``#x20AC``; return null for others."""
    return when(name.rlike(r"^#0*[0-9]{1,7}\z"), substr(name, lit(2)).cast("int")).when(
        name.rlike(r"^#[xX]0*\p{XDigit}{1,6}\z"),
        conv(substr(name, lit(3)), 16, 10).cast("int"),
    )


def _code_point_to_char(point: Column) -> Column:
    is_scalar_value = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    # Prepend a byte-order mark so the decoder does not strip a literal U+FEFF.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(point), 8, "0")))
    return when(is_scalar_value, decode(utf32, "UTF-32"))


def decode_entities(text: Column, entities: Mapping[str, str]) -> Column:
    """Decode each ``;``-terminated entity exactly once, leaving unknown and invalid ones as is."""

    def resolve_entity(name: Column) -> Column:
        numeric = let(_parse_code_point(name), _code_point_to_char)
        return when(name.startswith("#"), numeric).otherwise(
            lookup(entities, name, "string")
        )

    def decode_leading_entity(segment: Column) -> Column:
        end = instr(segment, ";")
        entity = let(substring_index(segment, ";", 1), resolve_entity)
        replaced = when(end > 0, concat(entity, substr(segment, end + 1)))
        return coalesce(replaced, concat(lit("&"), segment))

    def decode_segment(segment: Column, index: Column) -> Column:
        result = when(index == 0, segment)
        for name, character in COMMON_ENTITIES.items():
            rest = substr(segment, lit(len(name) + 2))
            result = result.when(
                segment.startswith(f"{name};"), concat(lit(character), rest)
            )
        return result.otherwise(decode_leading_entity(segment))

    def decode_text(encoded: Column) -> Column:
        segments = transform(split(encoded, "&"), decode_segment)
        return when(encoded.contains("&"), array_join(segments, "")).otherwise(encoded)

    return let(text, decode_text)
