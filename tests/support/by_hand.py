"""Brute-force reference implementations of text cleaning, sentiment scoring and file parsing."""

import math
import re
import string
import unicodedata
from datetime import UTC, datetime
from fractions import Fraction
from html.entities import html5
from xml.parsers import expat

import regex

from tests.support.tables import LEXICON, MODIFIERS
from threadlens.schemas import EXPORT_TABLES


def _find_tag_end(html, pos):
    """Return the index after the ">" that closes the tag at ``pos``, or None if unclosed."""
    while pos < len(html):
        if html[pos] == ">":
            return pos + 1
        quoted_value = (
            re.match(r"""=[ \t\r\n\f\v]*("[^"]*"|'[^']*')""", html[pos:])
            if html[pos] == "="
            else None
        )
        pos += quoted_value.end() if quoted_value else 1
    return None


def _find_markup_end(html, pos):
    if html[pos] != "<" or not re.match("[A-Za-z/!?]", html[pos + 1 : pos + 2]):
        return None
    if html.startswith("<!--", pos) and (comment_end := html.find("-->", pos + 4)) >= 0:
        return comment_end + 3
    end = _find_tag_end(html, pos)
    raw_tag = re.match(
        r"<(script|style)[\s/>]", html[pos : pos + 8], re.IGNORECASE | re.ASCII
    )
    closing_tag = (
        end
        and raw_tag
        and re.search(rf"</{raw_tag[1]}\s*>", html[end:], re.IGNORECASE | re.ASCII)
    )
    return end + closing_tag.end() if closing_tag else end


def _decode_entity(match):
    name = match[1]
    if not name.startswith("#"):
        return html5.get(name + ";", match[0])
    code = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
    return (
        chr(code) if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF else match[0]
    )


def plain_text(html):
    chars, pos = [], 0
    while pos < len(html or ""):
        end = _find_markup_end(html, pos)
        if end is None:
            chars.append(html[pos])
        pos = end or pos + 1
    return re.sub(
        r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);", _decode_entity, "".join(chars)
    )


def tokens(text):
    raw_tokens = regex.split(r"\p{White_Space}", text)
    stripped = [raw.strip(string.punctuation) for raw in raw_tokens]
    return [
        word if len(word) > 1 else raw
        for raw, word in zip(raw_tokens, stripped)
        if len(raw) > 1
    ]


def _sign(number):
    return (number > 0) - (number < 0)


def valences(text, lexicon=LEXICON, modifiers=MODIFIERS):
    """Return ``{token_no: (token, valence)}`` for scored tokens, using exact fractions."""
    cased_tokens = tokens(text)
    words = [token.lower() for token in cased_tokens]
    token_categories = [
        {unicodedata.category(char) for char in token} for token in cased_tokens
    ]
    caps_flags = [
        "Lu" in categories and "Ll" not in categories for categories in token_categories
    ]
    is_mixed_case = not all(caps_flags)
    caps_boosts = [
        Fraction("0.733") * (is_caps and is_mixed_case) for is_caps in caps_flags
    ]
    but_index = words.index("but") if "but" in words else None
    increments = {"booster": Fraction("0.293"), "dampener": Fraction("-0.293")}
    token_valences = {}
    for index, word in enumerate(words):
        valence = Fraction(lexicon.get(word, 0))
        if not valence or modifiers.get(word) in increments:
            continue
        valence += _sign(valence) * caps_boosts[index]
        for prev, weight in ((index - 1, "1"), (index - 2, "0.95"), (index - 3, "0.9")):
            if prev < 0 or words[prev] in lexicon:
                continue
            kind = modifiers.get(words[prev])
            if kind in increments:
                valence += (
                    _sign(valence)
                    * (increments[kind] + caps_boosts[prev])
                    * Fraction(weight)
                )
            elif kind == "negator" or "n't" in words[prev]:
                valence *= Fraction("-0.74")
        if but_index is not None:
            valence *= 1 + Fraction(_sign(index - but_index), 2)
        token_valences[index + 1] = (cased_tokens[index], valence)
    return token_valences


def scores(html, lexicon=LEXICON, modifiers=MODIFIERS):
    """Return the ``(negative, positive, neutral, compound)`` sentiment scores."""
    text = plain_text(html)
    nonzero = [
        valence for _, valence in valences(text, lexicon, modifiers).values() if valence
    ]
    qmarks = text.count("?")
    emphasis = Fraction("0.292") * min(text.count("!"), 4)
    emphasis += (
        Fraction("0.96") if qmarks > 3 else Fraction("0.18") * qmarks * (qmarks > 1)
    )
    pos = sum(v + 1 for v in nonzero if v > 0)
    neg = sum(1 - v for v in nonzero if v < 0)
    totals = (
        neg + emphasis * (neg > pos),
        pos + emphasis * (pos > neg),
        len(tokens(text)) - len(nonzero),
    )
    net = float(sum(nonzero) + _sign(sum(nonzero)) * emphasis)
    per_mille = [
        math.floor(1000 * Fraction(total) / (sum(totals) or 1) + Fraction(1, 2))
        for total in totals
    ]
    return *(share / 1000 for share in per_mille), round(
        net / math.sqrt(net * net + 15), 4
    )


def parse_row_attributes(line):
    """Return the attributes if the line is a single well-formed ``row`` element, else None."""
    elements = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: elements.append(
        (name, attributes)
    )
    line = line.strip(string.whitespace)
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    is_standalone = line.startswith("<row") and not line.endswith(("-->", "?>"))
    return elements[0][1] if elements[0][0] == "row" and is_standalone else None


def parse_typed_value(text, data_type):
    """Parse an attribute value as ``data_type``, returning None if it is invalid for that type."""
    if data_type == "bigint":
        is_valid = re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_valid else None
    if data_type == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "timestamp":
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        ):
            return None
        try:
            return datetime.fromisoformat(text).replace(tzinfo=UTC)
        except ValueError:
            return None
    return text


def parse_export_records(lines, table):
    """Return the valid and invalid records of one table as two lists of dicts."""
    valid, invalid = [], []
    types = {
        field.name[1:]: field.dataType.simpleString() for field in EXPORT_TABLES[table]
    }
    for line in lines:
        text = line["line_text"]
        base_name = line["file_name"].split("/")[-1]
        if base_name != f"{table}.xml" or not text.lstrip(" \t").startswith("<row"):
            continue
        attributes = parse_row_attributes(text)
        if not (attributes or {}).get("Id"):
            reason = "malformed" if attributes is None else "missing_id"
            invalid.append(line | {"reason": reason, "bad_attribute": None})
            continue
        values = {
            name: (
                parse_typed_value(attributes[name], dtype)
                if name in attributes
                else None
            )
            for name, dtype in types.items()
        }
        if bad_attrs := [
            name for name in types if attributes.get(name) and values[name] is None
        ]:
            invalid.append(
                line | {"reason": "bad_value", "bad_attribute": min(bad_attrs)}
            )
        else:
            location = {"file_name": line["file_name"], "line_no": line["line_no"]}
            valid.append(
                {f"_{name}": value for name, value in values.items()} | location
            )
    return valid, invalid


def _split_arff_fields(text):
    fields, in_quotes = [""], False
    for char in text:
        in_quotes ^= char == "'"
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    values = [re.sub("^'(.*)'$", r"\1", field.strip()) for field in fields]
    return [None if value == "?" else value for value in values]


def _parse_arff_value(field, dtype):
    if field is None:
        return None
    if dtype.startswith("{") and field not in _split_arff_fields(dtype[1:-1]):
        raise ValueError(field)
    if dtype.lower() not in ("integer", "real", "numeric"):
        return field
    if set(field) - set("0123456789+-.eE") or not math.isfinite(float(field)):
        raise ValueError(field)
    return float(field)


def parse_arff_rows(lines, columns):
    """Return valid ARFF data rows as dicts and invalid ones as ``(file_name, line_no)``."""
    valid = []
    invalid = []
    headers = {}
    files_in_data_section = set()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        file_name = line["file_name"]
        text = line["line_text"].strip()
        header = headers.setdefault(file_name, [])
        if not text or text.startswith("%"):
            continue
        if file_name in files_in_data_section:
            try:
                pairs = zip(header, _split_arff_fields(text), strict=True)
                values = {
                    column: _parse_arff_value(field, dtype)
                    for (column, dtype), field in pairs
                }
            except ValueError:
                invalid.append((file_name, line["line_no"]))
            else:
                location = {"file_name": file_name, "line_no": line["line_no"]}
                valid.append(
                    location | {column: values.get(column) for column in columns}
                )
        elif text.lower() == "@data":
            files_in_data_section.add(file_name)
        elif text.lower().startswith("@attribute"):
            _, column, dtype = text.split(None, 2)
            header.append((column.strip("'"), dtype))
    return valid, invalid
