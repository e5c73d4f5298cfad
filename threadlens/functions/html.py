"""Extract the visible plain text from HTML."""

from collections.abc import Callable, Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from threadlens.functions.binding import let
from threadlens.functions.entities import decode_entities

NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}

# Matches from after the tag name to its closing ">", skipping any ">" in a quoted attribute value.
_TAG_REST = r"""(?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+>"""
_COMMENT = r"!--.*?-->"
_HIDDEN_ELEMENT = (
    rf"(?i:(?<element>script|style)(?=[\s/>]){_TAG_REST}.*?</\k<element>\s*>)"
)
_TAG = rf"[\p{{Alpha}}/!?]{_TAG_REST}"
_MARKUP = rf"(?s)<(?:{_COMMENT}|{_HIDDEN_ELEMENT}|{_TAG})"
# After an unclosed tag, any tag that starts outside a quoted value is also unclosed. To avoid
# rescanning, the text up to the next comment or quoted "<" is preserved in one match as group 2.
_UNCLOSED_TAG = (
    r"""<[\p{Alpha}/!?](?>[^<=]+|<(?!!--)|=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["'])))*+"""
)

_CODE_ELEMENT = r"(?is)<(pre|code)[\s>].*?</\1>"

# Maps each closing delimiter to the opening prefix after which a marker disables the element.
_HIDDEN_DELIMITERS = {
    "-->": "<!(?=--)",
    r"</script\s*>": "<s(?=cript)",
    r"</style\s*>": "<s(?=tyle)",
}
_CODE_DELIMITERS = {"</pre>": "<p(?=re)", "</code>": "<c(?=ode)"}
_NUL, _ESCAPED_NUL, _MARK = "\0", "\0a", "\0b"
# Up to this size, the cost of scanning to the end from every unclosed element is negligible.
_SHORT_TEXT_BYTES = 2048


def _remove_skipping_unclosed(
    html: Column, delimiters: Mapping[str, str], remove: Callable[[Column], Column]
) -> Column:
    """Apply ``remove`` to ``html`` without searching for the end of unclosed elements.

    Each element that opens after its last closing delimiter would trigger a scan of the remaining
    text. A temporary marker makes those elements match as ordinary tags instead.
    """
    marked = replace(html, lit(_NUL), lit(_ESCAPED_NUL))
    for end, start in delimiters.items():
        marked = regexp_replace(marked, rf"(?is)\A.*{end}|{start}", f"$0{_MARK}")
    unmarked = replace(let(marked, remove), lit(_MARK))
    restored = replace(unmarked, lit(_ESCAPED_NUL), lit(_NUL))
    has_start = html.rlike("(?i)" + "|".join(delimiters.values()))
    is_long = octet_length(html) > _SHORT_TEXT_BYTES
    return when(is_long & has_start, restored).otherwise(remove(html))


def _strip_tags(html: Column) -> Column:
    # No markup ends after the last ">". Skip that tail to avoid scanning to the end for every "<".
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    # Use two placeholders for the tail, since its quotes may close a value containing that ">".
    quotes = [when(tail.contains(quote), quote).otherwise(" ") for quote in "\"'"]
    stripped = regexp_replace(
        concat(head, *quotes), f"{_MARKUP}|({_UNCLOSED_TAG})", "$2"
    )
    reassembled = concat(regexp_replace(stripped, r"(?s)..\z", ""), tail)
    is_long = octet_length(html) > _SHORT_TEXT_BYTES
    return when(is_long, reassembled).otherwise(regexp_replace(html, _MARKUP, ""))


def _strip_markup(html: Column) -> Column:
    stripped = _remove_skipping_unclosed(html, _HIDDEN_DELIMITERS, _strip_tags)
    return when(html.contains("<"), stripped).otherwise(html)


def plain_text(html: Column) -> Column:
    """Strip markup, then decode entities once. Null input returns an empty string.

    Comments, scripts and styles are removed with their content. Other tags are stripped without
    adding a separator, and their content is kept. A ``<`` that does not open a tag, as in
    ``1 < 2``, is preserved.
    """
    return decode_entities(let(coalesce(html, lit("")), _strip_markup), NAMED_ENTITIES)


def without_code(html: Column) -> Column:
    """Replace each closed ``pre`` or ``code`` element with a single space."""
    return _remove_skipping_unclosed(
        html, _CODE_DELIMITERS, lambda text: regexp_replace(text, _CODE_ELEMENT, " ")
    )
