"""Read the packed tag list of a post, ``<python><spark>``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, regexp_replace, split, when


def parse_tags(packed: Column, only: Sequence[str] | None = None) -> Column:
    """Return a post's tags as an array, optionally filtered to those in ``only``.

    Null and empty strings return an empty array. Tags are not trimmed, case-folded or
    deduplicated, so ``<a><a>`` yields two tags and ``<>`` yields one empty tag.
    """
    tags = split(regexp_replace(packed, r"^<|>\z", ""), "><")
    if only is not None:
        tags = F.filter(tags, lambda tag: tag.isin(list(only)))
    return when(packed != "", tags).otherwise(array().cast("array<string>"))
