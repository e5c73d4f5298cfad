"""Dictionary lookups for use where a join is not possible, such as in higher-order functions."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

ENTRIES_PER_BUCKET = 2


def lookup(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    """Return ``mapping[key]`` as ``value_type``, or null for an unknown key.

    Spark map lookups are linear scans, so the mapping is split into small buckets by key hash.
    It is embedded in the query plan as a single literal, so callers must limit its size.
    """
    buckets = [{} for _ in range(len(mapping) // ENTRIES_PER_BUCKET + 1)]
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    bucket = get(hash_table, (crc32(key.cast("binary")) % len(buckets)).cast("int"))
    return try_element_at(bucket, key)
