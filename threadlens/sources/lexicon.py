"""Parse the sentiment lexicon: tab-separated lines of token, valence and extra fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, get, lit, max_by, split

from threadlens.sources.lines import read_lines


def parse_lexicon(lines_df: DataFrame) -> DataFrame:
    """Return ``(token, valence)``, deduplicated by exact token, keeping the last entry.

    Lines whose second field is not a plain decimal number are skipped.
    """
    fields = split(btrim("line_text", lit(" \t\r\n")), "\t")
    entries_df = lines_df.select(
        "line_no", get(fields, 0).alias("token"), get(fields, 1).alias("number")
    ).filter(col("number").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"))
    valence = max_by(col("number").try_cast("double"), "line_no")
    return entries_df.groupBy("token").agg(valence.alias("valence"))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Parse the lexicon file, or Parquet table of its lines, at ``path``."""
    return parse_lexicon(read_lines(spark, path))
