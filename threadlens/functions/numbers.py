"""Small numeric helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def wide(count: Column) -> Column:
    """Cast an integer to decimal so that sums and products stay exact beyond 64 bits."""
    return count.cast("decimal(38, 0)")
