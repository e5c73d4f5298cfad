"""Write tables and reports.

Existing data is never deleted. Superseded output is moved to a sibling path prefixed with
``_replaced-`` or ``_unfinished-``, which Spark ignores when reading.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.storage import files

# RFC 4180: quotes inside a field are doubled, and leading and trailing spaces are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Entry name prefixes that identify a table, a partial write, a saved model or a set of reports.
_SPARK_OUTPUT_MARKERS = ("_SUCCESS", "part-", "_temporary", "stages", "_STARTED")

Writer = Callable[[str], object]


def write_table(
    df: DataFrame, path: str, *, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Fail if ``path`` exists unless ``replace`` is set."""
    spark, path = df.sparkSession, str(path)
    write = df.write.partitionBy(*partition_by).parquet
    if replace:
        write_and_replace(spark, path, write)
    else:
        write(path)
    return spark.read.schema(df.schema).parquet(path)


def write_csv_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    one_file: bool = True,
) -> None:
    """Write a CSV report with a header, replacing any existing one. Use ``one_file`` if small."""
    if one_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by) if one_file else df.orderBy(*order_by)
    write_and_replace(df.sparkSession, str(path), df.write.options(**CSV_OPTIONS).csv)


def read_csv_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv_report``. Columns are strings unless a schema is given."""
    return spark.read.options(**CSV_OPTIONS).csv(
        str(path), schema=schema, multiLine=True
    )


def write_once(spark: SparkSession, path: str, write: Writer) -> None:
    """Call ``write(path)`` unless the output is already committed, so restarts are idempotent."""
    if files.is_committed(spark, path):
        return
    if files.exists(spark, path):
        _require_spark_output(spark, path)
        files.rename(spark, path, _make_sibling_path(path, "unfinished"))
    write(path)
    if not files.is_committed(spark, path):
        raise OSError(
            f"{path} has no _SUCCESS marker; restartable jobs need these markers on"
        )


def write_and_replace(spark: SparkSession, path: str, write: Writer) -> None:
    """Write to ``path``, going through a staging directory if there is output to replace.

    Unlike Spark's overwrite mode, this keeps the existing output intact until the write completes.
    """
    if not files.exists(spark, path):
        write(path)
        return
    _require_spark_output(spark, path)
    staging_path = _make_sibling_path(path, "unfinished")
    write(staging_path)
    files.rename(spark, path, _make_sibling_path(path, "replaced"))
    files.rename(spark, staging_path, path)


def _require_spark_output(spark: SparkSession, path: str) -> None:
    """Guard against a mistyped path: only complete or partial Spark output may be replaced."""
    is_output = files.is_empty_folder(spark, path) or any(
        name.startswith(_SPARK_OUTPUT_MARKERS) for name in files.children(spark, path)
    )
    if not is_output:
        raise FileExistsError(
            f"{path} is not the output of a Spark job and is not replaced"
        )


def _make_sibling_path(path: str, state: str) -> str:
    parent_dir, name = posixpath.split(path.rstrip("/"))
    # Spark treats a name containing "=" as a partition directory, even with a leading "_".
    return files.join(
        parent_dir, f"_{state}-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )
