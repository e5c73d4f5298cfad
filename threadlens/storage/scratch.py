"""Store intermediate results so that they survive executor loss.

Results are written to the shared directory set in ``spark.checkpoint.dir``. Only local-mode
sessions may leave it unset; they use a temporary directory that is removed when Python exits.
"""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadlens.storage import files

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it for ``DataFrame.checkpoint`` if needed."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = context.getCheckpointDir()
        directory = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or active_dir
            or _create_local_checkpoint_dir(context.master)
        )
        if active_dir is None:
            context.setCheckpointDir(directory)
    return directory


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="threadlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return ``out_dir`` if given, or else a unique path under the checkpoint directory."""
    if out_dir is not None:
        return str(out_dir)
    scratch_dir = files.join(
        ensure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    log.info("no output folder was given; using the scratch folder %s", scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, which is compact and supports column pruning."""
    spark = rows.sparkSession
    path = files.join(ensure_checkpoint_dir(spark), f"stash-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
