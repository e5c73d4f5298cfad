"""Make this library importable in the executors' Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from threadlens.storage import files
from threadlens.storage.scratch import ensure_checkpoint_dir

_PACKAGE_DIR = Path(__file__).resolve().parent.parent

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it via the checkpoint directory, once per application.

    This is a no-op if the package was submitted as an archive, since executors already have it.
    """
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = files.join(
            ensure_checkpoint_dir(spark), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        context.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
        _shipped_app_ids.add(context.applicationId)
