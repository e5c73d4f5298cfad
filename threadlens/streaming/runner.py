"""Shared streaming utilities: file sources, checkpointing and exactly-once writes."""

import posixpath
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from threadlens.operators.ranking import latest_per_key
from threadlens.sources.folder import DataFolder
from threadlens.storage import files
from threadlens.storage.scratch import resolve_output_dir
from threadlens.storage.sinks import write_once
from threadlens.storage.versions import VERSION_COLUMN, VersionedTable

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# The jobs retain IDs indefinitely, so their state must stay off the executor heap.
ROCKSDB_STATE_CONF = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval``, such as ``"1 minute"``, the query polls for new files until it is stopped.
    A backlog is split into micro-batches limited by ``files_per_batch`` if set, or otherwise by
    ``bytes_per_batch``. This also bounds the input to a single key's state update in one batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 8 * 2**30


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured."""
    with _start_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        keys_to_set = unset_keys if STATE_PROVIDER_KEY in unset_keys else []
        try:
            for key in keys_to_set:
                spark.conf.set(key, ROCKSDB_STATE_CONF[key])
            yield
        finally:
            for key in keys_to_set:
                spark.conf.unset(key)


class StreamJob:
    """Manage the sources, output tables and checkpoint of a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, pace: Pace | None
    ) -> None:
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.folder = resolve_output_dir(spark, out_dir, "stream")
        self._checkpoint = files.join(self.folder, "checkpoint")
        self._pace = pace or Pace()

    def source(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table from the data directory as a file stream."""
        path = self.data.locate_original(name)
        if not path.endswith(".parquet"):
            raise ValueError(f"only Parquet tables can be streamed, not {path}")
        if not files.is_folder(self.spark, path):
            # The file source requires a directory or glob, so express a single file as a glob.
            parent_dir, file_name = posixpath.split(path)
            path = files.join(parent_dir, f"{{{file_name}}}")
        reader = self.spark.readStream.schema(schema)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._pace.bytes_per_batch)
        return reader.parquet(path)

    def fix(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a static lookup table, materialized on the first run and reused for every batch.

        The table is sorted by ``_Id`` so that ``KeySet.fetch`` can skip data a batch does not need.
        """
        path = files.join(self.folder, name)
        write_once(
            self.spark,
            path,
            lambda target: build_fn().orderBy("_Id").write.parquet(target),
        )
        return self.spark.read.parquet(path)

    def table(
        self,
        name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        """Return an output table versioned by micro-batch ID."""
        return VersionedTable(
            self.spark, files.join(self.folder, name), schema, merge_fn
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query with the configured trigger and wait for it to terminate."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_rocksdb_state_store(self.spark):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self._checkpoint)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        commit_table: VersionedTable,
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each batch not yet in ``commit_table``.

        ``commit_table`` must be the last table that ``process_batch`` writes.
        """
        if commit_table.next_version() > 0 and not files.exists(
            self.spark, self._checkpoint
        ):
            raise FileExistsError(
                f"{commit_table.path} has no checkpoint; use a new output folder"
            )

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < commit_table.next_version():
                # This batch was written just before the query stopped. Spark must still execute
                # it to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, batch_id)

        self.run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                process_batch_once
            )
        )

    def keyed_table(
        self, name: str, schema: StructType, keys: list[str]
    ) -> VersionedTable:
        """Return an upsert table that keeps the row from the latest batch for each key."""
        return self.table(
            name, schema, lambda df: latest_per_key(df, keys, [VERSION_COLUMN])
        )

    def keep_current(
        self, name: str, aggregate_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Upsert each batch's updated aggregate rows into a table and return its contents."""
        table = self.keyed_table(name, aggregate_df.schema, keys)
        self.run_batches(aggregate_df, table.apply, table, "update")
        return table.read()
