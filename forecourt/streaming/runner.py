"""Run streaming queries checkpointed in the warehouse, and replay stored tables through them."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt.session import (
    apply_defaults,
    is_local,
    run_concurrently,
    create_temp_folder,
)
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import COMPRESSION

# Without watermarks, state grows with the number of keys, so keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``updates``) and its ``foreachBatch`` sink (``store``).

    On restart, Spark resumes from the checkpoint in ``progress`` and retries any unfinished batch with the same ID.
    Every sink in this package is idempotent per batch ID, which gives exactly-once semantics.
    """

    updates: DataFrame
    store: Callable[[DataFrame, int], object]
    progress: Folder

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new input every ``trigger_interval``."""
        return self._start(processingTime=trigger_interval)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        spark = self.updates.sparkSession
        defaults = dict(STATE_DEFAULTS)
        if is_local(spark):
            # State partitions are never coalesced, and local mode gains nothing from more partitions than cores.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A query copies the session config on start, so these can then be unset on the caller's session.
        applied_keys = apply_defaults(spark, defaults)
        try:
            return writer.start(checkpointLocation=(self.progress / "checkpoint").path)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(path)


def replay(job: Callable[..., Stream], *source_dfs: DataFrame) -> None:
    """Replay stored tables, complete and unmodified, through a job that takes one stream per table.

    Rows are split by hash into three chunks, so they arrive out of order. The job stops after the second chunk and
    restarts for the third, which exercises checkpoint recovery on real data.
    """
    spark = source_dfs[0].sparkSession
    inboxes = [(create_temp_folder(spark, "inbox"), df) for df in source_dfs]
    for chunk_ids in ((0, 1), (2,)):
        chunks_by_path = {
            inbox.part("delivery", chunk_id).path: df.filter(
                F.pmod(F.xxhash64(*df.columns), 3) == chunk_id
            )
            for inbox, df in inboxes
            for chunk_id in chunk_ids
        }
        writes = {
            path: partial(df.write.parquet, path, compression=COMPRESSION)
            for path, df in chunks_by_path.items()
        }
        run_concurrently(spark, writes)
        job(
            *(_read_in_two_batches(inbox, df.schema) for inbox, df in inboxes)
        ).catch_up()


def _read_in_two_batches(inbox: Folder, schema: StructType) -> DataFrame:
    file_count = len(inbox.spark.read.schema(schema).parquet(inbox.path).inputFiles())
    return read_parquet_stream(
        inbox.spark, inbox.path, schema, files_per_batch=math.ceil(file_count / 2)
    )
