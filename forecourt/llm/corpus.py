"""Shared helpers for corpus operators: document keys and staging of intermediate tables.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Either may be null or duplicated, and every
row counts as a document. Extra columns may have any name: reports drop them and filters pass them through.
Texts are never truncated, and an empty corpus produces an empty result.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import apply_defaults, staged, tune_session
from forecourt.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCRATCH_DEFAULTS = {
    # Shuffle files are never read again once a table is written, and some are as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the non-null key for joining results back to documents. Rows share it only if both id and text match."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, so its columns can't collide with temporary columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to process ``total_size``.

    More tasks are used if cores would be idle, as long as each still gets a tenth of ``size_per_task``.
    """
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, 10 * total_size // size_per_task
    )
    return max(math.ceil(total_size / size_per_task), useful_parallelism, 1)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared checkpoint directory. They are cleaned up on exit."""
    with ExitStack() as cleanup:
        for config_key in apply_defaults(tune_session(spark), _SCRATCH_DEFAULTS):
            cleanup.callback(spark.conf.unset, config_key)
        yield lambda df: cleanup.enter_context(staged(df))
