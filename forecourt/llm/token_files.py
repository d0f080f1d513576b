"""Store token ids as Arrow stream files, giving trainers zero-copy random access to fixed-length sequences.

Documents are concatenated in ``doc_id`` order and split into sequences. Each task writes one shard, an Arrow IPC
stream with one row per sequence:

- ``input_ids``: a fixed-size list of 16- or 32-bit ids. The shard's last sequence is zero-padded.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

The Parquet table ``manifest`` lists the shards. Each task attempt writes its own file and Spark commits the
manifest last, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import doc_id, task_count, text_bytes
from forecourt.llm.tokens import EncodedBatch, Encoder, ids_to_binary
from forecourt.sources.folders import Folder

SEQUENCES_PER_BATCH = 256
TEXT_BYTES_PER_SHARD = 48 << 20


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token shards. Its file system must be accessible to both Spark and pyarrow on every executor."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        sequence_length: int = 2048,
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> None:
        """Tokenize and write every row, including duplicates. Fail if the folder already contains a manifest.

        Null or empty text encodes to just the end token. Null ids sort last, and ties are broken by the text's MD5.
        Empty input produces a manifest with no shards.
        """
        uri = self._uri()
        id_type = encoder.narrowest_type()
        encode = encoder.for_tasks(self.spark)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sequences = _batch_sequences(encode(batches), sequence_length, id_type)
            yield from _write_stream(sequences, uri, TaskContext.get().partitionId())

        texts = docs.select(doc_id(), text_bytes())
        total_bytes = texts.agg(F.zeroifnull(F.sum(F.length("text") + 1))).first()[0]
        # Identical rows can go in any order, so the source partition id lets many duplicates spread across shards.
        sort_keys = F.asc_nulls_last("doc_id"), "digest", "origin"
        ordered = texts.withColumns(
            {"digest": F.md5("text"), "origin": F.spark_partition_id()}
        )
        ordered = ordered.repartitionByRange(
            task_count(self.spark, total_bytes, text_bytes_per_shard), *sort_keys
        )
        schema = "shard bigint, file string, documents bigint, sequences bigint, tokens bigint"
        ordered.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard, schema
        ).write.parquet(self._manifest_path())

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``file``, counts, and global ``first_sequence``/``first_token`` offsets."""
        preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        offsets = {
            f"first_{name}": F.zeroifnull(F.sum(f"{name}s").over(preceding))
            for name in ("sequence", "token")
        }
        return self.spark.read.parquet(self._manifest_path()).withColumns(offsets)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, token ``ids`` and global token offset (``start``) from the shards."""
        uri, manifest = self._uri(), self.manifest()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield from TokenShard(f"{uri}/{shard['file']}").documents(
                        shard["first_token"]
                    )

        shards = manifest.select("file", "first_token").repartition(
            max(manifest.count(), 1)
        )
        return shards.mapInArrow(read_shards, "doc_id bigint, start bigint, ids binary")

    def _manifest_path(self) -> str:
        return (Folder(self.spark, self.path) / "manifest").path

    def _uri(self) -> str:
        """Return the folder's fully qualified URI as resolved by Spark, so all executors use the same location."""
        folder = Folder(self.spark, self.path)
        return (
            folder.file_system.makeQualified(folder.hadoop_path)
            .toUri()
            .toASCIIString()
            .replace("s3a:", "s3:", 1)
        )


class TokenShard:
    """Random-access reader for one shard's sequences. Local files are memory-mapped, so data is read lazily."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return (len(self.batches) - 1) * len(self.batches[0]) + len(self.batches[-1])

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch, row = divmod(range(len(self))[number], len(self.batches[0]))
        return (
            self.batches[batch]["input_ids"][row].values,
            self.batches[batch]["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        [rows] = arrays.concat_partition_batches(self.batches)
        ids = rows["input_ids"].flatten().to_numpy()
        sequence_indices = arrays.parent_indices(arrays.lengths(rows["doc_starts"]))
        starts = (
            sequence_indices * rows["input_ids"].type.list_size
            + rows["doc_starts"].flatten().to_numpy()
        )
        offsets = np.append(starts, rows["attention_mask"].flatten().true_count)
        for first, stop in arrays.iter_run_bounds(starts // arrays.SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_ids"].flatten()[first:stop],
                    "start": first_token + starts[first:stop],
                    "ids": ids_to_binary(
                        ids[offsets[first] : offsets[stop]],
                        np.diff(offsets[first : stop + 1]),
                    ),
                }
            )


def _batch_sequences(
    encoded: Iterator[EncodedBatch], seq_len: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split a task's token ids into record batches with a fixed number of sequences. The last may have fewer."""
    tokens_per_batch = seq_len * SEQUENCES_PER_BATCH
    ids = np.empty(0, id_type)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for rows, new_ids, sizes in encoded:
        starts = np.concatenate(
            [starts, len(ids) + arrays.sizes_to_offsets(sizes)[:-1]]
        )
        ids = np.concatenate([ids, new_ids.astype(id_type)])
        doc_ids = pa.concat_arrays([doc_ids, rows["doc_id"]])
        while len(ids) >= tokens_per_batch:
            num_docs = np.searchsorted(starts, tokens_per_batch)
            yield _build_record_batch(
                ids[:tokens_per_batch], starts[:num_docs], doc_ids[:num_docs], seq_len
            )
            ids = ids[tokens_per_batch:]
            starts = starts[num_docs:] - tokens_per_batch
            doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_record_batch(ids, starts, doc_ids, seq_len)


def _build_record_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    docs_per_sequence = np.bincount(starts // seq_len, minlength=len(padded) // seq_len)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": arrays.to_list_array(doc_ids, docs_per_sequence),
            "doc_starts": arrays.to_list_array(
                (starts % seq_len).astype(np.int32), docs_per_sequence
            ),
        }
    )


def _write_stream(
    batches: Iterator[pa.RecordBatch], uri: str, shard_id: int
) -> Iterator[pa.RecordBatch]:
    """Write the batches to a shard file and yield its manifest row. Do nothing if there are no batches."""
    batch = next(batches, None)
    if batch is None:
        return
    file_system, folder = fs.FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": shard_id,
        "file": name,
        "documents": 0,
        "sequences": 0,
        "tokens": 0,
    }
    with file_system.open_output_stream(f"{folder}/{name}") as file, pa.ipc.new_stream(
        file, batch.schema
    ) as stream:
        while batch is not None:
            stream.write_batch(batch)
            entry["documents"] += len(batch["doc_ids"].flatten())
            entry["sequences"] += len(batch)
            entry["tokens"] += batch["attention_mask"].flatten().true_count
            batch = next(batches, None)
    yield pa.RecordBatch.from_pylist([entry])
