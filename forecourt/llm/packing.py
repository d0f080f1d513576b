"""Pack documents into training sequences with little padding, splitting only those longer than a sequence.

Packing is planned globally over the corpus. :func:`plan_packing` only needs the histogram of piece lengths, which has
at most one row per possible length. Each piece is then assigned a placement by its rank among pieces of equal length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import doc_id, scratch_tables, text_bytes
from forecourt.llm.packing_plan import plan_packing
from forecourt.llm.tokens import Encoder, ids_to_binary
from forecourt.operators.frames import literal_frame
from forecourt.session import materialize

_PLAN_SCHEMA = (
    "length bigint, "
    "placements array<struct<first_rank bigint, pieces bigint, first_bin bigint, per_bin bigint, offset bigint>>"
)


def encode_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each row, including duplicates, into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document of at most ``capacity`` tokens produces one piece. Longer documents are split into full-length pieces,
    with any remainder in the first piece. Null or empty text produces only the end-of-document token.
    """
    encode = encoder.for_tasks(docs.sparkSession)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, token_ids, sizes in encode(batches):
            counts = -(-sizes // capacity)
            doc_idx = arrays.parent_indices(counts)
            piece_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
            stops = sizes[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            starts = np.maximum(stops - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": stops - starts,
                    "ids": ids_to_binary(token_ids, stops - starts),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), text_bytes()).mapInArrow(split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, overwriting those columns if present.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows get separate positions, and the
    result is deterministic. Empty input produces no rows.
    """
    spark = pieces.sparkSession
    wrapped = pieces.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    with scratch_tables(spark):
        items = materialize(wrapped.withColumn("draw", F.xxhash64("row")))
    histogram = dict(items.groupBy("length").count().collect())

    plan, next_rank = defaultdict(list), Counter()
    for length, first_bin, num_bins, per_bin, offset in plan_packing(
        histogram, capacity
    ):
        plan[length].append(
            (next_rank[length], num_bins * per_bin, first_bin, per_bin, offset)
        )
        next_rank[length] += num_bins * per_bin
    placements = F.broadcast(literal_frame(spark, plan.items(), _PLAN_SCHEMA))
    planned = _with_ranks(items, histogram).join(placements, "length")

    matches = F.filter(
        "placements",
        lambda entry: (F.col("rank") - entry.first_rank).between(0, entry.pieces - 1),
    )
    packed = planned.withColumn("place", F.get(matches, 0)).withColumn(
        "rank", F.col("rank") - F.col("place.first_rank")
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("place.first_bin + rank DIV place.per_bin")
    )
    row = row.withField(
        "offset", F.expr("place.offset + rank % place.per_bin * length")
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``lengths`` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _with_ranks(items: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each item a zero-based ``rank`` among items of the same length.

    Lengths can be heavily skewed, for example towards the capacity. The n items of each length are therefore salted
    into sqrt(n) slices, so the windows within a slice and across slice counts each hold at most about sqrt(n) rows.
    """
    slice_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    slices = F.broadcast(
        literal_frame(items.sparkSession, slice_counts, "length bigint, slices bigint")
    )
    salted = items.join(slices, "length").withColumn("slice", F.pmod("draw", "slices"))
    window = (
        Window.partitionBy("length")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("before", F.zeroifnull(F.sum("count").over(window)))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    return salted.join(offsets, ["length", "slice"]).select(
        "length", "row", (F.col("before") + local_rank).alias("rank")
    )
