"""Count text units, such as words or byte n-grams, and sum a model's scores for them per document.

A corpus has too many distinct units to broadcast, and too many occurrences to shuffle. So a bounded number of the most
frequent units is broadcast, which scores nearly all occurrences map-side, including the hot keys. The rest are joined
with the full model. The sums do not depend on the broadcast cutoff.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import doc_id, scratch_tables, text_bytes
from forecourt.session import materialize

Splitter = Callable[[pa.BinaryArray], pa.ListArray]

MAX_BROADCAST_UNITS = 1_000_000
_BROADCAST_UNIT_BYTES = 32
_COUNTS_PER_TASK = 1_500_000
# Each byte of text may expand into an eight-byte unit.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class UnitModel(ABC):
    """A model under which a text's probability is a product over its units. ``counts`` has ``unit`` and ``count``."""

    split: Splitter
    counts: DataFrame

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``log10_p`` and ``known`` (whether it was seen in training) for each row's ``unit``."""


def count_units(docs: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Return a materialized table of each ``unit`` in the texts and its ``count``."""

    def merge_counts(batch_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(batch_counts)
            .group_by("unit", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"unit": sums["unit"], "count": sums["count_sum"]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = []
        for batch in arrays.slices(batches, _SLICE_BYTES):
            if sum(map(len, batch_counts)) > _COUNTS_PER_TASK:
                yield from merge_counts(batch_counts).to_batches()
                batch_counts = []
            batch_counts.append(
                pa.table(
                    split(batch["text"]).flatten().value_counts().flatten(),
                    ["unit", "count"],
                )
            )
        if batch_counts:
            yield from merge_counts(batch_counts).to_batches()

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, f"unit {unit_type}, count bigint"
    )
    with scratch_tables(docs.sparkSession):
        return materialize(
            partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))
        )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, UnitModel],
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return each ``doc_id`` with one struct per model: the ``units`` and ``known`` counts, and ``log10_p``."""
    with scratch_tables(docs.sparkSession) as store:
        partial_scores = _score_frequent_units(docs, models, max_broadcast_units)
        totals = partial_scores = store(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        for name, model in models.items():
            rare_units = model.with_probability(
                partial_scores.select("row", F.explode(f"{name}.rare").alias("unit"))
            )
            sums = rare_units.groupBy("row").agg(
                F.count_if("known").alias("known"), F.sum("log10_p").alias("log10_p")
            )
            total = F.struct(
                F.col(f"{name}.units"),
                (F.col(f"{name}.known") + F.zeroifnull("known")).alias("known"),
                (F.col(f"{name}.log10_p") + F.zeroifnull("log10_p")).alias("log10_p"),
            )
            totals = (
                totals.join(sums, "row", "left")
                .withColumn(name, total)
                .drop("known", "log10_p")
            )
        return materialize(totals.drop("row"))


def _score_frequent_units(
    docs: DataFrame, models: Mapping[str, UnitModel], max_units: int
) -> DataFrame:
    """Return each document's totals over the frequent units, and the list of its ``rare`` units."""
    lookups, schema_fields = {}, ["doc_id bigint"]
    for name, model in models.items():
        frequent = model.with_probability(
            _select_frequent_units(model.counts, max_units)
        ).select("unit", "log10_p")
        lookups[name] = model.split, docs.sparkSession.sparkContext.broadcast(
            frequent.toArrow().combine_chunks()
        )
        unit_type = dict(frequent.dtypes)["unit"]
        schema_fields.append(
            f"{name} struct<units bigint, known bigint, log10_p double, rare array<{unit_type}>>"
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, _SLICE_BYTES):
            totals = {
                name: _look_up_units(split(batch["text"]), table.value)
                for name, (split, table) in lookups.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **totals})

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        score_partition, ", ".join(schema_fields)
    )


def _select_frequent_units(counts: DataFrame, max_units: int) -> DataFrame:
    """Select short units using the lowest power-of-two count threshold that keeps at most ``max_units``."""
    short_units = counts.filter(
        F.octet_length(F.col("unit").cast("string")) <= _BROADCAST_UNIT_BYTES
    )
    count_bucket = F.floor(F.log2("count"))
    cumulative_units, selected_buckets = 0, []
    for bucket, num_units in sorted(
        short_units.groupBy(count_bucket).count().collect(), reverse=True
    ):
        cumulative_units += num_units
        if cumulative_units <= max_units:
            selected_buckets.append(bucket)
    return short_units.filter(count_bucket.isin(selected_buckets)).select("unit")


def _look_up_units(units: pa.ListArray, frequent: pa.Table) -> pa.StructArray:
    sizes = arrays.lengths(units)
    dict_encoded = units.flatten().dictionary_encode()
    indices = arrays.find_indices(frequent["unit"], dict_encoded.dictionary)
    codes = dict_encoded.indices.to_numpy()
    log10_p = (
        frequent["log10_p"]
        .take(pa.array(indices, mask=indices < 0))
        .fill_null(0)
        .to_numpy()[codes]
    )
    rare_units = arrays.filter_lists(units, (indices < 0)[codes])
    totals = [
        sizes,
        sizes - arrays.lengths(rare_units),
        arrays.row_sums(log10_p, sizes),
        rare_units,
    ]
    return pa.StructArray.from_arrays(totals, ["units", "known", "log10_p", "rare"])
