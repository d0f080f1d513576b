"""Exact substring deduplication: find and remove long repeated byte strings using a sparse suffix array.

A *window* is a substring of length ``min_bytes``. Equal windows have their anchor at the same offset, so only suffixes
that start at anchors need sorting. Each is shuffled as the ``excerpt`` that its windows cover, and is compared both
*forward* and *backward* from the anchor's token. A window repeats if two anchors match far enough in both directions.

1. Suffixes whose leading token is unique in the corpus cannot match, and are filtered out before the shuffle.
2. The rest are range-partitioned on sampled boundaries. Ties are salted, so a very common passage causes no skew.
3. Each bucket sorts its suffixes by multikey quicksort and derives the repeats from their common prefixes.
4. A window can have a match in another bucket only if it matches its own bucket's first or last suffix. Suffixes
   are trimmed to those windows and repartitioned in backward order, which separates the earlier ties. The few
   that lie on a boundary in both directions are compared in a final pass, partitioned by token.

Hashes are only used to prune candidates. Every match compares the actual bytes, so the result is exact.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.anchors import find_anchors, anchor_token_length
from forecourt.llm.corpus import (
    Materializer,
    document_key,
    to_keyed_rows,
    scratch_tables,
    task_count,
    text_bytes,
)
from forecourt.llm.key_filter import build_bloom_filter
from forecourt.llm.suffix_sort import SortedSuffixes
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import lookup_join
from forecourt.session import materialize, staged

SUFFIXES_PER_BUCKET = 50_000

_MAX_CACHED_EXCERPTS = 50_000
_FORWARD, _BACKWARD = "forward", "backward"
# Each pass emits text segments: repeated spans (null anchor) and suffixes for the next pass (non-null anchor).
_SEGMENT_SCHEMA = "start bigint, stop bigint, anchor bigint, excerpt binary"


def find_repeats(
    docs: DataFrame,
    min_bytes: int,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
    passage_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes per document, including duplicates.

    Spans are the maximal UTF-8 byte ranges ``[start, stop)`` covered by substrings of length ``min_bytes`` that also
    start at another position, either in the same text or in another row (even an identical one). Every occurrence
    counts, including the first. Substrings never cross document boundaries, and null text is treated as empty.

    If ``passage_bytes`` is set, a final ``passages`` column holds the spans for that shorter length. They don't affect
    ``kept``, and require a separate search.
    """
    texts = docs.select(document_key(), text_bytes())
    if passage_bytes is None:
        spans = _find_repeated_spans(texts, min_bytes, suffixes_per_bucket)
        extra_columns = []
    else:
        spans = _find_passages_and_spans(
            texts, passage_bytes, min_bytes, suffixes_per_bucket
        )
        extra_columns = [F.coalesce("passages", F.array()).alias("passages")]
    return _join_spans(texts, spans).select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text"), bytes).alias("kept"),
        *extra_columns,
    )


def remove_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's text, preserving all other columns.

    Characters that partly overlap a span are removed entirely. Documents reduced to whitespace are dropped. Documents
    without repeats are unchanged, including those with null or empty text.
    """
    spans = _find_repeated_spans(
        docs.select(document_key(), text_bytes()), min_bytes, SUFFIXES_PER_BUCKET
    )
    clean_text = _remove_spans(
        F.col("row.text").cast("binary"),
        lambda chunk: chunk.decode(errors="ignore").encode(),
    )
    deduplicated = _join_spans(to_keyed_rows(docs), spans).withColumn(
        "kept", clean_text.cast("string")
    )
    remaining = deduplicated.filter(F.isnull("spans") | F.col("kept").rlike(r"\S"))
    return remaining.select(
        F.col("row").withField("text", F.col("kept")).alias("row")
    ).select("row.*")


def _join_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``spans``, using a Bloom filter to skip the join for documents that definitely have none."""
    may_have_spans = build_bloom_filter(spans)
    return union_all(
        [
            lookup_join(df.filter(may_have_spans), spans, ["key"]),
            df.filter(~may_have_spans),
        ]
    )


def _remove_spans(text: Column, clean_chunk: Callable[[bytes], bytes]) -> Column:
    """Remove ``spans`` from a binary text, applying ``clean_chunk`` to each remaining chunk before concatenating."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def remove_from_text(data: bytes, ranges: list[dict]) -> bytes:
            starts = [0, *(span["stop"] for span in ranges)]
            stops = [*(span["start"] for span in ranges), len(data)]
            return b"".join(
                clean_chunk(data[start:stop]) for start, stop in zip(starts, stops)
            )

        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                remove_from_text(data, ranges) if ranges else None
                for data, ranges in rows
            ],
            pa.binary(),
        )

    # Send only texts with spans to Python. asNondeterministic stops a downstream filter from re-evaluating the UDF.
    return F.coalesce(
        remove_spans_udf.asNondeterministic()(
            F.when(F.isnotnull("spans"), text), "spans"
        ),
        text,
    )


def _find_passages_and_spans(
    texts: DataFrame, passage_bytes: int, window: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return a materialized table of ``passages`` and nullable ``spans`` for each ``key`` with a repeated passage."""
    if not 8 <= passage_bytes <= window:
        raise ValueError("passage_bytes must be between 8 and min_bytes")
    passages = _find_repeated_spans(
        texts, passage_bytes, suffixes_per_bucket
    ).withColumnRenamed("spans", "passages")
    # Every occurrence of a repeated window lies within a passage, so texts without passages can be skipped.
    spans = _find_repeated_spans(
        texts.filter(build_bloom_filter(passages)), window, suffixes_per_bucket
    )
    return materialize(lookup_join(passages, spans, ["key"]))


def _find_repeated_spans(
    texts: DataFrame, window: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return a materialized table of ``spans`` for each ``key`` with at least one repeat."""
    if window < 8:
        raise ValueError("min_bytes must be at least 8")
    with scratch_tables(texts.sparkSession) as store:
        passes = [
            store(
                _find_candidate_suffixes(
                    texts, _find_repeated_tokens(texts, window, store), window
                )
            )
        ]
        for direction in _FORWARD, _BACKWARD, None:
            suffixes = filter_not_null(passes[-1], "anchor")
            num_buckets = task_count(
                texts.sparkSession, suffixes.count(), suffixes_per_bucket
            )
            passes.append(
                store(
                    _compare_in_buckets(
                        _partition_suffixes(suffixes, num_buckets, window, direction),
                        window,
                        direction,
                    )
                )
            )
        return materialize(
            _merge_spans(
                union_all(passes)
                .filter(F.isnull("anchor"))
                .select("key", "start", "stop")
            )
        )


def _find_repeated_tokens(
    texts: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """For each ``key``, collect the hashes of its anchor ``tokens`` that occur at multiple anchors in the corpus."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            anchors = find_anchors(batch["text"], window)
            tokens = pa.table({"row": anchors.rows, "token": anchors.tokens})
            token_counts = tokens.group_by(
                ["row", "token"], use_threads=False
            ).aggregate([([], "count_all")])
            for counts in token_counts.to_batches():
                columns = [
                    batch["key"].take(counts["row"]),
                    counts["token"],
                    counts["count_all"],
                ]
                yield pa.record_batch(columns, ["key", "token", "count"])

    with staged(
        texts.mapInArrow(
            count_tokens, _schema_with_key(texts, "token bigint, count bigint")
        )
    ) as tokens:
        repeated = (
            tokens.groupBy("token")
            .agg(F.sum("count").alias("total"))
            .filter(F.col("total") > 1)
        )
        occurrences = lookup_join(tokens, repeated, ["token"], "inner")
        return store(
            occurrences.groupBy("key").agg(F.collect_set("token").alias("tokens"))
        )


def _find_candidate_suffixes(
    texts: DataFrame, repeated_tokens: DataFrame, window: int
) -> DataFrame:
    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excerpt_counts = Counter()
        for batch in arrays.slices(batches):
            yield _build_segment_batch(
                batch["key"], _extract_suffixes(batch, window, excerpt_counts)
            )
            if len(excerpt_counts) > _MAX_CACHED_EXCERPTS:
                excerpt_counts.clear()

    candidates = lookup_join(
        texts.filter(build_bloom_filter(repeated_tokens)),
        repeated_tokens,
        ["key"],
        "inner",
    )
    return candidates.mapInArrow(
        emit_suffixes, _schema_with_key(texts, _SEGMENT_SCHEMA)
    )


def _extract_suffixes(
    batch: pa.RecordBatch, window: int, excerpt_counts: Counter
) -> list[Sequence]:
    """Extract candidate suffixes. Two copies suffice for matching, so further copies are emitted directly as spans."""
    anchors = find_anchors(batch["text"], window)
    texts = batch["text"].to_pylist()
    is_candidate = np.isin(anchors.tokens, batch["tokens"].flatten().to_numpy())
    spans, suffixes = [], []
    for row, anchor, start, stop in zip(
        *(memoryview(values[is_candidate]) for values in anchors[:4])
    ):
        excerpt = texts[row][start:stop]
        excerpt_counts[excerpt] += 1
        if excerpt_counts[excerpt] <= 2:
            suffixes.append((row, start, stop, anchor, excerpt))
        elif spans and spans[-1][0] == row and spans[-1][2] >= start:
            spans[-1][2] = stop
        else:
            spans.append([row, start, stop, None, None])
    return spans + suffixes


def _partition_suffixes(
    suffixes: DataFrame, num_buckets: int, window: int, direction: str | None
) -> DataFrame:
    """Range-partition suffixes by their bytes read in ``direction``, or hash-partition by token if it is None."""
    anchor_offset = (F.col("anchor") - F.col("start")).cast("int")
    token_len = anchor_token_length(window)
    if direction is None:
        return suffixes.repartition(
            num_buckets, F.substring("excerpt", anchor_offset + 1, token_len)
        )
    sort_keys = {
        _FORWARD: F.substring("excerpt", anchor_offset + 1, window),
        # Spark reverses characters, not bytes. Latin-1 maps each byte to one character and preserves sort order.
        _BACKWARD: F.reverse(
            F.decode(F.substring("excerpt", 1, anchor_offset + token_len), "ISO-8859-1")
        ),
    }
    return suffixes.repartitionByRange(
        num_buckets, sort_keys[direction], F.xxhash64("key", "anchor")
    )


def _compare_in_buckets(
    suffixes: DataFrame, window: int, direction: str | None
) -> DataFrame:
    """Find the repeated spans in each bucket. If ``direction`` is set, also emit the suffixes at range boundaries."""
    token_len = anchor_token_length(window)

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in arrays.concat_partition_batches(batches):
            starts, stops, anchors = (
                bucket[name].to_numpy() for name in ("start", "stop", "anchor")
            )
            data = arrays.flat_bytes(bucket["excerpt"])
            anchor_offsets = (
                arrays.sizes_to_offsets(stops - starts)[:-1] + anchors - starts
            )
            forward = SortedSuffixes(data, anchor_offsets, stops - anchors)
            backward = SortedSuffixes(
                data[::-1],
                len(data) - anchor_offsets - token_len,
                anchors + token_len - starts,
            )
            fwd_len, bwd_len = _compute_repeat_extents(forward, backward, window)
            spans = np.stack(
                [
                    np.arange(len(bucket)),
                    anchors + token_len - bwd_len,
                    anchors + fwd_len,
                ],
                axis=1,
            )[fwd_len > 0]
            yield _build_segment_batch(
                bucket["key"], [(*span, None, None) for span in spans.tolist()]
            )
            if direction == _FORWARD:
                yield _trim_suffixes(
                    bucket, starts, anchors + forward.shared_with_ends(), window
                )
            elif direction == _BACKWARD:
                yield _trim_suffixes(
                    bucket,
                    anchors + token_len - backward.shared_with_ends(),
                    stops,
                    window,
                )

    return suffixes.mapInArrow(
        compare_suffixes, _schema_with_key(suffixes, _SEGMENT_SCHEMA)
    )


def _compute_repeat_extents(
    forward: SortedSuffixes, backward: SortedSuffixes, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward extent of each anchor's repeated windows, including the token; zero if none."""
    token_len = anchor_token_length(window)
    num_suffixes = len(forward.ranks)
    max_fwd_len = forward.longest_matches()
    max_bwd_len = backward.longest_matches()
    fwd_extents, bwd_extents = np.zeros((2, num_suffixes), np.int64)
    for fwd_len in range(token_len, window + 1):
        bwd_len = window + token_len - fwd_len
        rows = np.flatnonzero((max_fwd_len >= fwd_len) & (max_bwd_len >= bwd_len))
        if len(rows) > 1:
            window_ids = (
                forward.classes(fwd_len)[rows] * num_suffixes
                + backward.classes(bwd_len)[rows]
            )
            _, inverse, occurrences = np.unique(
                window_ids, return_inverse=True, return_counts=True
            )
            rows = rows[occurrences[inverse] > 1]
            fwd_extents[rows], bwd_extents[rows] = fwd_len, np.maximum(
                bwd_extents[rows], bwd_len
            )
    return fwd_extents, bwd_extents


def _trim_suffixes(
    bucket: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray, window: int
) -> pa.RecordBatch:
    """Trim suffixes to the bounds, dropping those shorter than a window and duplicates, which have already matched."""
    rows = np.flatnonzero(stops - starts >= window)
    distinct = {}
    for row, suffix in zip(
        rows, bucket.select(["start", "anchor", "excerpt"]).take(rows).to_pylist()
    ):
        excerpt = suffix["excerpt"][
            starts[row] - suffix["start"] : stops[row] - suffix["start"]
        ]
        distinct[excerpt] = row, starts[row], stops[row], suffix["anchor"], excerpt
    return _build_segment_batch(bucket["key"], list(distinct.values()))


def _build_segment_batch(keys: pa.Array, segments: list[Sequence]) -> pa.RecordBatch:
    """Build a record batch from ``(row, start, stop, anchor, excerpt)`` segments, where ``row`` indexes ``keys``."""
    dtypes = [*[pa.int64()] * 4, pa.binary()]
    rows, *columns = (
        pa.array([segment[i] for segment in segments], dtype)
        for i, dtype in enumerate(dtypes)
    )
    return pa.record_batch(
        [keys.take(rows), *columns], ["key", "start", "stop", "anchor", "excerpt"]
    )


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"{df.select('key').schema.toDDL()}, {columns_ddl}"


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("after_gap", F.col("start") > prev_max_stop)
    runs = flagged.withColumn("run", F.count_if("after_gap").over(window_spec)).groupBy(
        "key", "run"
    )
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "span"
        )
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
