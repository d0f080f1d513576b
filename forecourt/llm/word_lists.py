"""Word lists for the quality rules, learned from labelled documents so that they cover the corpus's own languages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import doc_id, scratch_tables, text_bytes
from forecourt.llm.minhash import MinHash
from forecourt.llm.text_measures import terms
from forecourt.operators.components import link_by_shared_keys
from forecourt.operators.frames import filter_not_null

# Number of smallest shingle hashes kept per text. Near-duplicates almost certainly share at least one.
_FINGERPRINTS_PER_TEXT = 4


def learn_word_list(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int = 20_000,
    max_terms: int = 10_000,
    least_documents: int = 5,
    percent: int = 80,
) -> list[str]:
    """Return the terms typical of documents flagged in ``label_col``, by descending document frequency among them.

    A term is a lowercased sequence of letters. It is included if it occurs in at least ``least_documents`` flagged
    texts, and those make up at least ``percent`` percent of the texts containing it. Duplicates and near-duplicates
    count once; otherwise all their rare words would be included.

    The list is fitted on the full texts of at most ``max_documents`` labelled ids, sampled by hash, and has at most
    ``max_terms`` entries. Rows of ``labels`` with a null id or label are ignored, and an id with several labels is
    flagged if any is true. Null and empty texts have no terms, and empty tables give an empty list.
    """
    flags = filter_not_null(
        labels.select(doc_id(), F.col(label_col).cast("boolean").alias("flagged")),
        "doc_id",
        "flagged",
    )
    flags = flags.groupBy("doc_id").agg(F.max("flagged").alias("flagged"))
    sample = flags.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = docs.select(doc_id(), text_bytes()).join(F.broadcast(sample), "doc_id")
    features = texts.mapInArrow(
        _extract_fingerprints_and_terms,
        "doc_id bigint, flagged boolean, marks array<bigint>, terms array<string>",
    )
    with scratch_tables(docs.sparkSession) as store:
        features = store(
            features.withColumn(
                "node", F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
            )
        )
        duplicates = link_by_shared_keys(
            features.select("node", F.explode("marks").alias("mark")), "node", ["mark"]
        )
        doc_terms = features.join(duplicates, "node", "left_anti").select(
            "flagged", F.explode("terms").alias("term")
        )
        counts = doc_terms.groupBy("term").agg(
            F.count_if("flagged").alias("hits"), F.count("*").alias("holders")
        )
        hits = F.col("hits")
        selected_terms = counts.filter(
            (hits >= least_documents) & (100 * hits >= percent * F.col("holders"))
        )
        return [
            row.term
            for row in selected_terms.orderBy(hits.desc(), "term")
            .limit(max_terms)
            .collect()
        ]


def _extract_fingerprints_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its deduplication fingerprints (``marks``) and its distinct ``terms``."""
    for batch in arrays.slices(batches):
        fingerprints = [
            shingles[:_FINGERPRINTS_PER_TEXT].view(np.int64)
            for shingles in MinHash().shingle_sets(batch["text"])
        ]
        features = batch.drop_columns("text").append_column(
            "marks", pa.array(fingerprints, pa.list_(pa.int64()))
        )
        yield features.append_column("terms", _extract_distinct_terms(batch["text"]))


def _extract_distinct_terms(texts: pa.BinaryArray) -> pa.ListArray:
    """Return the distinct terms of each text, splitting each distinct word only once."""
    words = arrays.words(texts)
    encoded_words = words.flatten().dictionary_encode()
    word_terms = terms(encoded_words.dictionary).take(encoded_words.indices)
    encoded_terms = word_terms.flatten().dictionary_encode()
    text_indices = np.repeat(
        arrays.parent_indices(arrays.lengths(words)), arrays.lengths(word_terms)
    )
    vocab_size = max(len(encoded_terms.dictionary), 1)
    text_indices, codes = np.divmod(
        np.unique(text_indices * vocab_size + encoded_terms.indices.to_numpy()),
        vocab_size,
    )
    return arrays.to_list_array(
        encoded_terms.dictionary.take(codes),
        np.bincount(text_indices, minlength=len(texts)),
    )
