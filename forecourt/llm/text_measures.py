"""Text metrics used by the quality rules, computed in a single pass over each text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm import arrays

# Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are not counted.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with two capitals in a row and no small letter",
    "n_listed_words": "words that hold a term of the word list, in any case",
    "n_listed_terms": "distinct terms of the word list",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in a three-word window that occurs more than once",
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


def measure_text(text: Column, word_list: Sequence[str]) -> Column:
    """Return a struct of all :data:`MEASURES` for a non-null binary text column."""
    listed_terms = pc.utf8_lower(pa.array(word_list, pa.string()))

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in arrays.slices([pa.record_batch({"text": texts})]):
            counts = _measure_words(batch["text"], listed_terms) | _measure_lines(
                batch["text"]
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [counts[name] for name in MEASURES], list(MEASURES)
                )
            )
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    return compute_metrics.asNondeterministic()(text)


def terms(words: pa.StringArray) -> pa.ListArray:
    """Split each word into lowercase runs of letters, the terms used in word lists."""
    parts = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM]+")
    return arrays.filter_lists(parts, arrays.lengths(parts.flatten()) > 0)


def _measure_words(
    texts: pa.BinaryArray, listed_terms: pa.StringArray
) -> dict[str, np.ndarray]:
    words = arrays.words(texts)
    sizes = arrays.lengths(words)
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    text_ids = arrays.parent_indices(sizes)
    word_terms = terms(vocabulary)
    hits = arrays.filter_lists(
        word_terms,
        pc.is_in(word_terms.flatten(), listed_terms).to_numpy(zero_copy_only=False),
    )
    word_metrics = {
        "word_chars": pc.utf8_length(vocabulary).to_numpy(),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]").to_numpy(),
        "n_letter_words": _matches_regex(vocabulary, r"\pL"),
        "n_capital_words": _matches_regex(vocabulary, r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "n_listed_words": arrays.lengths(hits) > 0,
    }
    counts = {
        name: arrays.row_sums(values[word_ids], sizes)
        for name, values in word_metrics.items()
    }

    positions = np.flatnonzero(word_metrics["n_listed_words"][word_ids])
    hits = hits.take(word_ids[positions])
    counts["n_listed_terms"] = _count_distinct_per_text(
        hits.flatten(), np.repeat(text_ids[positions], arrays.lengths(hits)), len(sizes)
    )

    unigram_ids = _number(text_ids * len(vocabulary) + word_ids)
    top_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(top_counts, text_ids, np.bincount(unigram_ids)[unigram_ids])
    bigram_ids = _number(unigram_ids[:-1] * len(vocabulary) + word_ids[1:])
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids = _number(bigram_ids[starts] * len(vocabulary) + word_ids[starts + 2])
    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return counts | {
        "n_words": sizes,
        "n_top_word": top_counts,
        "n_repeat_words": arrays.row_sums(is_repeat, sizes),
    }


def _measure_lines(texts: pa.BinaryArray) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts.view(pa.string()), "\n")
    lines = arrays.filter_lists(
        raw_lines, arrays.lengths(pc.ascii_trim_whitespace(raw_lines.flatten())) > 0
    )
    sizes = arrays.lengths(lines)
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    has_ellipsis = pc.or_(
        pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
    ).to_numpy(zero_copy_only=False)
    return {
        "n_lines": sizes,
        "n_dup_lines": sizes
        - _count_distinct_per_text(
            lines.flatten(), arrays.parent_indices(sizes), len(sizes)
        ),
        "n_bullet_lines": arrays.row_sums(_matches_regex(trimmed, "^[-*•‣◦]"), sizes),
        "n_ellipsis_lines": arrays.row_sums(has_ellipsis, sizes),
    }


def _number(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer ids, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_distinct_per_text(
    values: pa.Array, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct values in each text. ``text_ids`` holds the index of the text that each value belongs to."""
    _, first_indices = np.unique(
        text_ids * len(values) + _number(values), return_index=True
    )
    return np.bincount(text_ids[first_indices], minlength=num_texts)


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
