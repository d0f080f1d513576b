"""Detect license notices anywhere in a text, using only built-in DataFrame functions.

Texts are split into overlapping windows of shingles, and templates into smaller chunks. A window and a template are a
candidate pair if they share a MinHash LSH band. Candidates are verified by comparing their shingles as strings, and a
template matches if the document contains enough of its shingles. Only candidate windows are shuffled, not full texts.

A notice may be a single shingle in an otherwise unrelated window, so the similarity threshold is low. Each band
therefore holds one MinHash value, and there are enough bands that even such a window almost certainly collides.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import document_key
from forecourt.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from forecourt.operators.frames import literal_frame
from forecourt.operators.joins import lookup_join

_HASH_RANGE = 2**31
_MAX_BROADCAST_BANDS = 2_000_000


@dataclass(frozen=True)
class WindowBands:
    """Windowing and LSH banding parameters, with sizes measured in shingles of ``shingle_words`` words.

    Windows overlap so that any ``piece`` consecutive shingles of a text are fully contained in one window.
    """

    shingle_words: int = 3
    window: int = 12
    piece: int = 4
    miss_probability: float = 1e-6

    @property
    def stride(self) -> int:
        return self.window - self.piece + 1

    @property
    def least_similarity(self) -> float:
        """The Jaccard similarity of a window and a template chunk that share exactly one shingle."""
        return 1 / (self.window + self.piece - 1)

    @property
    def bands(self) -> int:
        """The band count that keeps the false negative rate at ``least_similarity`` within ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-self.least_similarity)
        )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_containment: float = 0.8,
    banding: WindowBands = WindowBands(),
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the supporting ``matches`` for each document, including duplicates.

    A template matches if the text contains at least the fraction ``min_containment`` of its distinct shingles, or all
    of them if ``whole`` is set. Words are lowercased runs of letters and digits. Each match holds the ``license``, the
    ``template`` index, the measured ``containment``, and ``first_word``, the zero-based word offset of the first
    matching shingle in the text. Both arrays are empty for null or empty text. Templates shorter than one shingle
    never match.
    """
    template_rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = literal_frame(
        docs.sparkSession,
        template_rows,
        "template int, license string, text string, whole boolean",
    )
    # A template's character count is an upper bound on its number of chunks.
    can_broadcast = (
        sum(len(template.text or "") for template in templates) * banding.bands
        <= _MAX_BROADCAST_BANDS
    )
    maybe_broadcast = F.broadcast if can_broadcast else lambda df: df

    template_chunks = _explode_windows(
        templates_df, banding.piece, banding.piece, banding.shingle_words
    )
    lsh_index = (
        _explode_bands(template_chunks, banding.piece, banding)
        .select("band", "template")
        .distinct()
    )
    template_shingles = (
        _explode_shingles(template_chunks, banding.shingle_words)
        .select("template", "license", "whole", "shingle")
        .distinct()
    )

    windows = _explode_windows(
        docs.select(document_key(), "text"),
        banding.window,
        banding.stride,
        banding.shingle_words,
    )
    candidates = (
        _explode_bands(windows, banding.window, banding)
        .join(maybe_broadcast(lsh_index), "band")
        .drop("band")
        .distinct()
    )
    shared_shingles = _explode_shingles(candidates, banding.shingle_words).join(
        maybe_broadcast(template_shingles), ["template", "shingle"]
    )
    matches = (
        shared_shingles.groupBy("key", "license", "template")
        .agg(
            F.size(F.collect_set("shingle")).alias("shared"),
            F.min("word").alias("first_word"),
        )
        .join(
            maybe_broadcast(template_shingles.groupBy("template", "whole").count()),
            "template",
        )
        .withColumn("containment", F.col("shared") / F.col("count"))
        .filter(
            F.col("containment")
            >= F.when(F.col("whole"), 1.0).otherwise(min_containment)
        )
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct("license", "template", "containment", "first_word")
            ).alias("matches")
        )
    )
    sorted_matches = F.sort_array(F.coalesce("matches", F.array()))
    return lookup_join(docs.select(document_key()), matches, ["key"]).select(
        "key.doc_id",
        F.array_distinct(sorted_matches["license"]).alias("licenses"),
        sorted_matches.alias("matches"),
    )


def _explode_windows(
    df: DataFrame, window_size: int, stride: int, shingle_words: int
) -> DataFrame:
    """Explode ``text`` into windows of up to ``window_size`` shingles, with a ``start`` word offset and ``words``."""
    tokenized = df.withColumn(
        "text", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    last_start = F.greatest(
        F.size("text") - shingle_words - (window_size - stride), F.lit(0)
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.slice("text", start + 1, window_size + shingle_words - 1).alias("words"),
        )

    windows = tokenized.select(
        "*",
        F.inline(
            F.transform(F.sequence(F.lit(0), last_start, F.lit(stride)), build_window)
        ),
    )
    return windows.drop("text").filter(F.size("words") >= shingle_words)


def _explode_bands(
    windows: DataFrame, window_size: int, banding: WindowBands
) -> DataFrame:
    """Return one row per window and ``band``. Each shingle hash gets its own column so that MinHash can use codegen."""

    def hash_shingle(position: int) -> Column:
        # Short windows repeat their last shingle, which doesn't affect the MinHash values.
        start = F.least(F.lit(position), F.size("words") - banding.shingle_words)
        words = (
            F.get("words", start + offset) for offset in range(banding.shingle_words)
        )
        return F.xxhash64(*words).bitwiseAND(_HASH_RANGE - 1)

    # Multiplying by an odd number permutes the hash space. The multiplier also serves as the band id.
    multipliers = random.Random(0).sample(range(1, _HASH_RANGE, 2), banding.bands)
    hash_cols = {
        f"hash_{position}": hash_shingle(position) for position in range(window_size)
    }
    banded = windows.withColumns(hash_cols).withColumn(
        "multiplier", F.explode(F.lit(multipliers).cast("array<bigint>"))
    )
    permuted = (
        (F.col(col_name) * F.col("multiplier")).bitwiseAND(_HASH_RANGE - 1)
        for col_name in hash_cols
    )
    min_hash = F.least(F.lit(_HASH_RANGE), *permuted)
    return banded.select(
        *windows.columns, (min_hash * _HASH_RANGE + F.col("multiplier")).alias("band")
    )


def _explode_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per window and ``shingle``, with the shingle's starting word offset in ``word``."""
    starts = F.sequence(F.lit(1), F.size("words") - shingle_words + 1)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, shingle_words), " ")
    )
    exploded = windows.select("*", F.posexplode(shingles).alias("place", "shingle"))
    return exploded.withColumn("word", F.col("start") + F.col("place"))
