"""Bloom filter that rules out most documents absent from a results table before any text is shuffled."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import literal_frame

_KEYS_PER_WORD = 4
_MAX_BITMAP_WORDS = 1 << 22


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Return a predicate matching every ``key`` of a materialized table, with a false positive rate of about 1/16.

    The filter tests a single hashed bit. The bitmap is capped at 32 MB, so the false positive rate rises beyond
    roughly 16 million keys.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)
    word_index = F.pmod(F.shiftright(F.xxhash64("key"), 6), F.lit(num_words))
    bit_index = F.xxhash64("key").bitwiseAND(63).cast("int")
    bit_positions = keys_df.select(word_index.alias("word"), bit_index.alias("bit"))
    indices, bitmasks = (
        bit_positions.groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))"))
        .toArrow()
        .columns
    )
    words = np.zeros(num_words, np.int64)
    words[indices.to_numpy()] = bitmasks.to_numpy()
    bitmap = literal_frame(
        keys_df.sparkSession, [(words,)], "words array<bigint>"
    ).scalar()
    return F.getbit(F.get(bitmap, word_index.cast("int")), bit_index) == 1
