"""Text cleansing and case- and accent-insensitive matching."""

import unicodedata
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Manually entered placeholders for a missing value: a single punctuation mark, an empty string or a null-like word.
JUNK_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^{|}~"
JUNK_VALUES = (*JUNK_CHARS, "", "<null>", "None", "null", "Null")
MAX_JUNK_LENGTH = max(map(len, JUNK_VALUES))

# Missing-value markers written by spreadsheets and export tools.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CI_AI_COLLATION = "UNICODE_CI_AI"

_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def cleanse(value: Column, junk: Collection[str] = JUNK_VALUES) -> Column:
    """Return the value as a trimmed string, or null if the result is a junk placeholder.

    Trimming is expensive, so it is skipped for values too long to be junk that start and end with visible ASCII.
    """
    text = value.cast("string")
    trimmed = strip(text)
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    too_long_for_junk = F.octet_length(text) > max(
        len(placeholder.encode()) for placeholder in junk
    )
    return F.when(too_long_for_junk & is_trimmed, text).when(
        ~trimmed.isin(*junk), trimmed
    )


def null_if_missing(text: Column) -> Column:
    """Replace a source file field with null if it exactly matches a missing-value marker."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def normalize_headers(headers: Column) -> Column:
    """Convert an array of headers to column names by trimming and lowercasing them."""
    return F.transform(headers, lambda header: F.lower(strip(header)))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip Latin accents. A cheap approximation of :func:`match_key`, intended for estimates."""
    lowercased = F.lower(text)
    unaccented = F.translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowercased).otherwise(
        F.regexp_replace(unaccented, r"[̀-ͯ]", "")
    )


def normalized_words(text: Column) -> Column:
    """Split text into an array of lowercase, unaccented words, dropping punctuation."""
    return F.regexp_extract_all(
        fold_case_and_accents(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def deletions(text: Column) -> Column:
    """Return an array of the text and all its distinct single-character deletion variants."""
    size = F.length(text)
    variants = F.transform(
        F.sequence(F.lit(0), size),
        lambda i: F.concat(F.left(text, i), F.right(text, size - i - 1)),
    )
    return F.array_distinct(variants)


def match_key(text: Column | str) -> Column:
    """Return a case- and accent-insensitive key for grouping, joining and comparing text."""
    return F.collate(text, CI_AI_COLLATION)
