"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import literal_frame
from tests.support import data_dir

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "count",
    "kept",
    "spans",
    "size",
    "draw",
    "copies",
    "measures",
    "node",
    "place",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(num_words: int, seed: object) -> str:
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÄÖ\u00a0x\u3000 y \x00 \U0001f600  z\n\n\x1c"),
    (905, generate_text(70, "twice")),
    (905, generate_text(70, "twice")),
    (906, generate_text(60, "first of an id")),
    (906, generate_text(60, "second of an id")),
    (None, generate_text(55, "no id")),
    (None, None),
    (-(2**63), generate_text(52, "lowest id")),
    (2**63 - 1, generate_text(30_000, "long")),
]


def create_corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and append :data:`CONFLICTING_COLUMNS`."""
    return (
        literal_frame(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS))
    )


def load_sample_rows(scale: str = "sf0.001") -> list[Row]:
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
