"""Pipeline that turns a table of documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. Texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, packing
from forecourt.llm.corpus import read_table, scratch_tables
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.quality_rules import CIVIL_PROSE, filter_by_policy
from forecourt.llm.queries import (
    PASSAGE_BYTES,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    get_abusive_words,
    load_packing_encoder,
)
from forecourt.llm.repeats import remove_repeats
from forecourt.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, abusive or not prose, including null and empty texts.

    Rows are evaluated independently. If ``sf_dir`` has a ``labels`` table, it extends the abusive word list.
    """
    return filter_by_policy(docs, CIVIL_PROSE, get_abusive_words(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    The document with the smallest id is kept, with null ids sorted last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and recompute ``n_chars`` if the column exists.

    Documents left with no text are dropped, including both copies of a duplicate row. Texts that were already null
    or empty pass through unchanged.
    """
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, keeping the total size roughly the same.

    A null source sorts last, and a null text counts as zero words. Duplicate rows are sampled equally often.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.sample_mix(
        docs,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, split the token ids into pieces, and assign each piece a sequence and offset.

    A null or empty text encodes to just the end token. Each duplicate row gets its own pieces.
    """
    pieces = packing.encode_pieces(docs, load_packing_encoder(), SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate results are written to Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
