"""Queries that run the corpus operators on the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, neighbours, packing, quality_rules
from forecourt.llm.corpus import has_table, read_table
from forecourt.llm.language_model import LanguageModel
from forecourt.llm.licenses import find_licenses
from forecourt.llm.minhash import MinHash
from forecourt.llm.near_duplicates import group_near_duplicates
from forecourt.llm.repeats import find_repeats
from forecourt.llm.token_files import TokenFiles
from forecourt.llm.tokens import ID_TYPE, Encoder
from forecourt.llm.url_filters import RULE_SCHEMA, apply_url_rules
from forecourt.llm.word_lists import learn_word_list
from forecourt.operators.frames import literal_frame
from forecourt.session import materialize, create_temp_folder

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024
# The size of fifty three-letter words, so any shared passage of more than fifty typical words is detected.
PASSAGE_BYTES = 200


def load_packing_encoder() -> Encoder:
    return Encoder.from_file("byte_bpe_50k.json", end_id=2, by_word=True)


def get_abusive_words(spark: SparkSession, docs: DataFrame, folder: str) -> list[str]:
    """Return common English insults, plus words learned from ``toxic`` documents if a ``labels`` table exists."""
    if not has_table(spark, folder, "labels"):
        return quality_rules.ABUSIVE_WORDS
    return [
        *quality_rules.ABUSIVE_WORDS,
        *learn_word_list(docs, read_table(spark, folder, "labels"), "toxic"),
    ]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block decision and matching rule for each page URL, to filter a crawl before parsing."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), literal_frame(spark, URL_RULES, RULE_SCHEMA)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a model trained on 90% of the corpus. Junk and foreign text have high cross-entropy."""
    docs = read_table(spark, folder, "documents")
    # Documents with a null id are scored, but belong to neither the training set nor the held-out set.
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = LanguageModel.train(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the top five of all vectors by cosine similarity."""
    vectors = read_table(spark, folder, "embeddings")
    hashing = neighbours.fit_hashing(vectors, k=5)
    return neighbours.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5, hashing
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes, to determine whether it may be used for training."""
    return find_licenses(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 80% of two-word shingles, and pick one per group."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Arrow token files, read it back, and return each document's offset, length and checksum."""
    encoder = Encoder.from_file("word_bpe_49k.json", end_id=1, by_word=True)
    files = TokenFiles(spark, create_temp_folder(spark, "tokens").path)
    files.write(read_table(spark, folder, "documents"), encoder)
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint")
    return files.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, its failed rules, and whether it passes as non-abusive prose."""
    docs = read_table(spark, folder, "documents")
    ledger = materialize(
        quality_rules.build_quality_ledger(docs, get_abusive_words(spark, docs, folder))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = (~quality_rules.BASIC.accepts()).alias("base_failed")
    results = quality_rules.apply_policy(ledger, quality_rules.CIVIL_PROSE)
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "policy_version",
        "failure_bits",
        "failed_rules"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    mixed = mixing.with_copy_counts(
        sizes,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )
    sampled_words = F.col("copies") * F.col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return the position of each document chunk."""
    chunks = packing.encode_pieces(
        read_table(spark, folder, "documents"), load_packing_encoder(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeat_removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining text.

    Shared passages of just over fifty words are too short to be removed. ``n_passage_bytes`` includes them: it counts
    the bytes covered by repeated 200-byte substrings, whether or not they are removed.
    """
    n_passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return find_repeats(
        read_table(spark, folder, "documents"),
        min_bytes=400,
        passage_bytes=PASSAGE_BYTES,
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
    )
