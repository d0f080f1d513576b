"""Near-duplicate document detection with b-bit MinHash.

Documents with identical shingle sets are linked up front and reduced to one representative. The remaining documents
are candidates if they share an LSH band. Candidates are filtered by the Hamming distance between their packed
signatures, then verified against their full shingle sets.

A connected component only needs spanning edges, so the pairs in a bucket are not enumerated. Each member is first
compared with the bucket's leader (its most representative member), which resolves large duplicate clusters in linear
time. Only members still outside the bucket's largest component are then compared with the rest, tile by tile. No
candidate pair that could merge two components is skipped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    Materializer,
    document_key,
    to_keyed_rows,
    scratch_tables,
    text_bytes,
)
from forecourt.llm.key_filter import build_bloom_filter
from forecourt.llm.minhash import MinHash
from forecourt.llm.minhash_matching import (
    DOCUMENTS_PER_BLOCK,
    Matcher,
    compute_sketches,
)
from forecourt.operators.components import link_by_shared_keys, with_component
from forecourt.operators.joins import lookup_join
from forecourt.session import materialize

_MAX_SIDE = 2**63 - 1


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row, including duplicates.

    Text is split into words on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if it equals the document's id. Null texts and texts with no words are
    never linked. Rows are linked by text only, even if they share an id. Null ids sort last.
    """
    return _build_duplicate_groups(docs, minhash, documents_per_block).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.equal_null("key.doc_id", "first.doc_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each :func:`group_near_duplicates` group.

    All columns are preserved. Rows with the same id and text are deduplicated even if they have no words.
    """
    groups = _build_duplicate_groups(docs, minhash, DOCUMENTS_PER_BLOCK)
    group_sizes = groups.groupBy("first").count().filter(F.col("count") > 1)
    duplicates = materialize(
        lookup_join(groups, group_sizes, ["first"], "left_semi")
        .select("key", "first")
        .distinct()
    )
    rows = to_keyed_rows(docs)
    may_be_duplicate = build_bloom_filter(duplicates)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    unique_rows = (
        rows.filter(may_be_duplicate)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    representatives = unique_rows.join(
        duplicates.filter(F.col("key") != F.col("first")), "key", "left_anti"
    )
    return rows.filter(~may_be_duplicate).union(representatives).select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, minhash: MinHash, documents_per_block: int
) -> DataFrame:
    """Materialize each document's ``key``, ``n_shingles`` and the key of its group's representative (``first``)."""
    texts = docs.select(document_key(), text_bytes())
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            compute_sketches(texts, minhash).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        exact_edges = store(
            link_by_shared_keys(
                non_empty.select("node", "digest"), "node", ["digest"]
            ).select("node", "parent")
        )
        members = store(
            _find_shared_buckets(
                non_empty.join(exact_edges, "node", "left_anti"), store
            )
        )

        candidates = store(
            sketches.join(members, "node", "left_semi").select(
                "key", "node", "signature", "bands"
            )
        )
        profiles = texts.filter(build_bloom_filter(candidates)).join(candidates, "key")
        profiles = store(profiles.dropDuplicates(["node"]).drop("key"))
        matcher = Matcher(profiles, minhash, store, documents_per_block)
        non_leaders = members.filter(F.col("node") != F.col("leader"))
        edges = store(matcher.links(_build_leader_comparisons(non_leaders)))
        cross_group_comparisons = store(
            _build_cross_group_comparisons(with_component(non_leaders, "node", edges))
        )
        if not cross_group_comparisons.isEmpty():
            edges = edges.unionByName(matcher.links(cross_group_comparisons))

        grouped = with_component(
            sketches.select("node", "key", "n_shingles"),
            "node",
            edges.unionByName(exact_edges),
        )
        min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        representatives = grouped.groupBy("component").agg(min_key.alias("first"))
        return materialize(
            lookup_join(grouped, representatives, ["component"]).select(
                "key", "n_shingles", "first"
            )
        )


def _find_shared_buckets(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of each multi-member bucket with its ``leader``, the member with the most collisions."""
    bucketed = sketches.select("node", F.posexplode("bands").alias("band", "bucket"))
    sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        lookup_join(bucketed, sizes, ["bucket"], "inner")
        .withColumn("collisions", collisions)
        .drop("count")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("collisions", "node"))["node"].alias("leader")
    )
    return lookup_join(members, leaders, ["bucket"], "inner").drop("collisions")


def _build_leader_comparisons(non_leaders: DataFrame) -> DataFrame:
    """Build comparisons between each leader and the other members of all buckets it leads."""
    members = non_leaders.select(
        "leader", F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    is_leader = F.col("node") == F.col("leader")
    return members.select(
        F.col("leader").alias("group"),
        F.lit(0).alias("band"),
        "node",
        F.when(is_leader, 0).otherwise(_MAX_SIDE).alias("side"),
        is_leader.alias("is_left"),
    )


def _build_cross_group_comparisons(non_leaders: DataFrame) -> DataFrame:
    """For each bucket with multiple components, build comparisons of members outside the largest with all members."""
    component_sizes = non_leaders.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"]
    buckets = component_sizes.groupBy("bucket").agg(
        largest.alias("largest"), F.count("*").alias("groups")
    )
    members = lookup_join(
        non_leaders, buckets.filter(F.col("groups") > 1), ["bucket"], "inner"
    )
    is_outside_largest = F.col("component") != F.col("largest")
    return members.select(
        F.col("bucket").alias("group"),
        "band",
        "node",
        F.when(is_outside_largest, F.col("component"))
        .otherwise(_MAX_SIDE)
        .alias("side"),
        F.explode(F.array_distinct(F.array(is_outside_largest, F.lit(False)))).alias(
            "is_left"
        ),
    )
