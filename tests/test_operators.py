"""Tests for the shared operators, including skew handling and checkpointing."""

import random
import statistics
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from forecourt.operators.components import link_by_shared_keys, with_component
from forecourt.operators.frames import literal_frame
from forecourt.operators.frequent import find_heavy_hitter_candidates
from forecourt.operators.joins import _find_skewed_keys, fan_out_join, lookup_join
from forecourt.operators.quantiles import median_amount
from forecourt.operators.spellings import canonicalize_spellings, hash_spellings
from forecourt.session import get_checkpoint_root, materialize, staged
from tests.support import (
    assert_rows,
    get_executed_plan,
    collect_row_counts,
    settings,
    compute_reference_components,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_join_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("key"), "id"
    )
    lookup_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, ["key"]))
        assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10**6])
def test_fan_out_join_matches_left_joins(spark, rows_per_slice):
    sizes = dict(enumerate(product([0, 1, 3, 12], repeat=3))) | {None: (15, 15, 2)}
    left, middle, right = (
        literal_frame(
            spark,
            ((key, i) for key in sizes for i in range(sizes[key][side])),
            f"key int, side{side} int",
        )
        for side in range(3)
    )
    joined_df = fan_out_join(
        left, middle, right, key="key", rows_per_slice=rows_per_slice
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        left.join(middle, "key", "left").join(right, "key", "left")
    )


def test_skewed_key_and_slice_counts_are_not_capped(spark):
    keys_df = spark.range(50_000).select(
        F.least(F.expr("id DIV 2"), F.lit(20_000)).alias("key")
    )
    assert _find_skewed_keys([keys_df, keys_df], "key", 1).agg(
        F.count("*"), F.max("_slices")
    ).first() == (20_001, 10_000)


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(size).toDF(f"of{size}").withColumn("key", F.lit(1))
        for size in (20, 5000)
    )
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = fan_out_join(
            materialize(left), materialize(right), key="key", rows_per_slice=1000
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 25_000


def test_spelling_normalization_ignores_case_and_accents_but_not_spaces_or_punctuation(
    spark,
):
    groups = [
        ["ELAN", "Élan", "élan"],
        ["STRASSE", "Straße"],
        ["ΟΔΟΣ", "οδός"],
        ["a b"],
        ["a-b"],
        ["ab"],
        [None],
    ]
    df = literal_frame(
        spark, ((spelling,) for group in groups for spelling in group), "text string"
    )
    assert_rows(
        canonicalize_spellings(df, shown="text"),
        [(spelling, group[0]) for group in groups for spelling in group],
    )
    hashes = dict(hash_spellings(df, "text", "hash").collect())
    assert len({hashes[spelling] for group in groups for spelling in group}) == len(
        groups
    )
    assert all(
        hashes[spelling] == hashes[group[0]] for group in groups for spelling in group
    )


def test_medians_are_exact(spark):
    rng = random.Random(3)

    def generate_amount():
        return (
            Decimal(rng.choice([0, 10**14 + rng.randrange(9), rng.randrange(10**5)]))
            / 100
        )

    groups = {size: [generate_amount() for _ in range(size)] for size in range(1, 40)}
    df = literal_frame(
        spark,
        ((key, cost) for key in groups for cost in groups[key]),
        "key int, cost decimal(15,2)",
    )
    assert_rows(
        median_amount(df, "key", "cost"),
        [(key, key, statistics.median_low(groups[key])) for key in groups],
    )


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_connected_components_for_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(4)
    nodes = rng.sample(range(-(2**40), 2**40), 400)
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *((nodes[120], node) for node in nodes[120:200]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(90)]
    nodes_df = literal_frame(spark, ((node,) for node in nodes), "id bigint")
    result_df = with_component(
        nodes_df,
        "id",
        literal_frame(spark, edges, "id bigint, parent bigint"),
        links_per_task,
    )
    assert_rows(result_df, compute_reference_components(nodes, edges).items())


def test_shared_key_produces_linear_edge_count(spark):
    keys_df = spark.range(1000).withColumn("mark", F.lit("shared by all"))
    assert link_by_shared_keys(keys_df, "id", ["mark"]).count() == 999


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
            and path.exists()
        )
    assert not path.exists()


@pytest.mark.parametrize("tasks", [1, 7])
def test_heavy_hitter_candidates_match_frequent_values(spark, tasks):
    row_id = F.col("id")
    frequent_value = F.when(row_id % 20 == 0, "spread").when(row_id < 1_053, "early")
    values_df = spark.range(0, 20_000, 1, tasks).select(
        frequent_value.otherwise(row_id.cast("string")).alias("mixed"),
        (row_id % 20).cast("string").alias("even"),
        F.lit(None).cast("string").alias("blank"),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        candidates_df = find_heavy_hitter_candidates(values_df, 0.05)
    assert_rows(
        candidates_df,
        [
            ("mixed", "spread"),
            ("mixed", "early"),
            *(("even", str(value)) for value in range(20)),
        ],
    )
