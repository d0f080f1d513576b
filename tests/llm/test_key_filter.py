from pyspark.sql import functions as F

from forecourt.llm.key_filter import build_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).select(
        F.struct(F.nullif("id", F.lit(0)).alias("doc_id")).alias("key"), "id"
    )
    matched_df = keys_df.filter(build_bloom_filter(keys_df.filter("id < 5000")))
    assert (
        matched_df.filter("id < 5000").count() == 5000
        and matched_df.count() < 5000 + 45_000 / 12
    )
    assert keys_df.filter(build_bloom_filter(keys_df.limit(0))).isEmpty()
