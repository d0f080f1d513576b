"""Check table scan counts and shuffle join keys in the plans of queries that normalize spellings."""

import re
from collections import Counter

import pytest

from forecourt import session
from forecourt.cli import discover_queries
from tests.support import data_dir, get_executed_plan, settings

SPELLING_NORMALIZATION_QUERIES = [
    "service_sale_conflicts",
    "owner_at_service",
    "sales_by_region",
    "service_type_mix",
    "price_outliers",
    "province_conflicts",
    "estimate_missing_prices",
    "approx_price_quantiles",
]


@pytest.mark.parametrize("name", SPELLING_NORMALIZATION_QUERIES)
def test_scans_tables_at_most_twice_and_avoids_shuffle_for_model_or_city_lookups(
    spark, monkeypatch, name
):
    plans = []
    original_through_table = session._through_table

    def capture_plan(df, directory):
        plans.append(get_executed_plan(df))
        return original_through_table(df, directory)

    monkeypatch.setattr(session, "_through_table", capture_plan)
    # Simulate large tables by lowering the threshold so that only lookups known to be small are broadcast.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plans.append(
            get_executed_plan(discover_queries()[name](spark, data_dir("sf0.01")))
        )
    plan = "\n".join(plans)
    assert max(Counter(re.findall(r"sf0\.01/(\w+)\.parquet", plan)).values()) <= 2
    shuffle_join_keys = re.findall(
        r"(?:SortMergeJoin|ShuffledHashJoin)\S* \[(.*?)\]", plan
    )
    assert not [
        keys
        for keys in shuffle_join_keys
        if re.search("(?i)model|city", keys) and "range" not in keys
    ]
