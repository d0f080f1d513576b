"""Tests for source file parsing and table storage. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.operators.frames import literal_frame
from forecourt.sources.keyed import DELETED_COLUMN, KeyedTable
from forecourt.sources.warehouse import TableError
from tests.support import assert_rows

FILES_SCHEMA = "file_name string, file_text string"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def generate_fuzz_texts(count: int, token_limit: int) -> list[str]:
    rng = random.Random(2)
    tokens = ["a", "b ", ";", ";", '"', '"', '""', "\n", "\r\n", "\r", ",", "\\", "é"]
    prefixes = rng.choices(["", BYTE_ORDER_MARK], [9, 1], k=count)
    return [
        prefix + "".join(rng.choices(tokens, k=rng.randrange(token_limit)))
        for prefix in prefixes
    ]


def assert_matches_csv_module(records_df, texts):
    expected = {}
    for file_index, text in enumerate(texts):
        lines = io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
        header, *data = [
            record for record in csv.reader(lines, delimiter=";") if record
        ] or [None]
        columns = header and [name.strip().lower() for name in header]
        expected[str(file_index), None] = (columns, None)
        expected |= {
            (str(file_index), row_no): (columns, record)
            for row_no, record in enumerate(data, start=1)
        }
    actual = records_df.collect()
    assert {
        (row.file_name, row.row_no): (row.header, row.fields) for row in actual
    } == expected
    assert len(actual) == len(expected)


@pytest.mark.parametrize("name", ["..", "../raw", "a/b", "", "_hidden", "a*", "s3:x"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.clean(name)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.clean("Numbers")
    failing_df = spark.range(3, numPartitions=1).filter(
        F.assert_true(F.col("id") < 2, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df)
    with pytest.raises(TableError):
        table.read()
    assert table.append(spark.range(3)) == table.read().count() == 3
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df.toDF("other"))
    assert table.read().columns == ["id"] and table.append(spark.range(1)) == 1
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    assert_rows(snapshot_df, [(0,), (0,), (1,), (2,)])
    assert_rows(table.read(), [(1,), (2,)])


def test_append_batch_is_idempotent(spark, warehouse):
    table = warehouse.clean("Numbers")
    table.replace(spark.range(1))
    for _ in range(2):
        table.append_batch(spark.range(1, 3), 0)
    assert_rows(table.read("batch"), [(0, None), (1, 0), (2, 0)])


def test_keyed_table_upserts_deletes_and_compacts(spark, warehouse):
    table = KeyedTable(warehouse.root / "keyed", ["key"], compact_every=2)
    versions = [
        [(1, "a", False), (2, "b", False), (None, "c", False)],
        [(1, "d", False)],
        [(2, "b", True)],
    ]
    for version, changes in enumerate([*versions, [(None, None, False)]]):
        table.upsert(
            literal_frame(
                spark, changes, f"key int, value string, {DELETED_COLUMN} boolean"
            ),
            version,
        )
    assert_rows(table.read(), [(1, "d"), (None, None)])
    assert_rows(table.read(before=2), [(1, "d"), (2, "b"), (None, "c")])
    table.upsert(literal_frame(spark, [(1, "retried")], "key int, value string"), 3)
    assert_rows(table.read(), [(1, "retried"), (None, "c")])
    assert all(
        "snapshots/version=2" in path or "changes/version=3" in path
        for path in table.read().inputFiles()
    )
