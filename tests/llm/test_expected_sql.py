"""Compare the corpus queries with reference SQL, for the columns that plain SQL can express."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.expected_sql import expected_sql
from forecourt.llm import queries
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import data_dir, describe_differences, connect_duckdb

QUERIES = {
    "url_verdicts": queries.url_verdicts,
    "word_model_scores": queries.language_model_scores,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "base_quality_measures": queries.quality_verdicts,
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, generate_text(20, i % 7) + "\nA b c\nA b c\n a B c #*")
            for i in range(30)
        ),
    ]
    doc_ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "source": texts}),
        edge_case_dir / "documents.parquet",
    )
    # Synthetic URLs.
    urls = [None, "", "example.net/en/", "://net/", "http://a.NET", "h://"]
    urls += ["x://Example.Net/en/?://", "h://Ä.org/fr/\n#/"]
    pq.write_table(
        pa.table({"page_id": [None, 1, 1, 2, 3, 4, 5, 6] * 2, "url": urls * 2}),
        edge_case_dir / "pages.parquet",
    )
    return {"odd": str(edge_case_dir), "sample": data_dir("sf0.001")}


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(expected_sql(name)).to_arrow_table()
    actual = QUERIES[name](spark, folders[tables]).toArrow()
    assert (
        describe_differences(actual.select(range(expected.num_columns)), expected) == ""
    )
