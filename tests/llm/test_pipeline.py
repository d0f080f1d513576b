from collections import Counter

import corpus_pipeline
from forecourt.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, split_words
from tests.llm.test_packing import compute_contiguous_fills, split_into_chunks
from tests.support import assert_rows, collect_row_counts

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(51, "passage")
    texts = {doc_id: generate_text(80, doc_id) for doc_id in range(90)}
    texts |= {100: "too short", 101: texts[1] + " edited", 102: texts[2]}
    texts |= {
        103: f"{generate_text(60, 103)}.{passage}",
        104: f"{passage}!{generate_text(60, 104)}",
    }
    rows = [*texts.items(), *EDGE_CASE_ROWS[:-1]]
    rows = [
        (*row, ["a", "b", None][i % 3], len(row[1] or "")) for i, row in enumerate(rows)
    ]
    create_corpus(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    results = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    input_df, filtered_df, deduplicated_df, trimmed_df, mixed_df, packed_df = results
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])

    def count_dropped_ids(before_df, after_df):
        return Counter(row.doc_id for row in before_df.collect()) - Counter(
            row.doc_id for row in after_df.collect()
        )

    assert count_dropped_ids(input_df, filtered_df) == Counter(
        [100, 900, 901, 902, 903, 904, None]
    )
    assert count_dropped_ids(filtered_df, deduplicated_df) == Counter([101, 102, 905])
    trimmed_texts = {
        103: generate_text(60, 103) + ".",
        104: "!" + generate_text(60, 104),
    }
    changed_df = trimmed_df.exceptAll(deduplicated_df).select(
        "doc_id", "text", "n_chars"
    )
    assert_rows(
        changed_df,
        [(doc_id, text, len(text)) for doc_id, text in trimmed_texts.items()],
    )
    assert (
        not count_dropped_ids(deduplicated_df, trimmed_df)
        and mixed_df.subtract(trimmed_df).isEmpty()
    )

    total_words = sum(len(split_words(row.text)) for row in trimmed_df.collect())
    for source, weight in {"a": 1, "b": 2, None: 3}.items():
        sampled_words = sum(
            len(split_words(row.text))
            for row in mixed_df.collect()
            if row.source == source
        )
        assert abs(sampled_words - total_words * weight / 6) <= 40
    chunks = [
        chunk
        for row in mixed_df.collect()
        for chunk in split_into_chunks(row.doc_id, row.text, 1024)
    ]
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), chunks)
    assert (
        max(
            compute_contiguous_fills(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        <= 1024
    )
    assert collect_row_counts(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_row_counts(packed_df)


def test_quality_filter_learns_from_labels_to_drop_unlabelled_toxic_documents(
    spark, tmp_path
):
    # "Zork" and "blarp" are insults made up for this test.
    texts = [
        (doc_id, generate_text(80, doc_id) + (" Zork, blarp!" if doc_id < 8 else ""))
        for doc_id in range(20)
    ]
    docs_df = create_corpus(
        spark, [*texts, (20, generate_text(80, 20) + " stupid idiot")]
    )

    def get_retained_ids():
        return {
            row.doc_id
            for row in corpus_pipeline.filter_quality(
                spark, docs_df, str(tmp_path)
            ).collect()
        }

    assert get_retained_ids() == set(range(20))
    labels = [(doc_id, int(doc_id < 8)) for doc_id in range(2, 15)]
    create_corpus(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert get_retained_ids() == set(range(8, 20))


def test_handles_empty_input(spark, tmp_path):
    create_corpus(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
