import hashlib
import os
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forecourt.llm.queries import token_file_digests
from forecourt.llm.token_files import TokenFiles, TokenShard
from forecourt.llm.tokens import Encoder, _WordCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows, data_dir

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
SPACES = [
    *" " * 6,
    *"\t\n\x0b\x0c\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000",
]
TEXTS = st.lists(
    st.sampled_from(
        [*SPACES, *"aZ1.'sΣİéà\u0301€\x00\U0001f600", "'ll", "<|endoftext|>"]
    )
).map("".join)


@cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=400, deadline=None)
@given(batches=st.lists(st.lists(TEXTS, min_size=1, max_size=4), max_size=3))
def test_cached_word_encoding_matches_full_text_encoding(name, batches):
    word_cache = _WordCache(tokenizer(name))
    for texts in batches:
        assert word_cache.encode(pa.array(texts, pa.binary())).to_pylist() == [
            encode_token_ids(name, text) for text in texts
        ]


def test_special_tokens_can_be_encoded_as_literal_text():
    special_ids, literal_ids = (
        Encoder.from_file(BYTE_BPE, 2, literal_specials=as_literal)
        .tokenizer()
        .encode("<|endoftext|>")
        .ids
        for as_literal in (False, True)
    )
    assert special_ids == [50256] and 50256 not in literal_ids


def test_token_file_digests_match_tokenizer_output(spark):
    rows = sorted(load_sample_rows())
    encoded_docs = [[*encode_token_ids(WORD_BPE, text), 1] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert_rows(token_file_digests(spark, data_dir("sf0.001")), expected)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_across_shards_and_batches(spark, tmp_path, end_id):
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i, i)) for i in range(60))]
    rows.sort(
        key=lambda row: (
            row[0] is None,
            row[0],
            hashlib.md5((row[1] or "").encode()).digest(),
        )
    )
    encoded_docs = [[*encode_token_ids(BYTE_BPE, text), end_id] for _, text in rows]
    output_dir = tmp_path / "token files"
    files = TokenFiles(spark, str(output_dir))
    files.write(
        create_corpus(spark, rows),
        Encoder.from_file(BYTE_BPE, end_id),
        16,
        text_bytes_per_shard=50_000,
    )
    # Simulate a truncated shard left behind by a failed task attempt.
    (output_dir / "shard-000000-lost.arrows").write_bytes(b"cut short")

    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert_rows(
        files.documents(),
        [
            (row[0], offset, pack_token_ids(ids))
            for row, offset, ids in zip(rows, offsets, encoded_docs)
        ],
    )
    manifest = sorted(files.manifest().collect())
    shards = [TokenShard(str(output_dir / shard.file)) for shard in manifest]
    assert len(shards) > 3 and max(len(shard.batches) for shard in shards) > 3
    assert [shard.first_sequence for shard in manifest] == list(
        accumulate(map(len, shards[:-1]), initial=0)
    )
    sequences = [sequence for shard in shards for sequence in shard]
    assert {len(ids) for ids, _ in sequences} == {16}
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == sum(encoded_docs, [])


def test_reads_are_zero_copy_and_overwrite_is_rejected(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    docs_df = create_corpus(spark, EDGE_CASE_ROWS)
    encoder = Encoder.from_file(WORD_BPE, 1)
    files.write(docs_df, encoder, sequence_length=64)
    path = str(tmp_path / files.manifest().first().file)
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(path)
    ids, mask = shard[700]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        ids.to_numpy(zero_copy_only=True).dtype == np.uint16 and mask.true_count == 64
    )
    with pytest.raises(AnalysisException):
        files.write(docs_df, encoder)


def test_task_retry_after_partial_write_does_not_lose_or_duplicate_documents(
    spark, tmp_path
):
    class FailOnceEncoder(Encoder):
        def for_tasks(self, spark):
            encode = Encoder.for_tasks(self, spark)

            def encode_and_crash_once(batches):
                yield from encode(batches)
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

            return encode_and_crash_once

    files = TokenFiles(spark, str(tmp_path))
    files.write(
        create_corpus(spark, EDGE_CASE_ROWS),
        FailOnceEncoder.from_file(BYTE_BPE, 0),
        sequence_length=16,
    )
    assert len(list(tmp_path.glob("*.arrows"))) > files.manifest().count()
    expected = [
        (doc_id, pack_token_ids([*encode_token_ids(BYTE_BPE, text), 0]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(files.documents().drop("start"), expected)


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        create_corpus(spark, [(1, "a")] * 300),
        Encoder.from_file(WORD_BPE, 1),
        text_bytes_per_shard=100,
    )
    assert max(shard.documents for shard in files.manifest().collect()) < 150
    assert_rows(files.documents().select("start"), zip(range(0, 600, 2)))


def test_empty_corpus(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(create_corpus(spark, []), Encoder.from_file(WORD_BPE, 1))
    assert files.documents().isEmpty()
