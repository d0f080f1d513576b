"""Tokenize text into token ids with a pretrained tokenizer."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm import arrays

# DataFrames store each sequence of token ids as one binary value, packed with this dtype.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_500_000
_WORD_BATCH_SIZE = 10_000
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class EncodedBatch(NamedTuple):
    """A batch of rows, their concatenated token ids, and the token count of each row."""

    rows: pa.RecordBatch
    ids: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """The JSON ``definition`` of a ``tokenizers`` tokenizer, and the end-of-document token id.

    Set ``by_word`` if the tokenizer always splits where whitespace follows other text, as do those that pre-tokenize
    by a word pattern and add no prefix. Each distinct word is then encoded once, which gives the same ids several times
    faster. With ``literal_specials``, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False
    literal_specials: bool = False

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, directory: str | None = None, **options: bool
    ) -> "Encoder":
        """Load a definition from ``directory`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
            **options,
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.literal_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def narrowest_type(self) -> np.dtype:
        """Return the smallest unsigned dtype (16 or 32 bits) that fits every token id."""
        return (
            np.dtype("<u2")
            if max(self.end_id, *self.tokenizer().get_vocab().values()) < 2**16
            else ID_TYPE
        )

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Return a function that tokenizes the binary ``text`` column of a task's batches."""
        # Python workers keep broadcast values between tasks, so each task reuses the previous task's word cache.
        worker_state = spark.sparkContext.broadcast([])

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            if not worker_state.value:
                # Spark already runs a task on every core.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                worker_state.value.append(_WordCache(self.tokenizer()))
            [cache] = worker_state.value
            for batch in arrays.slices(batches):
                ids = (
                    cache.encode(batch["text"])
                    if self.by_word
                    else _encode(cache.tokenizer, batch["text"])
                )
                sizes = arrays.lengths(ids)
                yield EncodedBatch(
                    batch,
                    np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), self.end_id),
                    sizes + 1,
                )

        return encode


def ids_to_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack concatenated token ids into one binary value per sequence."""
    offsets = (arrays.sizes_to_offsets(sizes) * ID_TYPE.itemsize).astype(np.int32)
    return _cut(ids.astype(ID_TYPE, copy=False), offsets)


class _WordCache:
    """Per-worker cache that maps words to their token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.binary())
        self.ids = _encode(tokenizer, self.words)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        # Frequent words are cached early, so evicting the newest entries costs least.
        self.words, self.ids = (
            self.words[:_MAX_CACHED_WORDS],
            self.ids[:_MAX_CACHED_WORDS],
        )
        words, words_per_text = _split_before_whitespace(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = arrays.find_indices(self.words, dict_encoded.dictionary)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, _encode(self.tokenizer, new_words)])
        ids = self.ids.take(cache_indices).take(dict_encoded.indices)
        return arrays.to_list_array(
            ids.flatten(), arrays.row_sums(arrays.lengths(ids), words_per_text)
        )


def _encode(tokenizer: Tokenizer, texts: pa.BinaryArray) -> pa.ListArray:
    chunks = []
    for start in range(0, len(texts) + 1, _WORD_BATCH_SIZE):
        strings = [
            text.decode(errors="replace")
            for text in texts.slice(start, _WORD_BATCH_SIZE).to_pylist()
        ]
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
    return pa.concat_arrays(chunks)


def _split_before_whitespace(
    texts: pa.BinaryArray,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split where ASCII whitespace follows definite non-whitespace; return the segments and their count per text."""
    data = arrays.flat_bytes(texts)
    offsets = arrays.sizes_to_offsets(arrays.lengths(texts))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _cut(data, boundaries.astype(np.int32)), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
