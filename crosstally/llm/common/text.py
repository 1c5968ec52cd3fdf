"""Batched tokenization and hashing of UTF-8 text.

A word is a maximal run of characters other than ASCII whitespace.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from crosstally.llm.common.arrays import (
    RaggedArray,
    bounded_slices,
    mix64,
    segment_sums,
    find_true_runs,
    ragged_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target chunk size for text kernels, chosen so their temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each chunk's row slice and its complete texts as bytes. Nulls become empty bytes."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in bounded_slices(pc.binary_length(encoded).to_numpy(), CHUNK_BYTES):
        yield row_slice, encoded[row_slice].to_pylist()


def byte_rows(texts: Sequence[bytes]) -> RaggedArray:
    """Pack texts into a newline-separated buffer, padded at the end for :func:`read_uint64_keys`."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return RaggedArray(
        np.frombuffer(b"\n".join([*texts, b"\n" * 8]), np.uint8), ends - lengths, ends
    )


def read_uint64_keys(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at each byte offset, so numeric order matches byte order."""
    strided_view = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))
    return strided_view[offsets].astype(np.uint64)


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize :func:`byte_rows` output, returning the words and the word count of each text."""
    is_whitespace = (texts.values == ord(" ")) | (
        texts.values - np.uint8(ord("\t")) <= 4
    )
    starts, ends = find_true_runs(~is_whitespace)
    counts = np.diff(np.searchsorted(starts, texts.ends), prepend=0)
    return RaggedArray(texts.values, starts, ends), counts


def hash_rows(strings: RaggedArray) -> np.ndarray:
    """Hash each byte string to 64 bits by summing position-dependent hashes of 8-byte blocks."""
    lengths = strings.lengths
    block_counts = (lengths + 7) >> 3
    row_indices, block_indices = ragged_indices(block_counts)
    remaining = (lengths[row_indices] - 8 * block_indices).astype(np.uint64)
    blocks = read_uint64_keys(
        strings.values, strings.starts[row_indices] + 8 * block_indices
    )
    blocks >>= 64 - 8 * np.minimum(remaining, 8)
    ends = np.cumsum(block_counts)
    return segment_sums(
        mix64(blocks + remaining * 0x9E3779B97F4A7C15), ends - block_counts, ends
    )


def word_hashes(texts: Sequence[bytes]) -> RaggedArray:
    """Return a ragged array of word hashes with one row per text."""
    words, counts = split_words(byte_rows(texts))
    ends = np.cumsum(counts)
    return RaggedArray(hash_rows(words), ends - counts, ends)


def word_edges(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    words, _ = split_words(byte_rows([text]))
    return np.append(words.starts, len(text))
