"""Group identical token windows without shuffling one row per window.

A window's *bucket* is its minimizer (Roberts et al., 2004): the minimum hash over its n-grams.
Identical windows share a bucket, as do many consecutive windows, which are shuffled as a single
*segment* row. A bucket with only one segment contains no duplicates, so counting hashes prunes
most of the corpus. Identical segments are deduplicated within each bucket by a 64-bit fingerprint.
Buckets that remain skewed, such as the bucket of a very common line, are split again using longer
n-grams and finally the whole window.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from crosstally.llm.common.arrays import (
    RaggedArray,
    bounded_slices,
    hash_ngrams,
    rolling_reduce,
    ragged_indices,
)
from crosstally.llm.common.text import iter_text_chunks
from crosstally.runtime.workspace import materialize

# A bucket is skewed if it exceeds both this token count and this share of all candidate tokens.
# The share caps the broadcast list of skewed buckets at 32 MB.
BUCKET_TOKENS = 200_000
_SKEWED_BUCKET_SHARE = 2**-22

_BLOCK_TOKENS = 1 << 15
_SEGMENT_SCHEMA = (
    "key long, start long, windows long, bucket long, fingerprint long, recurs boolean"
)
_PASSAGE_SCHEMA = (
    "bucket long, fingerprint long, copies long, first_key long, tokens binary"
)
_SPAN_REMOVAL_SCHEMA = (
    "kept binary, n_tokens long, removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class WindowConfig:
    """Tokenizer, window width, and whether to detect duplicates within a single document."""

    tokenize: Callable[[Sequence[bytes]], RaggedArray]
    width: int
    within_documents: bool

    def __post_init__(self):
        if self.width < 1:
            raise ValueError(f"A window needs at least one token, got {self.width}")

    @property
    def anchors(self) -> tuple[int, int, int]:
        """The minimizer n-gram size for each segmentation pass, in order."""
        return max(1, self.width // 6), self.width - self.width // 12, self.width


class _Segments(NamedTuple):
    first: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    recurs: np.ndarray


def find_candidate_segments(docs: DataFrame, windowing: WindowConfig) -> DataFrame:
    """Return all segments that may contain a duplicate window, in buckets of bounded size."""
    skewed_by_pass = []
    segments = pass_segments = _find_colliding_segments(docs, windowing, skewed_by_pass)
    for _ in windowing.anchors[1:]:
        skewed = materialize(
            _find_skewed_buckets(pass_segments, windowing.width), "crowded-buckets"
        )
        buckets = skewed.toArrow()["bucket"].to_numpy()
        if not len(buckets):
            break
        skewed_by_pass.append(np.sort(buckets))
        pass_segments = _find_colliding_segments(docs, windowing, skewed_by_pass)
        segments = segments.join(broadcast(skewed), "bucket", "left_anti").unionByName(
            pass_segments
        )
    return segments


def extract_distinct_passages(
    docs: DataFrame, segments: DataFrame, windowing: WindowConfig
) -> DataFrame:
    """Return each distinct segment's ``tokens``, count (``copies``) and min key (``first_key``)."""
    distinct = segments.groupBy("bucket", "fingerprint").agg(
        count("*").alias("copies"),
        F.min(struct("key", "start", "windows")).alias("first"),
    )
    request = struct("bucket", "fingerprint", "copies", "first.start", "first.windows")
    requests = distinct.groupBy("first.key").agg(collect_list(request).alias("wanted"))
    return docs.join(requests, "key").mapInArrow(
        partial(_extract_passages, windowing), _PASSAGE_SCHEMA
    )


def with_spans(docs: DataFrame, matched: DataFrame, width: int) -> DataFrame:
    """Add a ``spans`` column with the token ranges covered by each document's matched windows.

    Each row of ``matched`` is a segment with ``length`` consecutive windows starting at ``offset``.
    """
    span = expr(f"array(start + offset, start + offset + length + {width - 1})")
    return docs.join(
        matched.groupBy("key").agg(collect_list(span).alias("spans")), "key", "left"
    )


def remove_spans(
    docs: DataFrame, token_edges: Callable[[bytes], Sequence[int]]
) -> DataFrame:
    """Replace ``text`` and ``spans`` with the ``kept`` bytes, ``n_tokens`` and ``removed`` spans.

    ``token_edges`` returns the byte offset of each token in a text, followed by the text's length.
    """
    passthrough_fields = docs.drop("text", "spans").schema
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(_SPAN_REMOVAL_SCHEMA)]
    )
    return docs.mapInArrow(partial(_remove_spans_from_batches, token_edges), schema)


def _find_colliding_segments(
    docs: DataFrame, windowing: WindowConfig, skewed_by_pass: list[np.ndarray]
) -> DataFrame:
    """Return the current pass's segments, dropping buckets that cannot contain a duplicate."""
    skewed_broadcast = docs.sparkSession.sparkContext.broadcast(skewed_by_pass)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                yield _build_segment_batch(
                    batch["key"][rows], texts, windowing, skewed_broadcast.value
                )

    segments = materialize(
        docs.select("key", "text").mapInArrow(segment_batches, _SEGMENT_SCHEMA),
        "segments",
    )
    predicate = (
        "count(*) > 1 OR any(recurs)"
        if windowing.within_documents
        else "min(key) < max(key)"
    )
    shared = (
        segments.groupBy("bucket").agg(expr(predicate).alias("shared")).filter("shared")
    )
    # Materialize both sides of the join so that Spark can split skewed partitions.
    shared = materialize(shared.select("bucket"), "shared-buckets")
    return materialize(
        segments.drop("recurs").join(shared, "bucket", "left_semi"), "candidates"
    )


def _find_skewed_buckets(segments: DataFrame, width: int) -> DataFrame:
    token_count = F.sum(col("windows") + (width - 1))
    limit = segments.agg(
        greatest(token_count * _SKEWED_BUCKET_SHARE, lit(BUCKET_TOKENS))
    ).scalar()
    distinct = segments.select("bucket", "fingerprint", "windows").distinct()
    bucket_sizes = distinct.groupBy("bucket").agg(token_count.alias("tokens"))
    return bucket_sizes.filter(col("tokens") > limit).select("bucket")


def _build_segment_batch(
    keys: pa.Array,
    texts: list[bytes],
    windowing: WindowConfig,
    skewed_by_pass: list[np.ndarray],
) -> pa.RecordBatch:
    """Segment texts, then keep and re-split only segments in each earlier pass's skewed buckets."""
    tokens = windowing.tokenize(texts)
    width = windowing.width
    windows = np.maximum(tokens.lengths - width + 1, 0)
    segments = _split_into_segments(
        tokens.values, tokens.starts, windows, width, windowing.anchors[0]
    )
    for skewed, ngram_size in zip(skewed_by_pass, windowing.anchors[1:]):
        is_skewed = (
            skewed.take(np.searchsorted(skewed, segments.bucket), mode="clip")
            == segments.bucket
        )
        segments = _split_into_segments(
            tokens.values,
            segments.first[is_skewed],
            segments.windows[is_skewed],
            width,
            ngram_size,
        )

    token_view = memoryview(tokens.values)
    ends = segments.first + segments.windows + width - 1
    bounds = zip(segments.first.tolist(), ends.tolist())
    fingerprints = [
        xxhash.xxh3_64_intdigest(token_view[start:end]) for start, end in bounds
    ]
    doc_indices = np.searchsorted(tokens.ends, segments.first, "right")
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "start": segments.first - tokens.starts[doc_indices],
            "windows": segments.windows,
            "bucket": segments.bucket,
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
            "recurs": segments.recurs,
        }
    )


def _split_into_segments(
    tokens: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    width: int,
    ngram_size: int,
) -> _Segments:
    """Split window ranges at each bucket change, with at most ``2 * width`` windows per segment."""
    _, starts, windows = _split_long_ranges(starts, windows, _BLOCK_TOKENS)
    if not len(starts):
        return _Segments(starts, windows, np.zeros(0, np.int64), np.zeros(0, bool))
    blocks = [
        _segment_block(tokens, starts[chunk], windows[chunk], width, ngram_size)
        for chunk in bounded_slices(windows + width - 1, _BLOCK_TOKENS)
    ]
    segments = _Segments(*map(np.concatenate, zip(*blocks)))
    source_idx, starts, windows = _split_long_ranges(
        segments.first, segments.windows, 2 * width
    )
    return _Segments(
        starts, windows, segments.bucket[source_idx], segments.recurs[source_idx]
    )


def _split_long_ranges(
    starts: np.ndarray, windows: np.ndarray, max_size: int
) -> tuple[np.ndarray, ...]:
    """Chunk ranges to at most ``max_size`` windows and return source indices, starts and sizes."""
    source_idx, chunk_idx = ragged_indices(-(-windows // max_size))
    return (
        source_idx,
        starts[source_idx] + chunk_idx * max_size,
        np.minimum(windows[source_idx] - chunk_idx * max_size, max_size),
    )


def _segment_block(
    tokens: np.ndarray,
    range_starts: np.ndarray,
    windows: np.ndarray,
    width: int,
    ngram_size: int,
) -> _Segments:
    sizes = windows + width - 1
    block_offsets = np.cumsum(sizes) - sizes
    block = np.concatenate(
        [tokens[start : start + size] for start, size in zip(range_starts, sizes)]
    )
    ngram_hashes = hash_ngrams(block, ngram_size)
    buckets = rolling_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)
    is_periodic = np.zeros(len(buckets), bool)
    if ngram_size == width:
        # In periodic text such as "ha ha ha", the full-window hash changes at every token. The
        # minimizer is stable, so the run stays one segment, and few distinct windows can share it.
        is_periodic = _has_short_period(block, width)
        minimizers = rolling_reduce(
            hash_ngrams(block, width - width // 2), width // 2 + 1, np.minimum
        )
        buckets = np.where(is_periodic, minimizers, buckets)

    change_points = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    boundaries = np.union1d(
        change_points, np.concatenate([block_offsets, block_offsets + windows])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    # Two windows in the same segment can be identical only if the minimizer stays the same after
    # one of its occurrences slides out of the window.
    repeats = np.flatnonzero(ngram_hashes[: len(buckets) - 1] == buckets[1:])
    may_repeat = np.searchsorted(repeats, starts) < np.searchsorted(repeats, ends - 1)
    may_repeat |= is_periodic[starts]

    range_idx = np.searchsorted(block_offsets, starts, "right") - 1
    offsets = starts - block_offsets[range_idx]
    columns = (
        range_starts[range_idx] + offsets,
        ends - starts,
        buckets[starts].view(np.int64),
        may_repeat,
    )
    return _Segments(*(column[offsets < windows[range_idx]] for column in columns))


def _has_short_period(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of windows that consist of one pattern repeated at least 12 times."""
    is_periodic = np.zeros(len(tokens) - width + 1, bool)
    for period in range(1, width // 12 + 1):
        is_periodic |= rolling_reduce(
            tokens[period:] == tokens[:-period], width - period, np.logical_and
        )
    return is_periodic


def _extract_passages(
    windowing: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            tokens, requests_by_doc = windowing.tokenize(texts), batch["wanted"][rows]
            requests = pa.RecordBatch.from_struct_array(requests_by_doc.flatten())
            doc_indices, _ = ragged_indices(
                pc.list_value_length(requests_by_doc).to_numpy()
            )
            starts = tokens.starts[doc_indices] + requests["start"].to_numpy()
            ends = starts + requests["windows"].to_numpy() + windowing.width - 1
            passages = [
                tokens.values[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            yield (
                requests.select(["bucket", "fingerprint", "copies"])
                .append_column("first_key", batch["key"][rows].take(doc_indices))
                .append_column("tokens", pa.array(passages, pa.binary()))
            )


def _remove_spans_from_batches(
    token_edges: Callable[[bytes], Sequence[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            removed = [
                _merge(spans or []) for spans in batch["spans"][rows].to_pylist()
            ]
            edges = [token_edges(text) for text in texts]
            yield (
                batch[rows]
                .drop_columns(["text", "spans"])
                .append_column(
                    "kept",
                    pa.array(
                        map(_remove_spans_from_text, texts, edges, removed), pa.binary()
                    ),
                )
                .append_column(
                    "n_tokens",
                    pa.array([len(offsets) - 1 for offsets in edges], pa.int64()),
                )
                .append_column("removed", pa.array(removed, span_list_type))
            )


def _merge(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans_from_text(
    text: bytes, edges: Sequence[int], spans: list[tuple[int, int]]
) -> bytes:
    boundaries = [
        0,
        *(edges[token_idx] for span in spans for token_idx in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
