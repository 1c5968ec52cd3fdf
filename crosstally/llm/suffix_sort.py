"""Byte-level substring deduplication using a depth-limited radix sort of suffixes.

Two suffixes that share their first ``min_bytes`` bytes start with the same window, so the sort can
stop at that depth, and the groups still tied are exactly the repeated windows. The shuffle
partitions suffixes by window bucket, which acts as the most significant digit. Each task then sorts
its buckets by the remaining digits, eight bytes per pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from crosstally.llm.common import windows
from crosstally.llm.common.arrays import group_slices, find_true_runs, ragged_indices
from crosstally.llm.common.frames import KeyedTable, map_groups, numpy_columns
from crosstally.llm.common.text import byte_rows, read_uint64_keys

_SORT_BYTES = 1 << 17
_RUN_SCHEMA = "bucket long, fingerprint long, offset long, length long"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every substring of ``min_bytes`` or more bytes that occurs more than once.

    Text is compared as UTF-8. All occurrences are removed, including those that overlap or are in
    the same document; a match never crosses a document boundary. The result has one row per input
    row, with:

    - ``n_bytes``: the byte length of the input text;
    - ``removed``: the maximal removed spans, as byte offsets ``start`` and exclusive ``end``;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - the text column decoded from ``kept_bytes``, with U+FFFD where a removal splits a character.

    Null text is treated and returned as empty. Long texts are never truncated. Duplicate rows count
    as repeats of each other, and ids (even null or duplicate ones) do not affect the result. Empty
    input returns an empty result. Other columns pass through unless their names collide with an
    output column.
    """
    table = KeyedTable(docs, id=id_col, text=text_col)
    window_config = windows.WindowConfig(byte_rows, min_bytes, within_documents=True)
    segments_df = windows.find_candidate_segments(table.rows, window_config)

    # Shuffle the text only once: passage extraction and span removal reuse this exchange.
    partitioned_df = table.rows.repartition("key")
    passages_df = windows.extract_distinct_passages(
        partitioned_df, segments_df, window_config
    )
    runs_df = map_groups(
        passages_df, "bucket", partial(_find_repeated_runs, min_bytes), _RUN_SCHEMA
    )
    spans_df = windows.with_spans(
        partitioned_df, segments_df.join(runs_df, ["bucket", "fingerprint"]), min_bytes
    )
    return table.result(
        windows.remove_spans(spans_df, lambda text: range(len(text) + 1)),
        **{text_col: make_valid_utf8(col("kept").cast("string"))},
        n_bytes="n_tokens",
        removed="removed",
        kept_bytes="kept",
    )


def sort_suffixes(
    buffer: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each contiguous bucket by their first ``depth`` bytes.

    Returns the suffix array and a mask marking the start of each group of tied suffixes. Each pass
    examines only suffixes that are still tied, and reorders only the groups that its digit splits.
    """
    order = suffixes.copy()
    is_group_start = np.append(True, buckets[1:] != buckets[:-1])
    tied = np.arange(len(order))
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        digits = read_uint64_keys(buffer, order[tied] + offset) >> 8 * max(
            0, offset + 8 - depth
        )
        is_start = is_group_start[tied]
        group_ids = np.cumsum(is_start)
        is_split = np.zeros(group_ids[-1] + 1, bool)
        is_split[group_ids[1:][(digits[1:] != digits[:-1]) & ~is_start[1:]]] = True

        to_sort = np.flatnonzero(is_split[group_ids])
        by_digit = to_sort[np.argsort(digits[to_sort])]
        by_group = by_digit[
            np.sort(group_ids[by_digit] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        order[tied[to_sort]], digits[to_sort] = order[tied[by_group]], digits[by_group]

        is_start[1:] |= digits[1:] != digits[:-1]
        is_group_start[tied] = is_start
        tied = tied[~(is_start & np.append(is_start[1:], True))]
    return order, is_group_start


def _find_repeated_runs(depth: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in each passage, counting a passage ``copies`` times."""
    byte_lengths = pc.binary_length(batch["tokens"]).to_numpy()
    for row_slice in group_slices(
        batch["bucket"].to_numpy(), byte_lengths, _SORT_BYTES
    ):
        buckets, copies = numpy_columns(batch[row_slice], "bucket", "copies")
        passages = byte_rows(batch["tokens"][row_slice].to_pylist())
        passage_indices, offsets = ragged_indices(passages.lengths - depth + 1)
        suffixes = passages.starts[passage_indices] + offsets
        order, is_group_start = sort_suffixes(
            passages.values, suffixes, buckets[passage_indices], depth
        )

        occurrences = np.zeros(len(passages.values), np.int64)
        occurrences[suffixes] = copies[passage_indices]
        group_sizes = np.add.reduceat(
            occurrences[order], np.flatnonzero(is_group_start)
        )
        occurrences[order] = group_sizes[np.cumsum(is_group_start) - 1]

        starts, ends = find_true_runs(occurrences > 1)
        run_passage_indices = np.searchsorted(passages.ends, starts, "right")
        yield (
            batch[row_slice]
            .select(["bucket", "fingerprint"])
            .take(run_passage_indices)
            .append_column(
                "offset", pa.array(starts - passages.starts[run_passage_indices])
            )
            .append_column("length", pa.array(ends - starts))
        )
