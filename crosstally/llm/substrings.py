"""Cross-document passage deduplication using suffix automata.

The *reference* is the set of distinct passages that may occur in more than one document, and a
passage's *owner* is the first document containing it. The reference is sharded, and tasks build one
suffix automaton per shard. If its measured size is within the broadcast threshold, the automata are
broadcast and matched against whole documents. The reference grows with the corpus, so above the
threshold each automaton stays in the task that built it, and only the document segments that can
match its shard are shuffled to that task.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from crosstally.llm.common import windows
from crosstally.llm.common.arrays import group_slices
from crosstally.llm.common.frames import KeyedTable, map_groups
from crosstally.llm.common.text import iter_text_chunks, word_edges, word_hashes

# Automata built from this many words take about 10 MB to broadcast and 90 MB in a worker.
BROADCAST_WORDS = 1 << 18
BROADCAST_SHARD_WORDS = 1 << 17
_ROUTED_SHARD_WORDS = 1 << 11
_RUN_SCHEMA = "bucket long, fingerprint long, offset long, length long, owner long"

# Parallel lists indexed by state: transitions, suffix link, max substring length, earliest owner.
Automaton = tuple[list[dict], list[int], list[int], list[int]]


def build_suffix_automaton(passages: Iterable[tuple[int, Sequence[int]]]) -> Automaton:
    """Build a suffix automaton (Blumer et al., 1985) from ``(owner, tokens)`` pairs."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    owners = [0]
    last = 0
    for owner, tokens in sorted(passages):
        for token in (*tokens, None):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            owners.append(owner)
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = last
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = suffix_links[last] = transitions[state][token]
            if lengths[next_state] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                owners.append(owners[next_state])
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and transitions[state][token] == next_state:
                    transitions[state][token] = clone
                    state = suffix_links[state]
    return transitions, suffix_links, lengths, owners


def find_matching_runs(
    automaton: Automaton, tokens: Sequence[int], width: int
) -> list[list[int]]:
    """Stream tokens through an automaton, tracking the longest match ending at each token.

    Returns ``[offset, length, owner]`` for each maximal run of matching windows with the same
    earliest owner.
    """
    transitions, suffix_links, lengths, owners = automaton
    runs, state, match_length = [], 0, 0
    for offset, token in enumerate(tokens, 1 - width):
        while state and token not in transitions[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = transitions[state].get(token, 0)
        match_length = match_length + 1 if state else 0
        if match_length < width:
            continue
        # The window may have an earlier owner than the longer match that contains it.
        while lengths[suffix_links[state]] >= width:
            state = suffix_links[state]
        if (
            runs
            and runs[-1][2] == owners[state]
            and runs[-1][0] + runs[-1][1] == offset
        ):
            runs[-1][1] += 1
        else:
            runs.append([offset, 1, owners[state]])
    return runs


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove passages of ``min_words`` or more words that occur in a document with a smaller id.

    Words are compared by 64-bit hash without normalization, ignoring the whitespace between them.
    The first document containing a passage keeps all its occurrences. The result has one row per
    input row, with duplicates removed from the text column (other whitespace is preserved), plus:

    - ``n_words``: the word count of the input text;
    - ``removed``: the maximal removed spans, as word offsets ``start`` and exclusive ``end``.

    Null text is treated and returned as empty. Long texts are never truncated. Ties between equal
    ids, including duplicate rows, are broken so that one row comes first; null ids sort last.
    Empty input returns an empty result. Other columns pass through unless their names collide with
    an output column.
    """
    table = KeyedTable(docs, id=id_col, text=text_col)
    window_config = windows.WindowConfig(word_hashes, min_words, within_documents=False)
    segments_df = windows.find_candidate_segments(table.rows, window_config)

    # Shuffle the text only once: passage extraction and span removal reuse this exchange.
    partitioned_df = table.rows.repartition("key")
    reference_df = windows.extract_distinct_passages(
        partitioned_df, segments_df, window_config
    )
    distinct_df = segments_df.select("bucket", "fingerprint", "windows").distinct()
    n_reference_words = (
        distinct_df.agg(F.sum(col("windows") + min_words)).first()[0] or 0
    )
    if n_reference_words <= BROADCAST_WORDS:
        n_shards = max(1, math.ceil(n_reference_words / BROADCAST_SHARD_WORDS))
        spans_df = _match_broadcast_reference(
            table.rows, reference_df, n_shards, min_words
        )
    else:
        runs_df = map_groups(
            reference_df,
            "bucket",
            partial(_match_within_buckets, min_words),
            _RUN_SCHEMA,
        )
        duplicates_df = segments_df.join(runs_df, ["bucket", "fingerprint"]).filter(
            "owner < key"
        )
        spans_df = windows.with_spans(partitioned_df, duplicates_df, min_words)
    return table.result(
        windows.remove_spans(spans_df, word_edges),
        **{text_col: col("kept").cast("string")},
        n_words="n_tokens",
        removed="removed",
    )


def _decode_passages(shard: pa.RecordBatch | pa.Table) -> list[tuple[int, list[int]]]:
    encoded = zip(shard["first_key"].to_pylist(), shard["tokens"].to_pylist())
    return [
        (owner, np.frombuffer(tokens, np.uint64).tolist()) for owner, tokens in encoded
    ]


def _match_broadcast_reference(
    docs: DataFrame, reference_df: DataFrame, n_shards: int, width: int
) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "automaton": [
                    pickle.dumps(build_suffix_automaton(_decode_passages(shard)))
                ]
            }
        )

    by_shard = reference_df.withColumn("shard", pmod("bucket", lit(n_shards))).groupBy(
        "shard"
    )
    pickled = (
        by_shard.applyInArrow(build_automaton, "automaton binary")
        .toArrow()["automaton"]
        .to_pylist()
    )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(pickled)

    @arrow_udf("array<array<long>>")
    def find_duplicate_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automata = []
        for keys, texts in batches:
            automata = automata or [
                pickle.loads(automaton) for automaton in broadcast_automata.value
            ]
            spans = [
                [
                    [offset, offset + length + width - 1]
                    for automaton in automata
                    for offset, length, owner in find_matching_runs(
                        automaton, tokens, width
                    )
                    if owner < key
                ]
                for key, tokens in zip(keys.to_pylist(), _iter_token_lists(texts))
            ]
            yield pa.array(spans, pa.list_(pa.list_(pa.int64())))

    return docs.withColumn("spans", find_duplicate_spans("key", "text"))


def _iter_token_lists(texts: pa.Array) -> Iterator[list[int]]:
    for _, chunk in iter_text_chunks(texts):
        words = word_hashes(chunk)
        for start, end in zip(words.starts, words.ends):
            yield words.values[start:end].tolist()


def _match_within_buckets(
    width: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    word_counts = pc.binary_length(batch["tokens"]).to_numpy() // 8
    for row_slice in group_slices(
        batch["bucket"].to_numpy(), word_counts, _ROUTED_SHARD_WORDS
    ):
        passages = _decode_passages(batch[row_slice])
        automaton = build_suffix_automaton(passages)
        matches = [
            (row_idx, *run)
            for row_idx, (_, tokens) in enumerate(passages, row_slice.start)
            for run in find_matching_runs(automaton, tokens, width)
        ]
        row_indices, *run_arrays = map(pa.array, zip(*matches))
        names = ["bucket", "fingerprint", "offset", "length", "owner"]
        yield pa.record_batch(
            [*batch.select(names[:2]).take(row_indices).columns, *run_arrays], names
        )
