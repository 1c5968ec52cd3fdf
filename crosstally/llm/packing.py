"""Pack documents into training sequences using best-fit-decreasing bin packing with conflicts.

Pieces are randomly assigned to shards of bounded size, which spreads out large sources and
clusters, and each shard is packed in descending order of piece size. Open bins are sorted by
remaining capacity, and each tracks its sources and duplicate clusters in two bitmasks. A piece is
placed in the fullest bin that has enough capacity and satisfies the source and cluster constraints.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    octet_length,
    when,
    xxhash64,
)

from crosstally.llm.common.frames import WorkTable
from crosstally.llm.common.text import word_count, word_edges
from crosstally.operators import lookups
from crosstally.operators.ordering import number_rows
from crosstally.runtime.workspace import materialize

SHARD_PIECES = 8192


@dataclass(frozen=True)
class BinConstraints:
    """Constraints on the contents of a single training sequence.

    A sequence holds at most ``capacity`` words from at most ``max_sources`` sources. It never holds
    both sources of a pair in ``keep_apart``, or two pieces from the same duplicate cluster.
    """

    capacity: int = 2048
    max_sources: int = 4
    keep_apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self):
        if min(self.capacity, self.max_sources) < 1:
            raise ValueError("A bin must have room for a word and for a source")


def pack_documents(
    docs: DataFrame,
    constraints: BinConstraints = BinConstraints(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, assigning every word to exactly one sequence.

    Only documents longer than a sequence are split, into full-size pieces and a remainder.
    Duplicates are identified by ``cluster_col``, or by identical text if it is omitted or null. The
    result has one row per piece: the document's id and source, ``digest`` (a hash of its text),
    ``piece`` (zero-based), ``size`` in words, ``bin_id`` and ``bin_offset`` (its word offset within
    the bin). The result does not depend on the input partitioning. No text is shuffled; see
    :func:`with_piece_texts`.

    A null or empty text becomes one piece of size 0, and null is treated as its own source.
    Duplicate rows are packed into different bins, and null ids are preserved. Ties between bins go
    to the one opened first. Empty input returns an empty result. All other columns are dropped,
    regardless of name.
    """
    optional_cols = {"given": cluster_col} if cluster_col else {}
    rows = WorkTable(
        docs, id=id_col, text=text_col, source=source_col, **optional_cols
    ).rows
    cluster = expr(
        "nvl2(given, xxhash64(0, given), digest)" if cluster_col else "digest"
    )
    doc_sizes = rows.withColumn("digest", xxhash64("text")).select(
        "id",
        "source",
        "digest",
        cluster.alias("cluster"),
        word_count("text").alias("words"),
    )
    pieces = materialize(doc_sizes, "sizes").selectExpr(
        "*",
        f"explode(sequence(0, INT(greatest(words - 1, 0) div {constraints.capacity}))) AS piece",
    )
    pieces = pieces.selectExpr(
        "* EXCEPT (words)",
        f"least(words - BIGINT(piece) * {constraints.capacity}, {constraints.capacity}) AS size",
        "xxhash64(id, digest, piece) AS lot",
        "spark_partition_id() AS part",
    )
    # Round-robin sharding by row number also separates identical rows, which hashing cannot do.
    numbered = number_rows(pieces, ["lot", "source", "cluster", "part"]).drop(
        "lot", "part"
    )
    n_shards = max(1, math.ceil(numbered.count() / SHARD_PIECES))
    sharded = numbered.withColumn("shard", col("place") % n_shards)
    schema = sharded.selectExpr("*", "size AS bin_id", "size AS bin_offset").schema
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, constraints), schema
    )
    output_cols = ["digest", "piece", "size", "bin_id", "bin_offset"]
    return packed.select("id", "source", *output_cols).toDF(
        id_col, source_col, *output_cols
    )


def with_piece_texts(
    packed: DataFrame,
    docs: DataFrame,
    constraints: BinConstraints = BinConstraints(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the text of each packed piece. Concatenating a document's pieces reproduces its text.

    Texts are shuffled once, unless a row has so many duplicates that its pieces need several tasks.
    """

    @arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        parts = (
            text and _split_text(text, constraints.capacity)
            for text in texts.to_pylist()
        )
        return pa.array(parts, pa.list_(pa.binary()))

    rows = WorkTable(docs, id=id_col, text=text_col).rows
    texts = rows.selectExpr("xxhash64(id) AS owner", "xxhash64(text) AS digest", "text")
    long_text = when(
        octet_length("text") > 2 * constraints.capacity, col("text").cast("binary")
    )
    parts = coalesce(split_texts(long_text).cast("array<string>"), array("text")).alias(
        "parts"
    )
    join_keys = ["owner", "digest"]
    texts = texts.dropDuplicates(join_keys).select(*join_keys, parts)

    table = WorkTable(packed, id=id_col, digest="digest", piece="piece")
    pieces = materialize(
        table.rows.withColumn("owner", xxhash64("id")), "placed-pieces"
    )
    if (
        pieces.groupBy(join_keys)
        .count()
        .filter(col("count") > lookups.ROWS_PER_TASK)
        .isEmpty()
    ):
        joined = pieces.join(texts, join_keys)
    else:
        joined = lookups.lookup_join(
            pieces, materialize(texts, "piece-texts"), join_keys, "inner"
        )
    return table.result(joined, **{text_col: get("parts", col("piece"))})


def pack_best_fit(
    pieces: Sequence[tuple[int, Hashable, Hashable]], constraints: BinConstraints
) -> list[tuple[int, int]]:
    """Pack ``(size, source, cluster)`` pieces in order and return each one's bin id and offset."""
    source_bits = _assign_bitmasks(source for _, source, _ in pieces)
    cluster_sizes = Counter(cluster for _, _, cluster in pieces)
    cluster_bits = _assign_bitmasks(
        cluster for cluster, count in cluster_sizes.items() if count > 1
    )
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in constraints.keep_apart:
        if source_a in conflict_masks and source_b in conflict_masks:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]

    open_bins, placements = [], []
    for size, source, cluster in pieces:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, sources, clusters = open_bins[index]
            conflict = clusters & cluster_bit or sources & conflict_masks[source]
            if (
                not conflict
                and (sources | source_bit).bit_count() <= constraints.max_sources
            ):
                del open_bins[index]
                break
        else:
            remaining = constraints.capacity
            bin_id = len(open_bins)
            sources = 0
            clusters = 0
        insort(
            open_bins,
            (remaining - size, bin_id, sources | source_bit, clusters | cluster_bit),
        )
        placements.append((bin_id, constraints.capacity - remaining))
    return placements


def _assign_bitmasks(values: Iterable[Hashable]) -> dict[Hashable, int]:
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}


def _pack_shard(shard: pa.Table, constraints: BinConstraints) -> pa.Table:
    shard = shard.sort_by([("size", "descending"), ("place", "ascending")])
    pieces = list(
        zip(*(shard[name].to_pylist() for name in ("size", "source", "cluster")))
    )
    local_ids, offsets = zip(*pack_best_fit(pieces, constraints))
    base_id = shard["shard"][0].as_py() << 32
    bin_ids = pa.array([base_id + local_id for local_id in local_ids])
    return shard.append_column("bin_id", bin_ids).append_column(
        "bin_offset", pa.array(offsets)
    )


def _split_text(text: bytes, max_words: int) -> list[bytes]:
    boundaries = [0, *word_edges(text)[max_words:-1:max_words], len(text)]
    return [text[start:end] for start, end in pairwise(boundaries)]
