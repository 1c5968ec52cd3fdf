"""Quality filtering: two heuristic rules, followed by an isolation forest over text statistics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, floor, lit, xxhash64

from crosstally.llm.common.arrays import RaggedArray, hash_ngrams, find_true_runs
from crosstally.llm.common.frames import WorkTable
from crosstally.llm.common.text import (
    byte_rows,
    hash_rows,
    split_words,
    iter_text_chunks,
)
from crosstally.llm.isolation_forest import IsolationForest, fit_isolation_forest
from crosstally.runtime.workspace import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
    "n_stutters",
)

# Byte values counted by each statistic. UTF-8 continuation bytes (0x80 to 0xBF) are excluded so
# that each code point is counted once.
_COUNTED_BYTES = {
    "word_chars": set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r"),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(range(ord("A"), ord("Z") + 1)),
    "n_marks": set(b"!?"),
}

# Use ratios rather than counts so that length alone does not make a text anomalous.
_FEATURES = (
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_capitals / word_chars",
    "n_marks / n_words",
    "(n_symbols + n_marks) / word_chars",
    "n_repeat_words / n_words",
    "n_stutters / n_words",
)
_SCORE_STEPS = 1000
_UNCALIBRATED_THRESHOLD = 0.6


@dataclass(frozen=True)
class QualityRules:
    """Hard limits on a text's minimum word count and maximum percentage of repeated words."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add the statistics of ``text``, ``base_failed`` and the forest's ``features``."""
        schema = ", ".join(f"{name} long" for name in STATISTICS)
        # Mark the UDF nondeterministic so that filters reuse its output instead of recomputing it.
        stats_udf = arrow_udf(_text_statistics, schema).asNondeterministic()
        stats = docs.withColumn("measured", stats_udf("text")).select("*", "measured.*")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        features = (expr(f"IF(n_words > 0, {ratio}, 0D)") for ratio in _FEATURES)
        return stats.withColumns(
            {
                "base_failed": (col("n_words") < self.min_words) | is_repetitive,
                "features": array(*features),
            }
        )


@dataclass(frozen=True)
class QualityFilter:
    """Quality rules, a fitted isolation forest and the anomaly score threshold for rejection."""

    rules: QualityRules
    forest: IsolationForest
    threshold: float

    def judge(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add each text's statistics, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

        - ``n_words`` and ``word_chars``: the number of words and of code points in them;
        - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A-Z) and ``n_marks`` (``!?``);
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
        - ``n_stutters``: words identical to the preceding word.

        Null or empty texts have zero counts and fail the rules. Long texts are not truncated.
        Scores at or above the threshold are rejected. Duplicate rows get identical results, and
        empty input returns an empty result. Other columns pass through unless their names collide
        with an output column.
        """
        table = WorkTable(docs, text=text_col)
        scored = self.rules.measure(table.rows).withColumn(
            "anomaly", _anomaly_score(self.forest)
        )
        output_cols = {name: name for name in (*STATISTICS, "base_failed", "anomaly")}
        passes_filter = ~col("base_failed") & (col("anomaly") < self.threshold)
        return table.result(scored, **output_cols, kept=passes_filter)


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    n_trees: int = 100,
    samples_per_tree: int = 256,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityFilter:
    """Fit an isolation forest on texts with at least ``min_words`` words and tune its threshold.

    As in the standard algorithm, each tree is trained on ``samples_per_tree`` texts sampled
    uniformly from the whole corpus. The threshold minimizes classification errors over all labelled
    texts (1 is good, 0 is bad), taking the middle candidate on ties. It defaults to 0.6 unless both
    classes are present. Null labels and labels with no matching document are ignored. If an id has
    several labels, the lowest is used.
    """
    texts = WorkTable(docs, id=id_col, text=text_col).rows.select("id", "text")
    stats = rules.measure(texts).where(col("n_words") >= rules.min_words)
    stats = materialize(
        stats.select("id", "base_failed", "features"), "rule-statistics"
    )
    randomized = stats.orderBy(xxhash64(lit(seed), "id", "features"), "features")
    sample = (
        randomized.limit(n_trees * samples_per_tree)
        .toArrow()["features"]
        .combine_chunks()
    )
    forest = fit_isolation_forest(_as_matrix(sample), n_trees, samples_per_tree, seed)

    valid_labels = WorkTable(labels, id=id_col, label=label_col).rows.where(
        "label IS NOT NULL"
    )
    doc_labels = valid_labels.groupBy("id").agg(
        F.min(col("label").cast("int") > 0).alias("good")
    )
    score_bin = floor(_anomaly_score(forest) * _SCORE_STEPS).alias("step")
    calibration_set = stats.where("NOT base_failed").join(doc_labels, "id")
    histogram = (
        calibration_set.select("good", score_bin).groupBy("good", "step").count()
    )
    return QualityFilter(rules, forest, _select_threshold(histogram.collect()))


def _select_threshold(histogram: list[tuple[bool, int, int]]) -> float:
    counts = np.zeros((2, _SCORE_STEPS + 2))
    for is_good, score_bin, count in histogram:
        counts[int(is_good), score_bin + 1] = count
    false_positives, true_positives = np.cumsum(counts, axis=1)
    if not false_positives[-1] or not true_positives[-1]:
        return _UNCALIBRATED_THRESHOLD
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _as_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score_features(features: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_as_matrix(features)))

    return score_features("features")


def _text_statistics(texts: pa.Array) -> pa.Array:
    chunk_stats = [_chunk_statistics(chunk) for _, chunk in iter_text_chunks(texts)]
    columns = [
        np.concatenate([stats[name] for stats in chunk_stats]) for name in STATISTICS
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _chunk_statistics(chunk: list[bytes]) -> dict[str, np.ndarray]:
    texts = byte_rows(chunk)
    words, n_words = split_words(texts)
    row_ids = np.repeat(np.arange(len(chunk)), n_words)
    # Salt each hash with its row index so that words and trigrams do not match across texts.
    hashes = hash_rows(words) + row_ids.view(np.uint64)

    repeat_starts = np.flatnonzero(
        pd.Index(hash_ngrams(hashes, 3)).duplicated(keep=False)
    )
    in_repeated_trigram = np.zeros(len(hashes), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    rows_by_stat = {
        "n_dup_lines": _find_duplicate_line_rows(texts, words),
        "n_repeat_words": row_ids[in_repeated_trigram],
        "n_stutters": row_ids[1:][hashes[1:] == hashes[:-1]],
    }
    counts = {
        name: np.bincount(rows, minlength=len(chunk))
        for name, rows in rows_by_stat.items()
    }
    for name, counted_bytes in _COUNTED_BYTES.items():
        ignored_bytes = bytes(set(range(256)) - counted_bytes)
        counts[name] = np.array(
            [len(text.translate(None, ignored_bytes)) for text in chunk]
        )
    return counts | {"n_words": n_words}


def _find_duplicate_line_rows(texts: RaggedArray, words: RaggedArray) -> np.ndarray:
    """Return the row index for each non-blank line that duplicates an earlier line in its text."""
    starts, ends = find_true_runs(texts.values != ord("\n"))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    lines = RaggedArray(texts.values, starts[has_words], ends[has_words])
    row_ids = np.searchsorted(texts.ends, lines.starts, "right")
    return row_ids[pd.Index(hash_rows(lines) + row_ids.view(np.uint64)).duplicated()]
