"""A toxicity classifier trained with positive-unlabeled (PU) learning.

Unlabeled text is a mixture of toxic and clean text with a known toxic fraction (the class *prior*).
The risk on clean text is therefore the risk on unlabeled text minus the prior times the risk on
positive (confirmed toxic) text. This estimate goes negative when a model overfits, so it is clamped
at zero (Kiryo et al., 2017).

The model is linear in its term features (``cues``): words and stems that are much more frequent in
the positives than in the corpus. The corpus is sharded, a classifier is trained on each shard plus
the positives, and the weights are averaged. Every unlabeled row is used in training.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    make_valid_utf8,
    shiftright,
    xxhash64,
)

from crosstally.llm.common.arrays import mix64
from crosstally.llm.common.frames import WorkTable
from crosstally.llm.common.text import (
    byte_rows,
    read_uint64_keys,
    hash_rows,
    split_words,
    iter_text_chunks,
)
from crosstally.runtime.workspace import materialize

SHARD_ROWS = 200_000

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_BYTES = (4, 5, 6)
_MIN_OCCURRENCES = 3
# Minimum likelihood-ratio statistic and estimated precision for a term to become a feature.
_MIN_EVIDENCE, _MIN_PRECISION = 15.0, 0.4
_STEPS, _STEP_SIZE, _RIDGE = 400, 0.2, 2e-6


class _SparseExamples(NamedTuple):
    """A sparse feature matrix in COO format: feature ``cues[i]`` occurs in text ``rows[i]``."""

    rows: np.ndarray
    cues: np.ndarray
    size_classes: np.ndarray
    shares: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each text's margin. The last two weights are for text size and the intercept."""
        term_margins = np.bincount(self.rows, weights[self.cues], len(self.shares))
        return term_margins + weights[-2] * self.size_classes / 8 + weights[-1]

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every example as negative."""
        scores = _sigmoid(self.margins(weights))
        margin_grads = self.shares * scores * (1 - scores)
        term_grads = np.bincount(self.cues, margin_grads[self.rows], len(weights) - 2)
        gradient = np.append(
            term_grads, [margin_grads @ self.size_classes / 8, margin_grads.sum()]
        )
        return float(self.shares @ scores), gradient


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: term hashes, and their weights followed by the size weight and intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full text.

        Null text is scored as empty, invalid UTF-8 is treated as U+FFFD, and duplicate rows get the
        same score. Empty input returns an empty result. Other columns pass through, nulls included,
        unless they are named ``score``.
        """
        vocab, weights = self.cues, self.weights

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            patterns = pa.Table.from_struct_array(_extract_features(texts, vocab))
            return pa.array(_sigmoid(_build_examples(patterns).margins(weights)))

        table = WorkTable(docs, text=text_col)
        # Mark the UDF nondeterministic so a downstream filter on the score does not re-evaluate it.
        score = predict_toxicity.asNondeterministic()(make_valid_utf8("text"))
        return table.result(table.rows.withColumn("score", score), score="score")


def fit_toxicity(
    toxic_df: DataFrame,
    unlabeled_df: DataFrame,
    prior: float,
    max_terms: int = 500_000,
    *,
    text_col: str = "text",
) -> ToxicityModel:
    """Train on confirmed toxic texts that fit in memory and an unlabeled corpus of any size.

    ``prior`` is the fraction of toxic texts in the corpus. Features are selected from the
    ``max_terms`` most frequent terms in the toxic texts. If none qualifies (e.g. an input is
    empty), the model scores every text as the prior, capped at 0.5.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, got {prior}")
    text = make_valid_utf8("text").alias("text")
    positives_df = materialize(
        WorkTable(toxic_df, text=text_col).rows.select(text), "confirmed"
    )
    corpus_df = WorkTable(unlabeled_df, text=text_col).rows.select(text)
    vocab = _select_features(positives_df, corpus_df, prior, max_terms)
    if not len(vocab):
        default_score = min(max(prior, 1e-9), 0.5)
        return ToxicityModel(
            vocab, np.array([0.0, math.log(default_score / (1 - default_score))])
        )

    broadcast_positives = corpus_df.sparkSession.sparkContext.broadcast(
        _count_feature_patterns(positives_df, vocab).toArrow()
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        positives, unlabeled = (
            _build_examples(patterns.sort_by("lot"))
            for patterns in (broadcast_positives.value, shard)
        )
        weights = _minimize_risk(positives, unlabeled, prior, len(vocab))
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    # Spread frequent feature patterns across shards so each shard is representative of the corpus.
    n_shards = max(1, math.ceil(corpus_df.count() / SHARD_ROWS))
    replicated_df = _count_feature_patterns(corpus_df, vocab).selectExpr(
        "cues",
        "size_class",
        f"texts / least(texts, {n_shards}) AS texts",
        "lot",
        f"explode(sequence(1, least(texts, {n_shards}))) AS turn",
    )
    by_shard = replicated_df.withColumn(
        "shard", expr(f"pmod(lot + turn, {n_shards})")
    ).groupBy("shard")
    weights_df = by_shard.applyInArrow(train_shard, "place long, weight double")
    mean_weights = (
        weights_df.groupBy("place").agg(avg("weight").alias("weight")).toArrow()
    )
    return ToxicityModel(vocab, mean_weights.sort_by("place")["weight"].to_numpy())


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_positives: int = 20_000,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on a corpus in which some documents are labeled 1 (toxic) or 0.

    The prior is the fraction of 1s. Up to ``max_positives`` toxic documents, sampled by id hash,
    are the positive examples. Documents labeled 0 are never used as negative examples. Null labels
    and labels with no matching document are ignored. If an id has several, the maximum is used.
    """
    texts_df = WorkTable(docs, id=id_col, text=text_col).rows.select("id", "text")
    matched_labels_df = WorkTable(labels, id=id_col, label=label_col).rows.join(
        texts_df, "id", "left_semi"
    )
    doc_labels_df = matched_labels_df.groupBy("id").agg(
        F.max(col("label").cast("int") > 0).alias("toxic")
    )
    prior = doc_labels_df.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    sampled_df = (
        doc_labels_df.where("toxic").orderBy(xxhash64("id"), "id").limit(max_positives)
    )
    positives_df = (
        texts_df.join(broadcast(sampled_df), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    return fit_toxicity(positives_df, texts_df, prior)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _minimize_risk(
    positives: _SparseExamples, unlabeled: _SparseExamples, prior: float, n_terms: int
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam, constraining term weights to be non-negative."""
    weights = np.append(np.zeros(n_terms + 1), -1.0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        positive_score, positive_grad = positives.mean_score(weights)
        unlabeled_score, unlabeled_grad = unlabeled.mean_score(weights)
        clean_risk = unlabeled_score - prior * positive_score
        gradient = _RIDGE * weights - prior * positive_grad
        if clean_risk > 0:
            gradient += unlabeled_grad - prior * positive_grad

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _STEP_SIZE * (1 - step / _STEPS) * direction
        np.maximum(weights[:n_terms], 0, out=weights[:n_terms])
    return weights


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, each term's row index and hash, and each text's word count.

    A text's terms are its distinct lowercased words and their stems.
    """
    for _, chunk in iter_text_chunks(pc.utf8_lower(texts)):
        words, word_counts = split_words(
            byte_rows([t.translate(_PUNCTUATION_AS_SPACE) for t in chunk])
        )
        rows, hashes = np.repeat(np.arange(len(chunk)), word_counts), hash_rows(words)
        unique_indices = np.flatnonzero(
            ~pd.Index(hashes + rows.view(np.uint64)).duplicated()
        )
        rows, lengths = rows[unique_indices], words.lengths[unique_indices]
        prefixes = read_uint64_keys(words.values, words.starts[unique_indices])
        stem_rows = [rows[lengths >= size] for size in _STEM_BYTES]
        stems = [
            mix64(prefixes[lengths >= size] >> 64 - 8 * size) for size in _STEM_BYTES
        ]
        terms = np.concatenate([hashes[unique_indices], *stems]).view(np.int64)
        yield np.concatenate([rows, *stem_rows]), terms, word_counts


def _select_features(
    positives_df: DataFrame, corpus_df: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Select terms that are significantly overrepresented in the positives versus the corpus."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, terms, _ in _extract_terms(batch["text"]):
                yield pa.record_batch(
                    list(np.unique(terms, return_counts=True)), ["term", "n"]
                )

    term_counts_df = _total(positives_df.mapInArrow(count_terms, "term long, n long"))
    term_counts_df = term_counts_df.where(col("n") >= _MIN_OCCURRENCES).orderBy(
        desc("n"), "term"
    )
    candidates = term_counts_df.limit(max_terms).toArrow().sort_by("term")
    terms = candidates["term"].to_numpy()
    observed = candidates["n"].to_numpy()
    broadcast_terms = corpus_df.sparkSession.sparkContext.broadcast(terms)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_index = pd.Index(broadcast_terms.value)
        counts = np.zeros(len(broadcast_terms.value) + 1, np.int64)
        for batch in batches:
            for _, chunk_terms, _ in _extract_terms(batch["text"]):
                np.add.at(counts, term_index.get_indexer(chunk_terms), 1)
        yield pa.record_batch({"term": broadcast_terms.value, "n": counts[:-1]}).filter(
            counts[:-1] > 0
        )

    totals = _total(
        corpus_df.mapInArrow(count_candidates, "term long, n long")
    ).toArrow()
    if not len(totals):
        return terms[:0]
    corpus_counts = np.ones(len(terms))
    corpus_counts[np.searchsorted(terms, totals["term"].to_numpy())] = totals[
        "n"
    ].to_numpy()
    expected = corpus_counts * observed.sum() / corpus_counts.sum()
    lr_statistic = 2 * (observed * np.log(observed / expected) - observed + expected)
    return terms[
        (lr_statistic >= _MIN_EVIDENCE)
        & (prior * observed >= _MIN_PRECISION * expected)
    ]


def _total(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(F.sum("n").alias("n"))


def _extract_features(texts: pa.Array, vocab: np.ndarray) -> pa.StructArray:
    """Return each text's features: its sorted vocabulary indices and log2 word-count bucket."""
    term_index, patterns = pd.Index(vocab), []
    for rows, terms, word_counts in _extract_terms(texts):
        term_ids = term_index.get_indexer(terms)
        rows = rows[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        order = np.lexsort((term_ids, rows))
        offsets = np.searchsorted(rows[order], np.arange(len(word_counts) + 1))
        term_lists = pa.ListArray.from_arrays(offsets, term_ids[order])
        size_classes = pa.array(np.log2(word_counts + 1).astype(np.int64))
        patterns.append(
            pa.StructArray.from_arrays(
                [term_lists, size_classes], ["cues", "size_class"]
            )
        )
    return pa.concat_arrays(patterns)


def _count_feature_patterns(docs: DataFrame, vocab: np.ndarray) -> DataFrame:
    def extract_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                _extract_features(batch["text"], vocab)
            )

    patterns_df = docs.mapInArrow(extract_patterns, "cues array<long>, size_class long")
    counts_df = patterns_df.groupBy("cues", "size_class").agg(count("*").alias("texts"))
    return counts_df.withColumn("lot", shiftright(xxhash64("cues", "size_class"), 1))


def _build_examples(patterns: pa.Table) -> _SparseExamples:
    term_lists = patterns["cues"].combine_chunks()
    has_counts = "texts" in patterns.schema.names
    counts = patterns["texts"].to_numpy() if has_counts else np.ones(len(term_lists))
    rows = np.repeat(
        np.arange(len(term_lists)), pc.list_value_length(term_lists).to_numpy()
    )
    size_classes = patterns["size_class"].to_numpy().astype(float)
    return _SparseExamples(
        rows, term_lists.flatten().to_numpy(), size_classes, counts / counts.sum()
    )
