"""MinHash signatures of word shingles, and sequential Bayesian pruning of candidate pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np

from crosstally.llm.common.arrays import hash_ngrams, mix64
from crosstally.llm.common.text import word_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least
    ``threshold``. A pair becomes a candidate if its signatures match on all ``band_rows`` values of
    any band. The signatures are then compared ``batch`` values at a time, and the pair is pruned as
    soon as the posterior probability that it meets the threshold falls below ``miss_probability``
    (Satuluri and Parthasarathy, 2012). With the defaults, the false negative rate is about five in
    a million for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.batch) < 1:
            raise ValueError("Shingles, bands and batches must not be empty")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability are shares above 0"
            )

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, after lowercasing A-Z.

        A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
        """
        words = word_hashes([text.lower() for text in texts])
        width = self.shingle_words
        shingles = hash_ngrams(words.values, width)
        shingle_sets = []
        for start, end in zip(words.starts.tolist(), words.ends.tolist()):
            if end - start < width:
                shingle_sets.append(hash_ngrams(words.values[start:end], end - start))
            else:
                hashes = np.sort(shingles[start : end - width + 1])
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        return shingle_sets

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return 16 bits of each set's minimum hash per permutation, or zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        starts = np.cumsum(sizes) - sizes
        keys = mix64(np.arange(1, self.length + 1, dtype=np.uint64) + (self.seed << 32))
        nonempty_starts = starts[sizes > 0]
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((self.length, len(nonempty_starts)), np.uint32)
        for row, (mask, multiplier) in zip(
            min_hashes, keys.view(np.uint32).reshape(-1, 2) | 1
        ):
            np.bitwise_xor(hashes, mask, out=permuted)
            permuted *= multiplier
            np.minimum.reduceat(permuted, nonempty_starts, out=row)
        signatures = np.zeros((len(shingle_sets), self.length), np.uint16)
        signatures[sizes > 0] = min_hashes.T
        return signatures

    def fewest_agreements(self) -> dict[int, int]:
        """Map the number of values compared after each batch to the minimum matches required.

        Under a uniform prior, m matches in n comparisons give a Beta(m + 1, n - m + 1) posterior
        for the similarity, whose mass above t is P(Binomial(n + 1, t) <= m).
        """
        bounds = {}
        for n_compared in (*range(self.batch, self.length, self.batch), self.length):
            cdf = accumulate(_binomial_pmf(n_compared + 1, self.threshold))
            bounds[n_compared] = min(
                n_compared, sum(mass < self.miss_probability for mass in cdf)
            )
        return bounds

    def similar(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return whether each candidate's exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(other) for other in candidates])
        hashes = np.concatenate(candidates)
        in_query = query.take(np.searchsorted(query, hashes), mode="clip") == hashes
        n_shared = np.add.reduceat(in_query, np.cumsum(sizes) - sizes, dtype=np.int64)
        cutoff = Fraction(self.threshold).limit_denominator()
        return (
            n_shared * cutoff.denominator
            >= (len(query) + sizes - n_shared) * cutoff.numerator
        )


def prune_pairs(
    signatures: np.ndarray, pairs: np.ndarray, fewest_agreements: dict[int, int]
) -> np.ndarray:
    """Filter an (n, 2) array of row indices to the pairs with enough matches after every batch."""
    n_matches = np.zeros(len(pairs), np.int64)
    start = 0
    for n_compared, min_matches in fewest_agreements.items():
        if not len(pairs):
            break
        batch = signatures[:, start:n_compared]
        n_matches += np.count_nonzero(batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1)
        keep_mask = n_matches >= min_matches
        pairs = pairs[keep_mask]
        n_matches = n_matches[keep_mask]
        start = n_compared
    return pairs


def _binomial_pmf(trials: int, probability: float) -> list[Fraction]:
    p = Fraction(probability).limit_denominator()
    return [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]
