"""Answer pattern counts, the sufficient statistics for models of categorical data.

The responses are scanned once. Every later pass of a fit reads only the patterns, whose number
depends on the scales and not on the size of the table.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, xxhash64

from crosstally.functions.recoding import position_in
from crosstally.runtime.workspace import materialize

# Up to this many patterns are collected to the driver, where a pass needs no Spark job.
FETCHED_PATTERNS = 100_000
_PATTERN_SAMPLE_SIZE = 100_000

Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PatternTable:
    """Distinct patterns and their counts, for repeated aggregation of additive statistics.

    A statistic receives a block of patterns and their counts. With ``one_hot``, a pattern is a row
    of indicators, one per level of each question, all 0 for an unanswered question.
    Otherwise it is a row of level indices.
    """

    def __init__(
        self,
        df: DataFrame,
        positions: Sequence[Column],
        sizes: Sequence[int],
        one_hot: bool = True,
        weight: str | None = None,
    ):
        self.slices = [
            slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))
        ]
        self._names = [f"position_{index}" for index in range(len(sizes))]
        self._to_block = _make_block_reader(list(sizes), one_hot)
        keys = [position.alias(name) for position, name in zip(positions, self._names)]
        self._counts = df.groupBy(*keys).agg(F.sum(weight or lit(1)).alias("n"))
        max_patterns = math.prod(size + 1 for size in sizes)
        if max_patterns > FETCHED_PATTERNS:
            self._counts = materialize(self._counts, "patterns")
            max_patterns = max(self._counts.count(), 1)
        self._fetched = (
            self._ordered_block(self._counts)
            if max_patterns <= FETCHED_PATTERNS
            else None
        )

    @classmethod
    def of_codes(
        cls, df: DataFrame, codes: Mapping[str, Sequence[int]]
    ) -> "PatternTable":
        """Build one-hot patterns from coded questions, treating off-scale codes as missing."""
        positions = [
            position_in(name, scale, len(scale)) for name, scale in codes.items()
        ]
        return cls(df, positions, [len(scale) for scale in codes.values()])

    def draw(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return patterns and counts for initializing a fit, in deterministic order.

        Returns all patterns if they were collected to the driver, or else a count-weighted sample.
        """
        if self._fetched is not None:
            return self._fetched
        uniform = xxhash64(lit(seed), *self._names) / 2.0**64 + 0.5
        ranked_df = self._counts.orderBy(-log(uniform) / col("n"), *self._names)
        return self._ordered_block(ranked_df.limit(_PATTERN_SAMPLE_SIZE))

    def _ordered_block(self, counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sort_keys = [
            ("n", "descending"),
            *((name, "ascending") for name in self._names),
        ]
        return self._to_block(counts_df.toArrow().sort_by(sort_keys))

    def total(self, statistic: Statistic) -> np.ndarray:
        """Sum a statistic over all patterns. The statistic may only use NumPy and its closure."""
        if self._fetched is not None:
            return statistic(*self._fetched)
        to_block = self._to_block
        empty_table = pa.table(
            {name: pa.array([], pa.int64()) for name in [*self._names, "n"]}
        )
        zero = np.zeros(np.shape(statistic(*to_block(empty_table))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = sum(
                (statistic(*to_block(batch)) for batch in batches), zero
            ).ravel()
            yield pa.record_batch({"cell": np.arange(subtotal.size), "value": subtotal})

        partial_sums_df = self._counts.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        cells = sorted(partial_sums_df.groupBy("cell").sum("value").collect())
        return (
            np.array([value for _, value in cells]).reshape(zero.shape)
            if cells
            else zero
        )


def _make_block_reader(sizes: list[int], one_hot: bool) -> Callable:
    def to_block(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        *positions, counts = (column.to_numpy() for column in batch.columns)
        if one_hot:
            positions = [
                np.eye(size + 1, size)[indices]
                for size, indices in zip(sizes, positions)
            ]
        return np.column_stack(positions), counts.astype(float)

    return to_block
