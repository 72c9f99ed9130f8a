"""Probabilities from the raw scores of a classifier, by isotonic regression.

The scores are cut into steps whose share of positive rows rises from one to the next.
Steps are first pooled inside ranges of scores, and what is left of all ranges once more.
Shares that rise and differ need ever larger steps, so ``n`` rows leave at most some
``n ** (2 / 3)`` steps of a range for that last pass, and far fewer where scores are noisy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP = ("score_from", "score_to", "n_rows", "n_positive")
_SCHEMA = "step int, score_from double, score_to double, n_rows long, n_positive long"


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbours, in order of score, until the share of positives rises with every step."""
    steps: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for low, high, rows, positive in zip(*(batch.column(name).to_pylist() for name in _STEP)):
            while steps and steps[-1][3] * rows >= positive * steps[-1][2]:
                low, _, more_rows, more_positive = steps.pop()
                rows, positive = rows + more_rows, positive + more_positive
            steps.append((low, high, rows, positive))
    if steps:
        columns = [range(1, len(steps) + 1), *zip(*steps)]
        kinds = (pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["step", *_STEP])


def calibration_steps(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``step, score_from, score_to, n_rows, n_positive, probability``, one row per probability.

    Of all probabilities that never fall as the score rises, these have the least squared
    error against the 0/1 ``label``.  No rows give no steps.
    """
    counts = scored.groupBy(F.col(score).alias("score_from")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum((F.col(label) == 1.0).cast("long")).alias("n_positive"))
    ranges = counts.withColumn("score_to", F.col("score_from")).repartitionByRange("score_from")
    pooled = ranges.sortWithinPartitions("score_from").mapInArrow(_pool, _SCHEMA)
    steps = pooled.repartition(1).sortWithinPartitions("score_from").mapInArrow(_pool, _SCHEMA)
    return steps.withColumn("probability", F.col("n_positive") / F.col("n_rows"))
