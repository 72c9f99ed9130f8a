"""Array views of text columns, so that tasks handle whole Arrow batches at once.

Words are maximal runs of bytes other than ASCII white space
(``[\\x20\\x09-\\x0D]``).  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20_011)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def map_slices(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
    text: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to runs of rows that hold about ``max_bytes`` of text each.

    A task's memory so follows the slice and the longest single text, not the
    number of rows in an Arrow batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, max_bytes):
                out = work(part)
                if out is not None and out.num_rows:
                    yield out

    return frame.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset at which each of them starts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first index among them."""
    if not data.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    letter = ~is_space(data)
    cut = np.zeros(data.size + 1, bool)  # a text begins or ends before this byte
    cut[offsets] = True
    before = np.concatenate(([False], letter[:-1]))
    after = np.concatenate((letter[1:], [False]))
    starts = np.flatnonzero(letter & (~before | cut[:-1]))
    ends = np.flatnonzero(letter & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones share no bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    lengths = ends - starts
    if not lengths.size:
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    inside = data[place + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE_CODES[inside] * powers(int(lengths.max()))[place], first))


def run_starts(first: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``size`` words in a text, and each text's first run.

    ``first`` holds each text's first index among the words.  With ``short``, a
    text of fewer words, but at least one, is a run as well.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1) if short else 0)
    at = np.concatenate(([0], np.cumsum(runs)))
    return np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs), at


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each start on; those at or past ``ends`` count as blank."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(size if len(starts) else 0):
        here = words[np.minimum(starts + k, len(words) - 1)]
        out = out * _BASE + np.where(starts + k < ends, here, np.uint64(k))
    return mix(out)
