"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers first, and all arithmetic on them is exact, so a code never
depends on the machine, the order of rows or their partitions.  Distances come from matrix
products in float64: integers are split into limbs so small that no product leaves the 53
bits that a float64 holds exactly, and the products are put together again in int64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import saved

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
COMPONENT_BITS = 24  # keeps squared distances of up to 2^12 components in int64


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays that add up to ``values`` when the k-th is multiplied by ``2 ** (k * bits)``."""
    out = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices, exact wherever the result fits int64."""
    bits = (53 - int(left.shape[1]).bit_length()) // 2
    out = np.zeros((len(left), len(right)), np.int64)
    with np.errstate(over="ignore"):
        for i, a in enumerate(_limbs(left, bits)):
            for j, b in enumerate(_limbs(right, bits)):
                if bits * (i + j) < 64:
                    out += (a @ b.T).astype(np.int64) << np.int64(bits * (i + j))
    return out


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest entry, the first of equally near ones, and the squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(points, entries)
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(points)), code] + (points * points).sum(axis=1)


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors are usable, their lengths, and their components as scaled integers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(values)], minlength=len(column)) == 0)
    scaled = np.floor(values[usable[row]] * SCALE)
    if np.abs(scaled).max(initial=0) >= 1 << COMPONENT_BITS:
        raise ValueError(f"vector components must stay below {(1 << COMPONENT_BITS) // SCALE} in absolute value")
    return usable, lengths[usable], scaled.astype(np.int32)


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, label, x``: the vectors as integers, without those that are null or have null or non-finite components."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, lengths, values = _integers(batch.column(column))
            ends = np.concatenate(([0], np.cumsum(lengths)))
            yield pa.record_batch({name: batch.column(name).filter(pa.array(usable)) for name in ("vec_id", "label")}
                                  | {"x": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))})

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.select("vec_id", "label", column).mapInArrow(work, f"vec_id {types['vec_id']}, label {types['label']}, x array<int>")


def _parts(column: pa.Array, shape: tuple[int, int]) -> np.ndarray:
    """The vectors of a batch by part position, row and place within the part."""
    parts, width = shape
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != parts * width).any():
        raise ValueError(f"all vectors must have the {parts * width} components of the first")
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)


def _part_sums(points: DataFrame, books: np.ndarray) -> np.ndarray:
    """For every codebook entry, the sum of the parts that are nearest to it, and their number."""
    parts, entries, width = books.shape
    shared = points.sparkSession.sparkContext.broadcast(books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for k, part in enumerate(_parts(batch.column("x"), (parts, width))):
                code, _ = nearest(part, shared.value[k])
                np.add.at(sums[k], code, np.column_stack((part, np.ones(len(part), np.int64))))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": pa.array(cells), "total": pa.array(sums.reshape(-1)[cells])})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # At most one row for each number in the codebooks, however many vectors there are.
    for cell, total in points.select("x").mapInArrow(work, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    return sums.reshape(parts, entries, width + 1)


def fit_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for each part position of :func:`integer_vectors`, as an array (part, entry, place).

    They start as the parts of the vectors with the smallest ids, and each round moves every
    entry to the mean, rounded down, of the parts nearest to it.  An entry that no part is
    nearest to stays.  With fewer vectors than ``entries``, each of them is an entry.
    """
    first = [row["x"] for row in points.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts or not first[0]:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = _parts(pa.array(first, pa.list_(pa.int32())), (parts, len(first[0]) // parts))
    for _ in range(rounds):
        sums = _part_sums(points, books)
        number = sums[:, :, -1:]
        books = np.where(number > 0, sums[:, :, :-1] // np.maximum(number, 1), books)
    return books


def encode(points: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part, and the squared distance to what they stand for."""
    parts, _, width = books.shape
    shared = points.sparkSession.sparkContext.broadcast(books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = zip(*(nearest(part, book) for part, book in zip(_parts(batch.column("x"), (parts, width)), shared.value)))
            digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"),
                "label": batch.column("label"),
                "code": pa.array([digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)], pa.string()),
                "error": pa.array(np.sum(errors, axis=0)),
            })

    types = {field.name: field.dataType.simpleString() for field in points.schema}
    return points.mapInArrow(work, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, ``label`` and the vector ``column``), and their codebooks.

    The codes have ``vec_id, label, code, error, label_error``; the last is the error of all
    vectors with the same label, null being one.  Vectors that are null or have null or
    non-finite components are left out.  Repeated rows count each time.  No vectors give
    no codes.  Vectors of unequal lengths, or with components of 16,384 or more, raise an error.
    """
    points = saved(integer_vectors(vectors, column))
    books = fit_codebooks(points)
    codes = saved(encode(points, books))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), books
