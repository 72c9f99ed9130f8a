"""Vector codes against whole-number arithmetic in plain Python and numpy."""

import hashlib
import math
import os
import struct

import numpy as np
import pytest

from quarry.llm import queries, vector_codes


def _expected(rows, parts=4, entries=256, rounds=4):
    """``rows`` are (vec_id, label, vector); returns codes by id and the digest of the codebooks."""
    kept = sorted((i, label, [math.floor(1024 * x) for x in vector]) for i, label, vector in rows
                  if vector is not None and all(x is not None and math.isfinite(x) for x in vector))
    points = np.array([v for *_, v in kept], np.int64).reshape(len(kept), parts, -1).transpose(1, 0, 2)
    codes, errors, books = [], 0, []
    for part in points:
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if turn < rounds:
                for k in np.unique(code):
                    book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        codes.append(code)
        errors = errors + distance.min(axis=1)
        books.append(book)
    by_label = {}
    for (_, label, _), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + int(error)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k]), by_label[label]) for k, (i, label, _) in enumerate(kept)}, \
        hashlib.sha256(text.encode()).hexdigest()


def test_products_are_exact():
    rng = np.random.default_rng(5)
    for bits, width in ((8, 3), (24, 16), (29, 16), (31, 1)):
        a, b = (rng.integers(-(1 << bits), 1 << bits, (7, width)) for _ in range(2))
        assert vector_codes.exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_first_of_equally_near_entries():
    points = np.array([[0, 0], [5, 5]])
    code, distance = vector_codes.nearest(points, np.array([[3, 4], [4, 3], [0, 5], [3, 4]]))
    assert code.tolist() == [0, 0] and distance.tolist() == [25, 5]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [0.5, -0.25, 1.0, 2.0]), (2, None, [0.5, -0.25, 1.0, 2.0]), (3, None, [-0.0001, 0.0, 9000.0, -9000.0]), (4, 0, None),
            (5, 1, [nan, 0.0, 0.0, 0.0]), (6, 1, [0.0, None, 0.0, 0.0]), (7, 1, [0.0, 0.0, -inf, 0.0]), (8, 1, [0.1, 0.1, 0.1, 0.1])]
    rows = [(i, label, v and [None if x is None else struct.unpack("f", struct.pack("f", x))[0] for x in v]) for i, label, v in rows]
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, label int, embedding array<float>, x string")
    codes, books = vector_codes.compress_vectors(vectors)
    expected = _expected(rows)
    assert ({r.vec_id: (r.code, r.error, r.label_error) for r in codes.collect()}, vector_codes.digest(books)) == expected
    assert vector_codes.compress_vectors(vectors.where("embedding is null"))[0].collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_codes_of_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(path, "embeddings.parquet")).select("vec_id", "label", "embedding").collect()
    codes, digest = _expected(rows)
    found = queries.vector_code_table(spark, path).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == codes
    assert {r.codebooks_sha256 for r in found} == {digest}
