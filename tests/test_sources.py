"""Line validation, parsing and text round trips on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.formatting import _shortest
from quarry.sources import libsvm, rating_lines
from quarry.sources.writers import libsvm_text


def _lines(spark, values):
    rows = [(i + 1, "f.dat", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, value string")


RATING_CASES = [
    ("1::10::4.5::999", "ok"),
    ("2::10::3", "ok"),
    ("1::2::NaN", "nan_rating"),
    ("1::2::Infinity::5", "nan_rating"),
    ("1::10", "too_few_fields"),
    ("1::10::", "too_few_fields"),
    ("x::1::2", "bad_id"),
    ("", "blank"),
    ("   \t", "blank"),
    ("3000000000::1::2", "bad_id"),
    ("-5::1::2", "ok"),
    (" 1::2::3", "bad_id"),
    ("1::2:: 3.5\r", "ok"),
    ("1::2::4,5::7", "bad_rating"),
    ("1::2::::7", "bad_rating"),
    ("1:2:3:4", "too_few_fields"),
    ("1::2::3::4::extra", "ok"),
    ("1::2::1e3", "ok"),
    ("user::item::rating::time", "bad_id"),
]


def test_rating_line_statuses(spark):
    df = rating_lines.validate_rating_lines(_lines(spark, [v for v, _ in RATING_CASES]))
    got = {r["line_id"]: r["status"] for r in df.collect()}
    for i, (value, status) in enumerate(RATING_CASES):
        assert got[i + 1] == status, value


def test_parse_rating_lines_keeps_only_ok_and_exact_values(spark):
    df = rating_lines.parse_rating_lines(_lines(spark, ["1::10::4.5::999", "2::10::3", "1::10", "-1::7::-1"]))
    rows = sorted((r.user_id, r.item_id, r.rating) for r in df.collect())
    assert rows == [(-1, 7, -1.0), (1, 10, 4.5), (2, 10, 3.0)]


def test_rated_at_is_epoch_seconds_or_null(spark):
    lines = _lines(spark, ["1::2::3::86400", "1::2::3", "1::2::3::abc", "1::2::3:: 60 \r"])
    typed = rating_lines.typed_columns(F.col("value"))
    rows = lines.select("line_id", F.unix_seconds(typed["rated_at"]).alias("t")).collect()
    assert {r.line_id: r.t for r in rows} == {1: 86400, 2: None, 3: None, 4: 60}


LIBSVM_CASES = [
    ("+1 1:0.5 3:2", "ok", 2),
    ("-1 2:1.5", "ok", 1),
    ("0 4:1", "ok", 1),
    ("2", "ok", 0),
    ("", "skipped", None),
    ("# c", "skipped", None),
    ("1 0:1", "index_zero", None),
    ("1 3:1 2:1", "unsorted", None),
    ("1 3:1 3:2", "unsorted", None),
    ("1 12:", "bad_token", None),
    ("1 2:nan", "bad_token", None),
    ("1 2:NaN", "ok", 1),
    ("1:0.5 2:0.25", "bad_label", None),
    ("+1.0\t1:1\t2:2  ", "ok", 2),
    ("abc 1:1", "bad_label", None),
]


def test_libsvm_statuses(spark):
    df = libsvm.validate_libsvm_lines(_lines(spark, [v for v, _, _ in LIBSVM_CASES]))
    got = {r["line_id"]: (r["status"], r["n_entries"]) for r in df.collect()}
    for i, (value, status, n) in enumerate(LIBSVM_CASES):
        assert got[i + 1] == (status, n), value


def test_parse_libsvm_known_answers(spark):
    df = libsvm.parse_libsvm_lines(_lines(spark, ["+1 1:0.5 3:2", "-1 2:1.5", "0 4:1", "2", "# c"]))
    rows = {r.line_id: (r.label, list(r.indices), list(r.values)) for r in df.collect()}
    assert rows == {1: (1.0, [0, 2], [0.5, 2.0]), 2: (0.0, [1], [1.5]),
                    3: (0.0, [3], [1.0]), 4: (1.0, [], [])}
    dim = libsvm.libsvm_dimension(libsvm.validate_libsvm_lines(
        _lines(spark, ["+1 1:0.5 3:2", "-1 2:1.5", "0 4:1", "2"]))).collect()[0]
    assert (dim.num_features, dim.n_examples, dim.n_entries) == (4, 4, 4)


@pytest.mark.parametrize("x, text", [(4.0, "4"), (4.5, "4.5"), (-1.0, "-1"), (0.1, "0.1"),
                                     (1e-7, "1e-07"), (float("nan"), "NaN"),
                                     (0.048766, "0.048766"), (1 / 3, "0.3333333333333333")])
def test_shortest_decimal(x, text):
    assert _shortest(x) == text
    assert float(text) == x or x != x


def test_libsvm_export_round_trip(spark):
    # Odd values made up for the test: tiny, many-digit, NaN and an empty row.
    rows = [(1, 1.0, [0, 5, 47235], [0.25, 1 / 3, 1e-7]), (2, -1.0, [], []),
            (3, 0.0, [2], [float("nan")])]
    ex = spark.createDataFrame(rows, "example_id bigint, label double, indices array<int>, values array<double>")
    lines = ex.select("example_id", libsvm_text(F.col("label"), F.col("indices"), F.col("values")).alias("value"))
    back = libsvm.parse_libsvm_lines(lines.withColumnRenamed("example_id", "line_id"))
    got = {r.line_id: (r.label, list(r.indices), list(r.values)) for r in back.collect()}
    assert got[1] == (1.0, [0, 5, 47235], [0.25, 1 / 3, 1e-7])
    assert got[2] == (0.0, [], [])
    assert got[3][0] == 0.0 and got[3][1] == [2] and got[3][2][0] != got[3][2][0]
