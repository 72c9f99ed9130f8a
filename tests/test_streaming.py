"""Streaming jobs: exactly-once across restarts and agreement with batch results."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.streaming import jobs, sinks

RATING_SCHEMA = "user_id int, item_id int, rating double, rated_at timestamp, loaded_at timestamp"


def _write_file(spark, rows, schema, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(),
                   os.path.join(folder, f"{name}.parquet"))


def _ts(day, hour=0):
    return dt.datetime(2005, 1, day, hour)


def _rating_batches():
    # Made-up rows: a late row, a NaN and a null rating, an exact repeat, a re-rating.
    first = [(1, 10, 4.0, _ts(1), _ts(1, 1)), (1, 10, 4.0, _ts(1), _ts(1, 1)),
             (2, 10, float("nan"), _ts(1), _ts(1, 2)), (2, 11, None, None, _ts(1, 3))]
    second = [(1, 10, 2.0, _ts(3), _ts(3, 1)), (3, 12, 5.0, None, _ts(3, 2)),
              (3, 12, 1.0, None, _ts(3, 5))]
    third = [(4, 10, 3.0, _ts(2), _ts(9)), (1, 10, 5.0, _ts(2), _ts(9, 1))]
    return [first, second, third]


def test_rating_lines_ingest_resumes_exactly_once(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    schema = "line_id bigint, path string, line_no bigint, value string"
    _write_file(spark, [(1, "a", 1, "1::10::4::100"), (2, "a", 2, "x::1::2")], schema, src, "p1")
    lines = sinks.stream_table(spark, src, max_files_per_trigger=1)
    jobs.run_rating_lines_ingest(lines, out, ck)
    # A restart with the same checkpoint and a new file only processes the new file.
    _write_file(spark, [(3, "b", 1, "2::10::3.5::200"), (4, "b", 2, "")], schema, src, "p2")
    jobs.run_rating_lines_ingest(sinks.stream_table(spark, src, max_files_per_trigger=1), out, ck)
    jobs.run_rating_lines_ingest(sinks.stream_table(spark, src, max_files_per_trigger=1), out, ck)
    table = sinks.read_batches(spark, os.path.join(out, "ratings"), jobs.RATINGS_TABLE_SCHEMA)
    assert sorted(r.line_id for r in table.collect()) == [1, 3]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r.line_id, r.status) for r in quarantine) == [(2, "bad_id"), (4, "blank")]


def test_replayed_batch_replaces_its_output(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_batch(df, table, 0)
    sinks.write_batch(df, table, 0)
    assert sinks.read_batches(spark, table, df.schema).count() == 2


def test_stream_profile_matches_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    for i, rows in enumerate(_rating_batches()):
        _write_file(spark, rows, RATING_SCHEMA, src, f"p{i}")
    out = os.path.join(scratch_dir, "out")
    jobs.run_profile(sinks.stream_table(spark, src, max_files_per_trigger=1), out,
                     os.path.join(scratch_dir, "ck"))
    n = spark.read.parquet(os.path.join(out, "counts")).agg(F.sum("n")).collect()[0][0]
    users = spark.read.parquet(os.path.join(out, "users")).count()
    items = spark.read.parquet(os.path.join(out, "items")).count()
    assert (n, users, items) == (7, 3, 2)


def test_online_svm_takes_one_step_per_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    schema = "example_id bigint, label double, indices array<int>, values array<double>"
    _write_file(spark, [(1, 1.0, [0], [2.0]), (2, -1.0, [1], [1.0])], schema, src, "p0")
    _write_file(spark, [(3, 1.0, [0], [2.0]), (4, -1.0, [1], [1.0]), (5, None, [0], [9.0])],
                schema, src, "p1")
    out = os.path.join(scratch_dir, "out")
    jobs.run_online_svm(sinks.stream_table(spark, src, max_files_per_trigger=1), out,
                        os.path.join(scratch_dir, "ck"), dim=2)
    last = sinks.batch_ids(spark, os.path.join(out, "weights"))[-1]
    w = {r.feature: r.weight for r in
         spark.read.parquet(os.path.join(out, "weights", f"batch={last}")).collect()}
    assert w[0] == pytest.approx(0.292893, abs=1e-6) and w[1] == pytest.approx(-0.5)
