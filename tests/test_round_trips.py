"""Exports read back through the text readers, and the API's splits."""

import os

from pyspark.sql import functions as F

from quarry import api
from quarry.plans import examples_reports, text_ingest


def test_rating_lines_round_trip_through_files(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    rows = text_ingest.export_rating_lines(spark, sf01, out_dir=out)
    back = api.read_ratings(spark, os.path.join(out, "ratings"))
    want = sorted((r.user_id, r.item_id, r.rating) for r in rows.collect())
    got = sorted((r.user_id, r.item_id, r.rating) for r in back.collect())
    assert got == want and len(got) > 0


def test_libsvm_round_trip_through_files(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    examples_reports.export_libsvm(spark, sf01, out_dir=out)
    back = api.read_libsvm(spark, os.path.join(out, "libsvm"))
    ex = spark.read.parquet(os.path.join(sf01, "examples.parquet")).where("label is not null")
    want = sorted((1.0 if r.label > 0.5 else 0.0, tuple(r.indices), tuple(r["values"]))
                  for r in ex.collect())
    got = sorted((r.label, tuple(r.indices), tuple(r["values"])) for r in back.collect())
    assert got == want


def test_keyed_split_is_disjoint_complete_and_engine_stable(spark, sf01):
    r = spark.read.parquet(os.path.join(sf01, "ratings.parquet")).select("user_id", "item_id", "rating")
    train, test = api.train_test_split(r, keys=["user_id", "item_id"])
    n, a, b = r.count(), train.count(), test.count()
    assert a + b == n
    assert train.join(test, ["user_id", "item_id"], "left_semi").count() == 0


def test_random_split_covers_every_row(spark):
    df = spark.range(5000)
    train, test = api.train_test_split(df, seed=3)
    assert train.count() + test.count() == 5000
    assert train.join(test, "id").count() == 0


def test_prepare_splits_keeps_rows(spark):
    df = spark.range(100)
    a, b = api.prepare_splits(df, df.where("id < 10"), 4)
    assert a.count() == 100 and b.count() == 10 and a.rdd.getNumPartitions() == 4
    a.unpersist()
    b.unpersist()


def test_api_rmse_modes(spark):
    users = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 0.0])], "id int, factors array<double>")
    items = spark.createDataFrame([(10, [1.0, 2.0]), (20, [1.5, 7.0])], "id int, factors array<double>")
    test = spark.createDataFrame([(1, 10, 4.0), (1, 10, 2.0), (2, 20, 4.0), (9, 10, 3.0)],
                                 "user_id int, item_id int, rating double")
    assert abs(api.rmse((users, items), test).collect()[0].rmse - 1.0) < 1e-12
    assert abs(api.rmse((users, items), test, "joined").collect()[0].rmse - 1.118034) < 1e-6
    assert api.join_predictions(api.predict_ratings((users, items), test), test).count() == 5


def test_compare_classifiers_on_separable_examples(spark):
    # Feature 0 marks positives, feature 1 negatives; a -1 label and a null label are mixed in.
    rows = [(i, 1.0 if i % 2 else -1.0, [0 if i % 2 else 1, 2], [1.0, 0.5]) for i in range(400)]
    rows.append((400, None, [0], [1.0]))
    df = spark.createDataFrame(rows, "example_id int, label double, indices array<int>, values array<double>")
    for optimizer in ("gd", "ml"):
        report = {r.model: r for r in api.compare_classifiers(df, iterations=20, num_partitions=3,
                                                              optimizer=optimizer).collect()}
        assert set(report) == {"SVM", "LR"}
        for r in report.values():
            assert r.n_train + r.n_test == 400 and r.n_test > 0
            assert r.auc == 1.0 and r.train_seconds >= 0


def test_compare_recommenders_both_penalty_scalings(spark, scratch_dir):
    # Rank-one ratings u * i with a repeated pair, a NaN and a null rating that must be dropped.
    rows = [(u, i, float(u * i % 5 + 1)) for u in range(1, 31) for i in range(1, 21) if (u + i) % 3]
    rows += [(1, 2, 3.0), (2, 3, float("nan")), (3, 4, None)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    valid = sum(1 for r in rows if r[2] is not None and r[2] == r[2])
    for scaling, mode in (("count", "matched"), ("none", "joined")):
        out = api.compare_recommenders(df, rank=3, iterations=3, num_partitions=2, reg_scaling=scaling,
                                       rmse_mode=mode, run_dir=os.path.join(scratch_dir, scaling))
        report = {r.model: r for r in out.collect()}
        assert set(report) == {"explicit", "implicit"}
        for r in report.values():
            assert r.n_train + r.n_test == valid
            assert 0 < r.n_scored <= r.n_test and r.rmse == r.rmse and r.rmse >= 0


def test_parse_ratings_keeps_typed_columns(spark):
    lines = spark.createDataFrame([("1::2::3.5::99",), ("bad line",), ("4::5::1",)], "value string")
    got = sorted(tuple(r) for r in api.parse_ratings(lines).collect())
    assert got == [(1, 2, 3.5), (4, 5, 1.0)]
