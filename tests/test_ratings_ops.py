"""Splits, approximate aggregates and reports: properties and error bounds."""

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import approx
from quarry.operators import ratings as ops
from quarry.plans import ratings_reports


def test_keyed_split_ignores_partitioning(spark, sf01):
    r = spark.read.parquet(os.path.join(sf01, "ratings.parquet"))
    a = ops.keyed_split_ratings(r.repartition(3)).groupBy("split").count().collect()
    b = ops.keyed_split_ratings(r.repartition(11, "item_id")).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    # Repeated pairs always share a split.
    per_pair = ops.keyed_split_ratings(r).groupBy("user_id", "item_id").agg(
        F.countDistinct("split").alias("n"))
    assert per_pair.where("n > 1").count() == 0


def test_random_split_puts_each_row_in_one_part(spark):
    df = spark.range(20000).withColumnRenamed("id", "user_id")
    split = ops.random_split(df).cache()
    assert split.count() == 20000
    assert split.select("user_id").distinct().count() == 20000
    share = split.where("split = 'train'").count() / 20000
    assert 0.79 <= share <= 0.81


def test_split_sizes_report_empty_splits(spark):
    df = spark.createDataFrame([(1, 2, 3.0, "train")], "user_id int, item_id int, rating double, split string")
    got = {r.split: (r.n_rows, r.n_users, r.n_items) for r in ops.split_sizes_ratings(df).collect()}
    assert got == {"train": (1, 1, 1), "test": (0, 0, 0)}


def test_misra_gries_bounds_on_a_skewed_table(spark):
    rng = np.random.default_rng(1)
    # One item holds a third of the rows; the rest spread over many items.
    items = np.concatenate([np.full(30000, 7), rng.integers(100, 5000, size=60000),
                            np.full(1500, 8), np.full(950, 9)])
    rng.shuffle(items)
    df = spark.createDataFrame([(int(i),) for i in items], "item_id int").repartition(6)
    n = len(items)
    got = {r.item_id: r.n_rows for r in approx.approx_hot_items(df, 0.01, 0.0005).collect()}
    true = dict(zip(*np.unique(items, return_counts=True)))
    for item, c in true.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true[item]) <= 0.001 * n


def test_approx_profile_is_within_bounds(spark, sf01):
    exact = ratings_reports.profile_ratings(spark, sf01).collect()[0]
    est = ratings_reports.approx_profile_ratings(spark, sf01).collect()[0]
    assert est.n_ratings == exact.n_ratings
    assert abs(est.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(est.n_items - exact.n_items) <= 0.05 * exact.n_items


def test_approx_quantiles_and_medians_are_data_values(spark, sf01):
    r = spark.read.parquet(os.path.join(sf01, "ratings.parquet"))
    counts = sorted(x.n for x in r.where(ops.valid_rating()).groupBy("user_id")
                    .agg(F.count("*").alias("n")).collect())
    U = len(counts)
    for row in approx.approx_user_activity_quantiles(r).collect():
        positions = [i for i, c in enumerate(counts) if c == row.value]
        assert positions and min(abs(p - row.q * U) for p in positions + [positions[-1] + 1]) <= 0.001 * U + 1
    med = approx.approx_item_median_rating(r).where("item_id = 603").collect()[0]
    vals = sorted(x.rating for x in r.where("item_id = 603").where(ops.valid_rating()).collect())
    assert med.n_ratings == len(vals) and med.median_rating in vals


def test_data_quality_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    q = ratings_reports.ratings_data_quality(spark, odd).collect()[0]
    hist = ratings_reports.rating_value_histogram(spark, odd).collect()
    assert sum(h.n_rows for h in hist) == q.n_rows
    assert sum(h.n_rows for h in hist if h.rating is None) == q.n_null_rating
    assert sum(h.n_rows for h in hist if h.is_nan) == q.n_nan_rating


def test_approx_distinct_pairs_is_within_bounds(spark, sf01, data_root):
    for d in (sf01, os.path.join(data_root, "odd")):
        r = spark.read.parquet(os.path.join(d, "ratings.parquet"))
        exact = r.select("user_id", "item_id").distinct().count()
        est = approx.approx_distinct_pairs(r).collect()[0]
        assert est.n_rows == r.count()
        assert abs(est.n_pairs - exact) <= 0.03 * exact


def test_pair_code_is_one_to_one_with_nulls(spark):
    # made-up ids at the edges of the 32-bit range, with nulls and repeats
    rows = [(-1, 5), (5, -1), (2147483647, -2147483648), (-2147483648, 2147483647),
            (0, 0), (0, 0), (None, 5), (5, None), (None, None), (None, None), (1, 2)]
    df = spark.createDataFrame(rows, "user_id int, item_id int")
    codes = df.where("user_id is not null and item_id is not null").select(
        approx.pair_code(F.col("user_id"), F.col("item_id")).alias("c"))
    assert codes.distinct().count() == 6
    assert approx.approx_distinct_pairs(df).collect()[0].n_pairs == 9
