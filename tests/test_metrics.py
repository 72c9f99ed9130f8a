"""Exact and binned AUC and both RMSE conventions against brute force."""

import math

import numpy as np
import pytest

from quarry.operators.metrics import (
    binned_auc,
    exact_auc,
    joined_rmse_report,
    ranking_report,
    rmse_report,
)
from quarry.plans.recommendation import top_items_precision_at_k


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _scored(spark, rows, group=False):
    schema = "g int, score double, label double" if group else "score double, label double"
    return spark.createDataFrame(rows, schema)


def test_auc_with_a_tie(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.3, 1.0), (0.1, 0.0)]
    r = exact_auc(_scored(spark, rows)).collect()[0]
    assert (r.n_rows, r.n_positive) == (5, 3)
    assert r.auc == pytest.approx(0.75)


def test_auc_is_null_for_one_class_and_empty(spark):
    assert exact_auc(_scored(spark, [(0.1, 1.0), (0.2, 1.0)])).collect()[0].auc is None
    empty = exact_auc(_scored(spark, [])).collect()
    assert len(empty) == 1 and empty[0].auc is None and empty[0].n_rows == 0


@pytest.mark.parametrize("num_ranges", [1, 3, 8])
def test_grouped_auc_matches_brute_force_across_ranges(spark, num_ranges):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(4):
        n = 60 + 40 * g
        # Coarse scores force many ties; group 3 is one class only.
        scores = np.round(rng.normal(size=n), 1)
        labels = (rng.random(n) < (0.0 if g == 3 else 0.5)).astype(float)
        rows += [(g, float(s), float(y)) for s, y in zip(scores, labels)]
    got = {r.g: r.auc for r in exact_auc(_scored(spark, rows, True), by=("g",),
                                         num_ranges=num_ranges).collect()}
    for g in range(4):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        want = brute_auc([s for s, _ in sub], [y for _, y in sub])
        assert (got[g] is None) == (want is None)
        if want is not None:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_unchanged_by_increasing_transform(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < s).astype(float)
    a = exact_auc(_scored(spark, [(float(a), float(b)) for a, b in zip(s, y)])).collect()[0].auc
    b = exact_auc(_scored(spark, [(float(math.exp(3 * a)), float(b)) for a, b in zip(s, y)])).collect()[0].auc
    assert a == pytest.approx(b, abs=1e-12)


def test_binned_auc_is_close(spark):
    rng = np.random.default_rng(11)
    s = rng.normal(size=5000)
    y = (rng.random(5000) < 1 / (1 + np.exp(-2 * s))).astype(float)
    df = _scored(spark, [(float(a), float(b)) for a, b in zip(s, y)])
    exact = exact_auc(df).collect()[0].auc
    approx = binned_auc(df, num_bins=1000).collect()[0]
    assert approx.n_rows == 5000
    assert abs(approx.auc - exact) < 0.002


def test_rmse_with_a_duplicate_and_an_unseen_user(spark):
    # Predictions for (1, 10) and (2, 20) are 3; user 9 has no factor.
    test = spark.createDataFrame([(1, 10, 4.0), (1, 10, 2.0), (2, 20, 4.0), (9, 10, 3.0)],
                                 "user_id int, item_id int, rating double")
    preds = spark.createDataFrame([(1, 10, 4.0, 3.0), (1, 10, 2.0, 3.0), (2, 20, 4.0, 3.0)],
                                  "user_id int, item_id int, rating double, prediction double")
    matched = rmse_report(test, preds).collect()[0]
    assert (matched.n_test, matched.n_scored) == (4, 3)
    assert matched.rmse == pytest.approx(1.0)
    joined = joined_rmse_report(test, preds).collect()[0]
    assert (joined.n_test, joined.n_terms) == (4, 5)
    assert joined.rmse == pytest.approx(1.118034, abs=1e-6)


def test_rmse_is_null_when_nothing_scored(spark):
    test = spark.createDataFrame([(9, 10, 3.0)], "user_id int, item_id int, rating double")
    preds = spark.createDataFrame([], "user_id int, item_id int, rating double, prediction double")
    assert rmse_report(test, preds).collect()[0].rmse is None
    assert joined_rmse_report(test, preds).collect()[0].rmse is None


def test_ranking_report_hand_worked(spark):
    top = spark.createDataFrame(
        [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 10, 1), (2, 13, 2), (3, 14, 1), (3, 15, 2)],
        "user_id int, item_id int, rank int")
    # User 1 likes 10 twice and 12 (ranked beyond k); user 4 has no list; user 3 likes nothing.
    liked = spark.createDataFrame([(1, 10), (1, 10), (1, 12), (2, 13), (2, 16), (2, 17), (4, 10)],
                                  "user_id int, item_id int")
    r = ranking_report(top, liked, 2).collect()[0]
    assert (r.k, r.n_users, r.n_hits) == (2, 2, 2)
    assert abs(r.precision_at_k - 0.5) < 1e-12
    assert abs(r.recall_at_k - (0.5 + 1 / 3) / 2) < 1e-12


def test_top_items_precision_at_k_runs_on_small_tables(spark, sf001, scratch_dir):
    r = top_items_precision_at_k(spark, sf001, out_dir=scratch_dir).collect()[0]
    assert r.k == 10 and r.n_users > 0 and 0 <= r.n_hits <= 10 * r.n_users
    assert 0.0 <= r.precision_at_k <= 1.0 and 0.0 <= r.recall_at_k <= 1.0
