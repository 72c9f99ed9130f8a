"""Fixed-step gradient descent, scoring and built-in fits against NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import api
from quarry.operators import convex, linear
from quarry.plans import classification
from tests.test_metrics import brute_auc


def _frame(spark, rows):
    return spark.createDataFrame(rows, "label01 double, indices array<int>, values array<double>")


def numpy_gd(rows, dim, loss, reg, steps):
    X = np.zeros((len(rows), dim))
    y = np.array([r[0] for r in rows])
    for i, (_, idx, val) in enumerate(rows):
        X[i, idx] = val
    w = np.zeros(dim)
    s = 2 * y - 1
    for t in range(1, steps + 1):
        m = X @ w
        c = np.where(s * m < 1, -s, 0.0) if loss == "svm" else 1 / (1 + np.exp(-m)) - y
        eta = 1 / np.sqrt(t)
        w = (1 - eta * reg) * w - eta * (X.T @ c) / len(rows)
    return w


def test_two_known_steps(spark):
    df = _frame(spark, [(1.0, [0], [2.0]), (0.0, [1], [1.0])])
    (svm1, lr1), _, _ = linear.fit_gd(df, [("svm", 1.0), ("logistic", 0.0)], steps=1)
    assert svm1.weights == pytest.approx([1.0, -0.5])
    assert lr1.weights == pytest.approx([0.5, -0.25])
    (svm2, lr2), feats, n = linear.fit_gd(df, [("svm", 1.0), ("logistic", 0.0)], steps=2)
    assert svm2.weights == pytest.approx([0.292893, -0.5], abs=1e-6)
    assert lr2.weights == pytest.approx([0.690170, -0.404794], abs=1e-6)
    assert list(feats) == [0, 1] and n == 2


def _random_rows(seed, n=120, dim=40):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        k = int(rng.integers(0, 6))
        idx = sorted(rng.choice(dim, size=k, replace=False).tolist())
        val = rng.random(k).round(3).tolist()
        rows.append((float(rng.random() < 0.5), idx, val))
    rows.append((1.0, [], []))  # an example with no entries
    rows.append(rows[0])        # an exact repeat counts twice
    return rows


@pytest.mark.parametrize("direct", [True, False])
def test_gd_matches_numpy(spark, monkeypatch, direct):
    if not direct:
        monkeypatch.setattr(linear, "DIRECT_COLLECT_BYTES", 0)
    rows = _random_rows(5)
    dim = 1 + max(i for r in rows for i in r[1])
    models, feats, n = linear.fit_gd(_frame(spark, rows).repartition(4),
                                     [("svm", 1.0), ("logistic", 0.0), ("svm", 0.01)], steps=7)
    assert n == len(rows)
    assert set(feats) == {i for r in rows for i in r[1]}
    for m, (loss, reg) in zip(models, [("svm", 1.0), ("logistic", 0.0), ("svm", 0.01)]):
        assert m.weights == pytest.approx(numpy_gd(rows, dim, loss, reg, 7), abs=1e-12)


def test_driver_gets_one_gradient_for_all_tasks(spark, monkeypatch):
    size = 100_000
    data = _frame(spark, [(float(k % 2), [k, size - 1], [1.0, 2.0]) for k in range(64)]).repartition(8)
    collect, received = type(data).collect, []
    monkeypatch.setattr(type(data), "collect", lambda frame: received.extend(collect(frame)) or received)
    (gradient,), (terms,), touched = linear.gradient_pass(spark, data, [linear.GDModel("svm", 1.0, np.zeros(size))], size)
    assert sum(len(row["g"]) for row in received) == 8 * size
    assert gradient[:3].tolist() == [1, -1, 1] and gradient[-1] == 0 and terms == 64
    assert touched.tolist() == [*range(64), size - 1]


def test_trace_is_objective_after_each_step(spark):
    rows = _random_rows(8, n=40, dim=10)
    df = _frame(spark, rows)
    models, _, _ = linear.fit_gd(df, [("svm", 1.0)], steps=3, trace_objective=True)
    assert len(models[0].trace) == 3
    w3 = numpy_gd(rows, 1 + max(i for r in rows for i in r[1]), "svm", 1.0, 3)
    assert models[0].trace[-1] == pytest.approx(linear.objective(df, "svm", w3, 1.0), abs=1e-12)


def test_scores_are_margins_and_probabilities(spark):
    w = np.array([0.5, -1.0, 2.0])
    ex = spark.createDataFrame([(1, [0, 2], [1.0, 1.0]), (2, [], []), (3, [1, 7], [2.0, 5.0])],
                               "example_id bigint, indices array<int>, values array<double>")
    margins = {r.example_id: r.score for r in
               linear.score_examples(ex, w, "margin", keep=("example_id",)).collect()}
    assert margins == {1: 2.5, 2: 0.0, 3: -2.0}
    probs = {r.example_id: r.score for r in
             linear.score_examples(ex, w, "probability", keep=("example_id",)).collect()}
    assert probs[2] == pytest.approx(0.5) and probs[1] == pytest.approx(1 / (1 + np.exp(-2.5)))


def test_fits_are_no_worse_than_fixed_steps(spark):
    rows = _random_rows(2, n=200, dim=30)
    df = _frame(spark, rows).cache()
    (svm, lr), _, _ = linear.fit_gd(df, [("svm", 1.0), ("logistic", 0.0)], steps=100)
    w_svm, w_lr = api.train_svm(df, iterations=2000), api.train_logistic(df)
    assert linear.objective(df, "svm", w_svm, 1.0) <= linear.objective(df, "svm", svm.weights, 1.0) + 1e-6
    assert linear.objective(df, "logistic", w_lr, 0.0) <= linear.objective(df, "logistic", lr.weights, 0.0) + 1e-9


def test_bounds_hold_for_folds_and_intercepts(spark):
    rows = [(y, i, v, k % 3) for k, (y, i, v) in enumerate(_random_rows(3, n=90, dim=6))]
    df = spark.createDataFrame(rows, "label01 double, indices array<int>, values array<double>, fold int").coalesce(1).cache()
    settings = [convex.Setting(loss, reg, intercept, fold) for loss in ("svm", "logistic") for reg in (0.01, 1.0)
                for intercept in (False, True) for fold in (1, None)]
    loose, features = convex.fit_linear(df, settings)
    tight, _ = convex.fit_linear(df, settings, relative=0.0, absolute=1e-5)

    def value(fit):
        s, total = fit.setting, 0.0
        used = [r for r in rows if r[3] != s.held_out]
        for y, indices, values, _ in used:
            m = sum(v * fit.weights[i] for i, v in zip(indices, values)) + fit.bias
            total += max(0.0, 1 - (2 * y - 1) * m) if s.loss == "svm" else np.logaddexp(0, m) - y * m
        return total / len(used) + s.reg / 2 * float(fit.weights @ fit.weights)

    assert list(features) == list(range(6))
    for a, b in zip(loose, tight):
        assert b.bound <= 1e-5 and -1e-5 <= value(a) - value(b) <= a.bound + 1e-9 and a.bound <= max(1e-4, 0.0101 * value(a))
        assert a.setting.intercept or a.bias == 0


def test_intercepts_take_few_passes(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(400):
        # The first features occur in most rows, the last ones in few.
        indices = np.flatnonzero(rng.random(60) < 1 / (1 + np.arange(60) / 4))
        values = rng.random(len(indices)) + 0.1
        values /= max(np.linalg.norm(values), 1e-9)
        rows.append((float(values @ np.cos(indices) + 0.3 * rng.normal() > -0.2), indices.tolist(), values.tolist()))
    (fit,), _ = convex.fit_linear(_frame(spark, rows).coalesce(1), [convex.Setting("svm", 0.01, True)], max_passes=50)
    margins = [sum(v * fit.weights[i] for i, v in zip(indices, values)) + fit.bias for _, indices, values in rows]
    loss = np.mean([max(0.0, 1 - (2 * y - 1) * m) for (y, _, _), m in zip(rows, margins)])
    assert fit.bound <= 0.0101 * (loss + 0.01 / 2 * float(fit.weights @ fit.weights))


def test_cross_validation_chooses_by_mean_auc(spark, data_root, scratch_dir):
    path = os.path.join(data_root, "sf0.01")
    rows = classification.cross_validate_classifiers(spark, path, scratch_dir, regs=(0.01, 1.0)).collect()
    assert len(rows) == 8 and all(r.mean_auc is not None and (r.test_auc is None) != r.chosen for r in rows)
    for model in ("SVM", "LR"):
        best, = (r for r in rows if r.model == model and r.chosen)
        assert best.mean_auc == max(r.mean_auc for r in rows if r.model == model)
        fit = spark.read.parquet(os.path.join(scratch_dir, "fits")).where(F.col("fold").isNull()).where(
            (F.col("model") == model) & (F.col("reg") == best.reg) & (F.col("intercept") == best.intercept)).first()
        weights = spark.read.parquet(os.path.join(scratch_dir, "weights")).where(F.col("fit") == fit.fit)
        w = {r.feature: r.weight for r in weights.collect()}
        test = classification.split_examples(spark, path)[1].collect()
        scores = [round(sum(v * w.get(i, 0.0) for i, v in zip(r.indices, r["values"])) + fit.intercept_value, 9) for r in test]
        assert best.test_auc == pytest.approx(brute_auc(scores, [r.label01 for r in test]), abs=2e-3)
