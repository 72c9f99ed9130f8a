"""Linear classification jobs: fixed-step and any-solver training, scoring, AUC.

Training rows are the 'train' rows of the keyed example split (labels mapped
to 0/1, exact repeats and copies each counted); held-out rows are its 'test'
rows.  Model weights are written as ``(feature, weight)`` tables under the
run folder; reports are small DataFrames.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import storage
from quarry.functions.hashing import keyed_uniform
from quarry.operators import convex, linear
from quarry.operators.calibration import calibration_steps
from quarry.operators.examples import keyed_split_examples
from quarry.operators.metrics import auc_gap, binned_auc, exact_auc, threshold_curve
from quarry.operators.ratings import keyed_split
from quarry.plans.common import run_dir, stopwatch, tables, write_parquet
from quarry.plans.text_ingest import load_libsvm_text
from quarry.sources import libsvm

SVM_REG = 1.0
LOGISTIC_REG = 0.0
STEPS = 100
SCORE_DECIMALS = 9


def split_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the keyed example split with label01, indices, values."""
    split = keyed_split_examples(tables(spark, data_dir, "examples")[0])
    cols = ["example_id", "label01", "indices", "values"]
    return (split.where(F.col("split") == "train").select(*cols),
            split.where(F.col("split") == "test").select(*cols))


def _weights_table(spark, weights: np.ndarray, features: np.ndarray, path: str) -> DataFrame:
    return write_parquet(linear.weights_frame(spark, weights, features), path)


def _fit_one_gd(spark, data_dir, loss, reg, out_dir, name):
    train, _ = split_examples(spark, data_dir)
    (model,), features, _ = linear.fit_gd(train, [(loss, reg)], steps=STEPS)
    path = os.path.join(run_dir(spark, name, out_dir), "weights")
    return _weights_table(spark, model.weights, features, path)


def train_svm_gd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM weights after 100 fixed steps, penalty 1 (written and returned)."""
    return _fit_one_gd(spark, data_dir, linear.SVM, SVM_REG, out_dir, "train-svm-gd")


def train_logistic_gd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpenalized logistic regression weights after 100 fixed steps."""
    return _fit_one_gd(spark, data_dir, linear.LOGISTIC, LOGISTIC_REG, out_dir, "train-logistic-gd")


def _scored_gd(spark, data_dir, loss, reg):
    train, test = split_examples(spark, data_dir)
    (model,), _, _ = linear.fit_gd(train, [(loss, reg)], steps=STEPS)
    kind = "margin" if loss == linear.SVM else "probability"
    return linear.score_examples(test, model.weights, kind, keep=("example_id", "label01"))


def score_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the fixed-step SVM as raw margins."""
    return _scored_gd(spark, data_dir, linear.SVM, SVM_REG)


def score_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the fixed-step logistic model as probabilities."""
    return _scored_gd(spark, data_dir, linear.LOGISTIC, LOGISTIC_REG)


def rounded_auc(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact AUC of ``score`` rounded to 9 decimals against ``label01``."""
    rows = scored.select(*by, F.round("score", SCORE_DECIMALS).alias("score"),
                         F.col("label01").alias("label"))
    return exact_auc(rows, "score", "label", by=by).withColumnRenamed("n_rows", "n_test")


def auc_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out exact AUC of the fixed-step SVM."""
    return rounded_auc(score_svm_gd(spark, data_dir))


def auc_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out exact AUC of the fixed-step logistic regression."""
    return rounded_auc(score_logistic_gd(spark, data_dir))


def svm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the fixed-step SVM for every threshold on its held-out scores."""
    scored = score_svm_gd(spark, data_dir)
    return threshold_curve(scored.select(F.round("score", SCORE_DECIMALS).alias("score"), F.col("label01").alias("label")))


def calibrate_svm_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of the positive class for every range of the fixed-step SVM's held-out scores, written and returned."""
    scored = score_svm_gd(spark, data_dir).select(F.round("score", SCORE_DECIMALS).alias("score"), F.col("label01").alias("label"))
    return write_parquet(calibration_steps(scored), os.path.join(run_dir(spark, "calibrate-svm-scores", out_dir), "calibration"))


def auc_gap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC gap of the fixed-step SVM and logistic regression, with its standard error.

    Both models train in the same passes and score the same rows side by side.
    """
    train, test = split_examples(spark, data_dir)
    (svm, logistic), _, _ = linear.fit_gd(train, [(linear.SVM, SVM_REG), (linear.LOGISTIC, LOGISTIC_REG)], steps=STEPS)
    scored = linear.score_models(test, {"svm": (svm.weights, "margin"), "logistic": (logistic.weights, "probability")}, ("label01",))
    rounded = scored.select(F.col("label01").alias("label"), *(F.round(m, SCORE_DECIMALS).alias(m) for m in ("svm", "logistic")))
    return auc_gap(rounded, "svm", "logistic").select(
        "n_positive", "n_negative", F.col("auc_first").alias("auc_svm"), F.col("auc_second").alias("auc_logistic"),
        *(F.round(c, SCORE_DECIMALS).alias(c) for c in ("gap", "std_error")))


def approx_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of the fixed-step SVM from equal-frequency score bins."""
    scored = score_svm_gd(spark, data_dir).persist()
    try:
        row = binned_auc(scored.select("score", F.col("label01").alias("label")),
                         "score", "label").collect()[0]
    finally:
        scored.unpersist()
    return spark.createDataFrame([(row["n_rows"], row["n_positive"], row["auc"])],
                                 "n_test bigint, n_positive bigint, auc double")


def gd_objective_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training objective after each of the 100 steps of both classifiers.

    Both models train in the same passes; the objective at step ``t`` is
    computed during pass ``t + 1`` from the same margins.
    """
    train, _ = split_examples(spark, data_dir)
    models, _, _ = linear.fit_gd(train, [(linear.SVM, SVM_REG), (linear.LOGISTIC, LOGISTIC_REG)],
                                 steps=STEPS, trace_objective=True)
    rows = [(m.loss, t + 1, float(v)) for m in models for t, v in enumerate(m.trace)]
    return spark.createDataFrame(rows, "model string, step int, objective double")


def svm_reg_path_gd(spark: SparkSession, data_dir: str,
                    regs=(0.001, 0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """Held-out AUC and non-zero weights of fixed-step SVMs across penalties.

    All penalties train together: one pass per step for the whole sweep.
    """
    train, test = split_examples(spark, data_dir)
    models, _, _ = linear.fit_gd(train, [(linear.SVM, r) for r in regs], steps=STEPS)
    scored = None
    for reg, model in zip(regs, models):
        s = linear.score_examples(test, model.weights, "margin", keep=("example_id", "label01"))
        s = s.withColumn("reg", F.lit(float(reg)))
        scored = s if scored is None else scored.unionByName(s)
    aucs = rounded_auc(scored, by=("reg",))
    nonzero = spark.createDataFrame(
        [(float(r), int(np.count_nonzero(m.weights))) for r, m in zip(regs, models)],
        "reg double, n_nonzero bigint",
    )
    return nonzero.join(aucs, "reg", "left").select("reg", "n_nonzero", "auc")


def _fit_to_optimum(train: DataFrame, loss: str, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and the features that occur; the objective is within 1e-6 of the least one.

    Without a penalty there may be no least one; the fit then takes ``STEPS`` passes.
    """
    (fit,), features = convex.fit_linear(train, [convex.Setting(loss, reg)], relative=0.0, absolute=1e-6,
                                         max_passes=10 * STEPS if reg else STEPS)
    return fit.weights, features


def _fit_any(spark, data_dir, loss, reg, out_dir, name) -> DataFrame:
    train, _ = split_examples(spark, data_dir)
    return _weights_table(spark, *_fit_to_optimum(train, loss, reg), os.path.join(run_dir(spark, name, out_dir), "weights"))


def train_svm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM (hinge, penalty 0.5*||w||^2, no intercept) by any solver."""
    return _fit_any(spark, data_dir, linear.SVM, SVM_REG, out_dir, "train-svm")


def train_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpenalized logistic regression without intercept by any solver."""
    return _fit_any(spark, data_dir, linear.LOGISTIC, LOGISTIC_REG, out_dir, "train-logistic")


def score_new_libsvm_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the LIBSVM lines with a logistic model trained on the examples table.

    The model is written with its feature dimension and read back for scoring, so the new
    lines can't change either.  Malformed lines go to a quarantine table; the scores are
    written and returned.
    """
    folder = run_dir(spark, "score-new-libsvm-files", out_dir)
    weights = train_logistic_gd(spark, data_dir, os.path.join(folder, "model"))
    dimension = weights.agg((F.coalesce(F.max("feature"), F.lit(-1)) + 1).cast("int").alias("num_features"))
    dimension = write_parquet(dimension, os.path.join(folder, "model", "dimension"))
    lines = libsvm.validate_libsvm_lines(tables(spark, data_dir, "libsvm_lines")[0])
    write_parquet(lines.where(~F.col("status").isin("ok", "skipped")).select("line_id", "path", "line_no", "value", "status"),
                  os.path.join(folder, "quarantine"))
    examples = libsvm.parse_libsvm_lines(tables(spark, data_dir, "libsvm_lines")[0])
    scored = linear.score_known_features(examples, weights, ("line_id", "label"))
    return write_parquet(scored.select("line_id", "label", dimension.scalar().alias("num_features"), "n_unknown", "score"),
                         os.path.join(folder, "scores"))


def refresh_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the logistic model with the LIBSVM lines, and serve it if it ranks held-out lines better.

    Both models' weights are written, and malformed lines go to a quarantine table.  The
    file ``served`` names the model to use; it changes only after the comparison.  Lines
    with a NaN value are left out.
    """
    folder = run_dir(spark, "refresh-classifier", out_dir)
    lines = load_libsvm_text(tables(spark, data_dir, "libsvm_lines")[0], folder).where(~F.exists("values", F.isnan))
    new = keyed_split(lines.withColumnRenamed("label", "label01"), F.col("line_id").cast("string"))
    columns = ["label01", "indices", "values"]
    old = split_examples(spark, data_dir)[0].select(*columns)
    training = {"current": old, "retrained": old.unionByName(new.where("split = 'train'").select(*columns))}
    models = {}
    for name, rows in training.items():
        (model,), features, _ = linear.fit_gd(rows, [(linear.LOGISTIC, LOGISTIC_REG)], steps=STEPS)
        _weights_table(spark, model.weights, features, os.path.join(folder, f"weights-{name}"))
        models[name] = (model.weights, "probability")
    scored = linear.score_models(new.where("split = 'test'"), models, ("label01",))
    by_model = scored.select("label01", F.inline(F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in models))))
    found = {r["model"]: (r["n_test"], r["auc"]) for r in rounded_auc(by_model, by=("model",)).collect()}
    (_, current), (_, retrained) = (found.get(name, (0, None)) for name in models)
    served = "retrained" if retrained is not None and retrained > current else "current"
    storage.write_text(spark, os.path.join(folder, "served"), served)
    report = [(name, rows.count(), *found.get(name, (0, None)), name == served) for name, rows in training.items()]
    return spark.createDataFrame(report, "model string, n_train bigint, n_test bigint, auc double, served boolean")


def cross_validate_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               regs: tuple[float, ...] = (1e-4, 0.01, 1.0), folds: int = 3) -> DataFrame:
    """Mean AUC over the folds for each model, penalty and intercept, and the test AUC of each model's best.

    All fits, those on the whole training part included, share their passes.  The weights and
    intercepts of all of them are written, with ``fold`` null for the whole part.
    """
    train, test = split_examples(spark, data_dir)
    fold = F.floor(folds * keyed_uniform(F.concat(F.lit("fold:"), F.col("example_id").cast("string")))).cast("int")
    train = train.withColumn("fold", fold)
    names = {linear.SVM: "SVM", linear.LOGISTIC: "LR"}
    settings = [convex.Setting(loss, reg, intercept, held_out) for loss in names for reg in regs
                for intercept in (False, True) for held_out in (*range(folds), None)]
    fits, features = convex.fit_linear(train, settings)
    _write_fits(spark, fits, features, names, run_dir(spark, "cross-validate-classifiers", out_dir))

    by_fold = _fit_aucs(train, fits, [k for k, s in enumerate(settings) if s.held_out is not None])
    means: dict[tuple, list[float]] = {}
    for k, s in enumerate(settings):
        known = means.setdefault((s.loss, s.reg, s.intercept), [])
        if by_fold.get(k) is not None:
            known.append(by_fold[k])
    means = {key: sum(aucs) / len(aucs) if aucs else None for key, aucs in means.items()}
    # Of equally good settings, the larger penalty wins, then no intercept.
    rank = lambda key: (means[key] is not None, means[key] or 0.0, key[1], not key[2])
    chosen = {loss: max((key for key in means if key[0] == loss), key=rank) for loss in names}
    whole = {(s.loss, s.reg, s.intercept): k for k, s in enumerate(settings) if s.held_out is None}
    on_test = _fit_aucs(test, fits, [whole[key] for key in chosen.values()])
    rows = [(names[key[0]], key[1], key[2], mean, key == chosen[key[0]], on_test.get(whole[key])) for key, mean in means.items()]
    return spark.createDataFrame(rows, "model string, reg double, intercept boolean, mean_auc double, chosen boolean, test_auc double")


def _write_fits(spark, fits: list[convex.Fitted], features: np.ndarray, names: dict[str, str], folder: str) -> None:
    number, size = np.arange(len(fits)), len(features)
    table = pa.table({"fit": np.repeat(number, size), "feature": np.tile(features, len(fits)),
                      "weight": np.concatenate([fit.weights[features] for fit in fits])})
    write_parquet(spark.createDataFrame(table), os.path.join(folder, "weights"))
    rows = [(k, names[f.setting.loss], f.setting.reg, f.setting.intercept, f.setting.held_out, f.bias, f.bound) for k, f in enumerate(fits)]
    schema = "fit long, model string, reg double, intercept boolean, fold int, intercept_value double, bound double"
    write_parquet(spark.createDataFrame(rows, schema), os.path.join(folder, "fits"))


def _fit_aucs(rows: DataFrame, fits: list[convex.Fitted], which: list[int]) -> dict[int, float | None]:
    """AUC of each fit on the fold that it left out, or on all ``rows``; none for a fit without rows."""
    keep = ("label01", "fold") if "fold" in rows.columns else ("label01",)
    scored = linear.score_models(rows, {f"m{k}": (fits[k].weights, "margin") for k in which}, keep)
    entries = []
    for k in which:
        entry = F.struct(F.lit(k).alias("fit"), (F.col(f"m{k}") + fits[k].bias).alias("score"))
        entries.append(entry if fits[k].setting.held_out is None else F.when(F.col("fold") == fits[k].setting.held_out, entry))
    by_fit = scored.select("label01", F.explode(F.array_compact(F.array(*entries))).alias("e")).select("label01", "e.*")
    return {r["fit"]: r["auc"] for r in rounded_auc(by_fit, by=("fit",)).collect()}


# --- whole jobs ------------------------------------------------------------------

def _libsvm_split(spark, data_dir, folder):
    examples = load_libsvm_text(tables(spark, data_dir, "libsvm_lines")[0], folder)
    labelled = examples.select(F.col("line_id").alias("example_id"),
                               F.col("label").alias("label01"), "indices", "values")
    split = keyed_split(labelled, F.col("example_id").cast("string"))
    train = split.where(F.col("split") == "train").drop("split").persist()
    test = split.where(F.col("split") == "test").drop("split").persist()
    sizes = split.agg(F.count(F.lit(1)).alias("n_examples"),
                      F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
                      F.sum((F.col("split") == "test").cast("long")).alias("n_test")).collect()[0]
    counts = {k: int(sizes[k] or 0) for k in ("n_examples", "n_train", "n_test")}
    return train, test, counts


def _compare(spark, data_dir, out_dir, name, fit) -> DataFrame:
    folder = run_dir(spark, name, out_dir)
    train, test, counts = _libsvm_split(spark, data_dir, folder)
    try:
        reports = []
        for label, loss, reg in (("SVM", linear.SVM, SVM_REG), ("LR", linear.LOGISTIC, LOGISTIC_REG)):
            weights, features, seconds = fit(train, loss, reg)
            _weights_table(spark, weights, features, os.path.join(folder, f"weights-{label}"))
            kind = "margin" if loss == linear.SVM else "probability"
            scored = linear.score_examples(test, weights, kind, keep=("label01",))
            auc = rounded_auc(scored).collect()[0]["auc"]
            reports.append((label, counts["n_examples"], counts["n_train"], counts["n_test"],
                            auc, seconds))
        return spark.createDataFrame(
            reports, "model string, n_examples bigint, n_train bigint, n_test bigint, "
                     "auc double, train_seconds double")
    finally:
        train.unpersist()
        test.unpersist()


def _fit_gd_only(train, loss, reg):
    """Fixed-step weights; the clock covers the training call only."""
    with stopwatch() as clock:
        (model,), features, _ = linear.fit_gd(train, [(loss, reg)], steps=STEPS)
    return model.weights, features, clock.seconds


def _fit_best(train, loss, reg):
    """Weights at the optimum; the clock covers the training call only."""
    with stopwatch() as clock:
        weights, features = _fit_to_optimum(train, loss, reg)
    return weights, features, clock.seconds


def compare_classifiers_fixed_step(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Whole classification job with fixed-step gradient descent for both models."""
    return _compare(spark, data_dir, out_dir, "compare-classifiers-fixed-step", _fit_gd_only)


def compare_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole classification job with both models trained to their optimum."""
    return _compare(spark, data_dir, out_dir, "compare-classifiers", _fit_best)
