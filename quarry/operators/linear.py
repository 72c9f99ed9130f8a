"""Linear SVM and logistic regression over sparse examples.

Two families of trainers:

* **Fixed-step full-batch gradient descent** (``fit_gd``).  Weights start at
  zero; for ``t = 1..T`` with ``eta = 1/sqrt(t)`` and margins ``m = w.x``::

      w <- (1 - eta * reg) * w - eta * (1/n) * sum_i c_i * x_i
      SVM:      c_i = -s_i if s_i * m_i < 1 else 0        (s = 2y - 1)
      logistic: c_i = sigmoid(m_i) - y_i

  Each step is one distributed pass: every task turns its Arrow batches of
  ``(label01, indices, values)`` into CSR arrays and computes margins and the
  partial gradient with NumPy, reducing its rows to one dense partial per
  model.  The partials are summed on the Spark driver when they are few enough, and
  otherwise on the executors, by model and slice of features, so only
  dimension-sized vectors reach the Spark driver, which updates the weights.  Several models (losses and penalties) are
  trained in the same pass, so a penalty sweep costs one pass per step.

* **Fits to the optimum** are in ``operators.convex``, on the same passes.

Weights are a dense NumPy vector on the Spark driver, bounded by the feature
dimension (not by the data), and travel to tasks as a broadcast variable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SVM = "svm"
LOGISTIC = "logistic"


def _csr(batch: pa.RecordBatch, label_col: str = "label01"):
    """(labels, row_of_entry, indices, values, n_rows) of one Arrow batch."""
    n = batch.num_rows
    idx_arr = batch.column(batch.schema.get_field_index("indices"))
    val_arr = batch.column(batch.schema.get_field_index("values"))
    lengths = idx_arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    idx = idx_arr.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    val = val_arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    rows = np.repeat(np.arange(n), lengths)
    if label_col in batch.schema.names:
        y = batch.column(batch.schema.get_field_index(label_col)).to_numpy(zero_copy_only=False)
        y = y.astype(np.float64, copy=False)
    else:
        y = np.zeros(n)
    return y, rows, idx, val, n


def _margins(weights: np.ndarray, rows, idx, val, n) -> np.ndarray:
    inside = idx < weights.shape[0]
    contrib = np.zeros_like(val)
    contrib[inside] = val[inside] * weights[idx[inside]]
    return np.bincount(rows, weights=contrib, minlength=n)


def _coefficients(loss, y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Slope of each row's loss; ``loss`` is a name, or an object with ``slopes`` and ``values``."""
    if not isinstance(loss, str):
        return loss.slopes(y, m)
    if loss == SVM:
        s = 2.0 * y - 1.0
        return np.where(s * m < 1.0, -s, 0.0)
    return 1.0 / (1.0 + np.exp(-m)) - y


def _objective_terms(loss, y: np.ndarray, m: np.ndarray) -> float:
    """Sum over rows of the data term of the objective."""
    if not isinstance(loss, str):
        return float(loss.values(y, m).sum())
    if loss == SVM:
        s = 2.0 * y - 1.0
        return float(np.maximum(0.0, 1.0 - s * m).sum())
    # log(1 + exp(m)) - y*m, computed stably.
    return float((np.logaddexp(0.0, m) - y * m).sum())


@dataclass
class GDModel:
    """Specification and state of one fixed-step model."""

    loss: str
    reg: float
    weights: np.ndarray = field(default=None)
    trace: list = field(default_factory=list)


def feature_dimension(data: DataFrame) -> int:
    """One more than the largest feature index present (0 for no entries)."""
    row = data.agg(F.max(F.array_max("indices")).alias("m")).collect()[0]
    return 0 if row["m"] is None else int(row["m"]) + 1


def fit_gd(
    train: DataFrame,
    models: list[tuple[str, float]],
    steps: int = 100,
    trace_objective: bool = False,
    dim: int | None = None,
) -> tuple[list[GDModel], np.ndarray, int]:
    """Fixed-step gradient descent for several (loss, reg) models at once.

    ``train`` holds ``label01`` (0/1), ``indices`` and ``values``.  Returns the
    fitted models, the sorted array of features occurring in training rows,
    and ``n``.  With ``trace_objective`` each model records its objective after
    every step (computed during the following pass, plus one final pass).
    """
    spark = train.sparkSession
    data = train.select(F.col("label01").cast("double"), "indices", "values").persist()
    try:
        stats = data.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.array_max("indices")).alias("m")).collect()[0]
        n = int(stats["n"])
        if dim is None:
            dim = 0 if stats["m"] is None else int(stats["m"]) + 1
        specs = [GDModel(loss, float(reg), np.zeros(dim)) for loss, reg in models]
        occurring: np.ndarray | None = None
        n_parts = data.rdd.getNumPartitions()
        if n == 0:
            return specs, np.zeros(0, dtype=np.int64), 0
        for t in range(1, steps + 2):
            last = t == steps + 1
            if last and not trace_objective:
                break
            grads, data_terms, touched = gradient_pass(spark, data, specs, dim, n_parts)
            if occurring is None:
                occurring = touched
            if trace_objective and t > 1:
                for k, spec in enumerate(specs):
                    w = spec.weights
                    spec.trace.append(data_terms[k] / n + 0.5 * float(w @ w) * _trace_reg(spec))
            if last:
                break
            eta = 1.0 / math.sqrt(t)
            for k, spec in enumerate(specs):
                spec.weights = (1.0 - eta * spec.reg) * spec.weights - eta * grads[k] / n
        return specs, occurring if occurring is not None else np.zeros(0, dtype=np.int64), n
    finally:
        data.unpersist()


def _trace_reg(spec: GDModel) -> float:
    # The SVM objective carries 0.5*||w||^2; the logistic one has no penalty.
    return 1.0 if spec.loss == SVM else 0.0


# Largest partial-gradient payload (bytes) collected straight from several tasks in a pass;
# above it, the tasks' partials are summed on the executors first.
DIRECT_COLLECT_BYTES = 2 * 1024 * 1024
# Features whose partials are summed together.
SLICE_FEATURES = 1 << 16

_BLOB_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()),
    T.StructField("first", T.IntegerType()),
    T.StructField("g", T.BinaryType()),
    T.StructField("terms", T.DoubleType()),
    T.StructField("touched", T.BinaryType()),
])


def _sum_blobs(blobs: pa.Table) -> pa.Table:
    """One row for the partials of the same model and features."""
    total = np.sum([np.frombuffer(g.as_py(), np.float64) for g in blobs["g"]], axis=0)
    touched = np.bitwise_or.reduce([np.frombuffer(t.as_py(), np.uint8) for t in blobs["touched"]])
    return pa.table({"model": blobs["model"][:1], "first": blobs["first"][:1], "g": pa.array([total.tobytes()], pa.binary()),
                     "terms": [float(np.sum(blobs["terms"].to_numpy()))], "touched": pa.array([touched.tobytes()], pa.binary())})


def _partition_partials(batches, W, losses, dim):
    """Dense per-model gradient sums, data terms and touched-feature mask of one task."""
    k_models = len(losses)
    grads = np.zeros((k_models, dim))
    terms = np.zeros(k_models)
    touched = np.zeros(dim, dtype=bool)
    for batch in batches:
        y, rows, idx, val, n = _csr(batch)
        if n == 0:
            continue
        touched[idx] = True
        for k in range(k_models):
            m = _margins(W[k], rows, idx, val, n)
            c = _coefficients(losses[k], y, m)
            grads[k] += np.bincount(idx, weights=c[rows] * val, minlength=dim)
            terms[k] += _objective_terms(losses[k], y, m)
    return grads, terms, touched


def gradient_pass(spark: SparkSession, data: DataFrame, specs: list[GDModel], dim: int,
                   n_parts: int | None = None):
    """One pass: per-model gradient sums, data terms of the objective, touched features.

    Each task reduces its rows to one dense partial per model.  The Spark driver sums
    them if they are small or from one task only.  Otherwise executors sum them by model
    and slice of features, so that what the driver gets doesn't grow with the tasks.
    """
    losses = [s.loss for s in specs]
    n_models = len(specs)
    W = np.stack([s.weights for s in specs])
    bw = spark.sparkContext.broadcast(W)
    if n_parts is None:
        n_parts = data.rdd.getNumPartitions()
    direct = n_parts <= 1 or n_parts * n_models * max(dim, 1) * 8 <= DIRECT_COLLECT_BYTES
    slices = range(0, max(dim, 1), SLICE_FEATURES)

    def blobs(batches):
        grads, terms, touched = _partition_partials(batches, bw.value, losses, dim)
        for k in range(n_models):
            for first in slices:
                part = slice(first, first + SLICE_FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([first], pa.int32()), pa.array([grads[k][part].tobytes()], pa.binary()),
                     pa.array([0.0 if first else terms[k]], pa.float64()),
                     pa.array([b"" if k else np.packbits(touched[part]).tobytes()], pa.binary())],
                    names=_BLOB_SCHEMA.names)

    grads = np.zeros((n_models, dim))
    data_terms = np.zeros(n_models)
    touched = np.zeros(dim, dtype=bool)
    try:
        partials = data.mapInArrow(blobs, _BLOB_SCHEMA)
        if not direct:
            partials = partials.groupBy("model", "first").applyInArrow(_sum_blobs, _BLOB_SCHEMA)
        for r in partials.collect():
            k, g = r["model"], np.frombuffer(r["g"], dtype=np.float64)
            part = slice(r["first"], r["first"] + len(g))
            grads[k, part] += g
            data_terms[k] += r["terms"]
            if r["touched"]:
                touched[part] |= np.unpackbits(np.frombuffer(r["touched"], dtype=np.uint8), count=len(g)).astype(bool)
    finally:
        bw.unpersist()
    return grads, data_terms, np.flatnonzero(touched).astype(np.int64)


def weights_frame(spark: SparkSession, weights: np.ndarray, features: np.ndarray) -> DataFrame:
    """(feature int, weight double) rows for the given features."""
    pdf_rows = [(int(f), float(weights[f]) if f < weights.shape[0] else 0.0) for f in features]
    return spark.createDataFrame(pdf_rows, "feature int, weight double")


def score_models(examples: DataFrame, models: dict[str, tuple[np.ndarray, str]], keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and a column for each of ``models``, which maps its name to weights and kind of score.

    The kind is ``'margin'`` or ``'probability'``.  A narrow ``mapInArrow`` map: the weight
    vectors are broadcast once and each task scores its Arrow batches with NumPy.  Features
    without a weight count zero; a row with no entries scores 0 (probability 0.5).
    """
    bw = examples.sparkSession.sparkContext.broadcast(models)
    in_schema = examples.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(name, T.DoubleType()) for name in models])

    def score(batches):
        for batch in batches:
            _, rows, idx, val, n = _csr(batch, label_col="")
            scores = []
            for weights, kind in bw.value.values():
                m = _margins(weights, rows, idx, val, n)
                scores.append(pa.array(m if kind == "margin" else 1.0 / (1.0 + np.exp(-m)), pa.float64()))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(cols + scores, names=[*keep, *bw.value])

    return examples.select(*keep, "indices", "values").mapInArrow(score, out_schema)


def score_examples(
    examples: DataFrame, weights: np.ndarray, kind: str, keep: tuple[str, ...]
) -> DataFrame:
    """Add ``score``: the margin (``kind='margin'``) or the probability."""
    return score_models(examples, {"score": (weights, kind)}, keep)


def score_known_features(examples: DataFrame, weights: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Probabilities from a written model (``feature, weight``), for examples that may have other features.

    Returns ``keep``, ``n_unknown`` (entries whose feature has no weight) and ``score``.
    Unknown entries have no effect, whatever their value; a NaN at a known feature gives
    a NaN score.  A row without known entries scores 0.5.
    """
    model = weights.select("feature", "weight").orderBy("feature").toPandas()
    bw = examples.sparkSession.sparkContext.broadcast((model["feature"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)))
    fields = examples.select(*keep).schema.fields
    schema = T.StructType([*fields, T.StructField("n_unknown", T.IntegerType()), T.StructField("score", T.DoubleType())])

    def score(batches):
        features, weight = bw.value
        for batch in batches:
            _, rows, idx, val, n = _csr(batch, label_col="")
            at = np.searchsorted(features, idx)
            known = np.append(features, -1)[at] == idx
            margin = np.bincount(rows[known], weights=val[known] * weight[at[known]], minlength=n)
            unknown = np.bincount(rows[~known], minlength=n)
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*cols, pa.array(unknown, pa.int32()), pa.array(1.0 / (1.0 + np.exp(-margin)), pa.float64())],
                names=[*keep, "n_unknown", "score"])

    return examples.select(*keep, "indices", "values").mapInArrow(score, schema)


def objective(train: DataFrame, loss: str, weights: np.ndarray, reg: float) -> float:
    """(1/n) * sum of the loss data terms + 0.5 * reg * ||w||^2 over ``train``."""
    spark = train.sparkSession
    spec = GDModel(loss, reg, weights)
    data = train.select(F.col("label01").cast("double"), "indices", "values")
    n = data.count()
    if n == 0:
        return float("nan")
    _, terms, _ = gradient_pass(spark, data, [spec], weights.shape[0])
    return float(terms[0] / n + 0.5 * reg * float(weights @ weights))
