"""Linear classifiers at a proven distance from their optimum, many of them in shared passes.

A fit minimizes the mean hinge or logistic loss plus ``reg / 2 * ||w||^2``; an intercept is
not penalized.  Each fit steps by limited-memory BFGS on the Spark driver, and one
distributed pass gives all fits that aren't done yet the loss and gradient they ask for,
also for fits that leave out a fold of the rows.

The hinge loss is rounded off over a ``width`` beside its corner, which moves it by half
that width at most.  With a penalty, the gradient ``g`` bounds how far the loss still is
from the least one: by ``||g||^2 / (2 * reg)`` without an intercept.  With one, the slopes of
the two classes must cancel out; lessening those of the steeper class until they do gives a
point of the dual problem, and so a bound.  A fit is done when this bound, the rounding
included, is within its tolerance; otherwise its width shrinks and it goes on.

Features that most rows have bend the loss far more than others do.  Under a small penalty,
steps are scaled by that curvature, which saves many passes, and a gradient each.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.linear import LOGISTIC, SVM, GDModel, feature_dimension, gradient_pass

MEMORY = 20
FIRST_WIDTH = 0.1
LEAST_CURVATURE = 0.005  # for the scale of steps; features of few rows would else move too far


@dataclass(frozen=True)
class Setting:
    """What a fit minimizes, and the fold that it leaves out, if any."""

    loss: str
    reg: float
    intercept: bool = False
    held_out: int | None = None


@dataclass
class Fitted:
    """Weights by feature, the intercept, and a bound on the distance to the least objective."""

    setting: Setting
    weights: np.ndarray
    bias: float
    bound: float


@dataclass(frozen=True)
class _RowLoss:
    """Loss of a margin for rows whose code is ``label + 2 * fold``; rows of the fold left out have none."""

    loss: str
    width: float
    held_out: int | None

    def _weigh(self, code: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values if self.held_out is None else np.where(code // 2 == self.held_out, 0.0, values)

    def slopes(self, code: np.ndarray, margin: np.ndarray) -> np.ndarray:
        label = code % 2
        if self.loss == LOGISTIC:
            return self._weigh(code, np.exp(-np.logaddexp(0, -margin)) - label)
        side = 2 * label - 1
        return self._weigh(code, -side * np.clip((1 - side * margin) / self.width, 0, 1))

    def values(self, code: np.ndarray, margin: np.ndarray) -> np.ndarray:
        label = code % 2
        if self.loss == LOGISTIC:
            return self._weigh(code, np.logaddexp(0, margin) - label * margin)
        short = np.maximum(1 - (2 * label - 1) * margin, 0)
        return self._weigh(code, np.where(short > self.width, short - self.width / 2, short * short / (2 * self.width)))


@dataclass(frozen=True)
class _Squares:
    """A slope of 1 in each row: on squared values, the gradient is then the features' sums of squares."""

    def slopes(self, code: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return np.ones(len(code))

    def values(self, code: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return np.zeros(len(code))


def minimize(point: np.ndarray, scale_by: np.ndarray | float = 1.0) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Limited-memory BFGS from ``point``: yields points, and takes each one's value and gradient.

    ``scale_by`` is a guess of the inverse curvature along each coordinate, up to a common factor.
    """
    value, slope = yield point
    steps: list[tuple[np.ndarray, np.ndarray, float]] = []
    while True:
        way, shares = -slope, []
        for moved, turned, scale in reversed(steps):
            shares.append(scale * (moved @ way))
            way = way - shares[-1] * turned
        if steps:
            _, turned, scale = steps[-1]
            way = scale_by * way / (scale * (turned @ (scale_by * turned)))
        else:
            way = scale_by * way / max(np.linalg.norm(slope), 1.0)
        for (moved, turned, scale), share in zip(steps, reversed(shares)):
            way = way + (share - scale * (turned @ way)) * moved
        fall = slope @ way
        if fall >= 0:
            if not steps:
                return
            steps = []
            continue
        size = 1.0
        while True:
            new_value, new_slope = yield point + size * way
            if new_value <= value + 1e-4 * size * fall:
                break
            curve = 2 * (new_value - value - size * fall)
            size = max(0.1 * size, min(0.5 * size, -fall * size * size / curve))
            if size < 1e-14:
                return
        moved, turned = size * way, new_slope - slope
        if moved @ turned > 0:
            steps = [*steps, (moved, turned, 1 / (moved @ turned))][-MEMORY:]
        point, value, slope = point + moved, new_value, new_slope


class _Fit:
    """One fit between two passes: the point it asks about, and how good its last ones were."""

    def __init__(self, setting: Setting, rows: int, size: int, relative: float, absolute: float,
                 longest: float, scale_by: np.ndarray | float):
        self.setting, self.rows, self.relative, self.absolute = setting, rows, relative, absolute
        self.longest, self.scale_by = longest, scale_by  # no row is longer than this
        self.width = FIRST_WIDTH if setting.loss == SVM else 0.0
        self.best, self.bound, self.done = np.zeros(size), math.inf, rows == 0
        self._start(self.best)

    def _start(self, point: np.ndarray) -> None:
        self.search = minimize(point, self.scale_by)
        self.asks = next(self.search)

    def loss(self) -> _RowLoss:
        return _RowLoss(self.setting.loss, self.width, self.setting.held_out)

    def model(self) -> GDModel:
        """What a pass has to compute; the intercept is the weight of both classes' own feature."""
        return GDModel(self.loss(), self.setting.reg, np.append(self.asks, self.asks[-1]))

    def take(self, gradient: np.ndarray, total: float) -> None:
        """Use what a pass found at ``asks``; the last two features are 1 in the rows of one class each."""
        reg, point = self.setting.reg, self.asks
        slope = gradient[:-1] / self.rows
        slope[:-1] += reg * point[:-1]
        negative, positive = abs(gradient[-2:]) / self.rows
        slope[-1] = (negative - positive) * self.setting.intercept
        loss = float(total / self.rows)
        value = float(loss + reg / 2 * (point[:-1] @ point[:-1]))
        gap = math.inf
        if reg:
            gap = float(slope[:-1] @ slope[:-1] / (2 * reg))
            if slope[-1]:
                tilt = abs(slope[-1])
                gap = float((np.linalg.norm(slope[:-1]) + tilt * self.longest) ** 2 / (2 * reg) + loss * tilt / max(negative, positive))
            gap = min(value, gap)
        # A row's rounding follows from its slope, and is at most this on average.
        steep = float(negative + positive)
        rounding = self.width * (steep - steep * steep / 2)
        bound = gap + rounding
        if bound <= self.bound or not reg:
            self.best, self.bound = point, bound
        if bound <= max(self.absolute, self.relative * max(value - gap, 0.0)):
            self.done = True
        elif self.width and gap <= rounding / 4:
            self.width /= 4
            self._start(point)
        else:
            try:
                self.asks = self.search.send((value, slope))
            except StopIteration:  # as low as the arithmetic tells
                self.done = not self.width or self.width < 1e-9
                self.width /= 4
                if not self.done:
                    self._start(point)


def fit_linear(train: DataFrame, settings: Sequence[Setting], relative: float = 0.01, absolute: float = 1e-4,
               max_passes: int = 5000) -> tuple[list[Fitted], np.ndarray]:
    """Fit all ``settings`` to ``label01, indices, values`` and, if one leaves rows out, ``fold``.

    Each objective ends within ``relative`` or ``absolute`` of the least possible, whichever is
    more, unless ``max_passes`` come first; ``bound`` tells.  An unpenalized fit has no bound
    and takes all passes.  Also returns the features that occur in ``train``.  Features are
    taken to have values around 1 or less, and to occur once in a row.  Fits without rows have weights of 0.
    """
    spark = train.sparkSession
    size = feature_dimension(train)
    fold = F.col("fold") if "fold" in train.columns else F.lit(0)
    # The intercept is one more feature for each class, of value 1 in all of its rows.
    own = F.when(F.col("label01") == 1, size + 1).otherwise(size)
    data = train.select((F.col("label01") + 2 * fold).cast("double").alias("label01"),
                        F.concat("indices", F.array(own)).alias("indices"),
                        F.concat("values", F.array(F.lit(1.0))).alias("values")).persist()
    try:
        square = F.aggregate("values", F.lit(0.0), lambda total, v: total + v * v) - 1
        by_fold = data.groupBy(F.floor(F.col("label01") / 2).alias("fold")).agg(
            F.count("*").alias("n"), F.max(square).alias("longest"), F.sum(square).alias("squares")).collect()
        counts = {int(r["fold"]): r["n"] for r in by_fold}
        longest = math.sqrt(max((r["longest"] for r in by_fold), default=0.0))
        mean_square = sum(r["squares"] for r in by_fold) / max(1, sum(counts.values()))
        # A larger penalty outweighs the features' curvature; without any, the steps decide where a fit ends.
        scaled = [0 < s.reg < mean_square for s in settings]
        if any(scaled):
            squared = data.withColumn("values", F.transform("values", lambda v: v * v))
            (sums,), _, _ = gradient_pass(spark, squared, [GDModel(_Squares(), 0.0, np.zeros(size + 2))], size + 2)
            curvature = np.append(sums[:-2], sums[-2:].sum()) / sum(counts.values())
        fits = [_Fit(s, sum(n for k, n in counts.items() if k != s.held_out), size + 1, relative, absolute, longest,
                     1 / (curvature + max(s.reg, LEAST_CURVATURE)) if by_curvature else 1.0) for s, by_curvature in zip(settings, scaled)]
        parts, features = data.rdd.getNumPartitions(), np.zeros(0, np.int64)
        for _ in range(max_passes):
            going = [fit for fit in fits if not fit.done]
            if not going:
                break
            gradients, totals, touched = gradient_pass(spark, data, [fit.model() for fit in going], size + 2, parts)
            features = touched[touched < size]
            for fit, gradient, total in zip(going, gradients, totals):
                fit.take(gradient, total)
        return [Fitted(fit.setting, fit.best[:-1], float(fit.best[-1]), fit.bound) for fit in fits], features
    finally:
        data.unpersist()
