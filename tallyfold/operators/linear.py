"""Linear models fitted with distributed aggregations and a small driver-side solve.

Three families:

* Fixed-budget full-batch gradient descent (the classic "SGD" trainers run
  with a mini-batch fraction of 1): start at zero weights and intercept 1.0,
  step ``eta = step / sqrt(t)``, penalise the intercept too.  For squared loss
  the gradient is linear in the weights, so one pass collects the moment
  matrix and every iteration runs exactly on it; logistic and hinge losses
  take one pass per iteration, all models of a job sharing each pass.
* Exact penalised least squares (ordinary, ridge, lasso, the squared-loss
  objective of a stochastic regressor) from one pass of means and
  covariances, solved on the driver (the moment matrix is width x width).
* Convex classifiers solved to optimality by damped Newton steps, one pass
  for value, gradient and Hessian and one for a batch of line-search trials.
  The hinge loss is smoothed by a logistic curve of width ``delta``, which
  shrinks to 6e-5 and bounds the objective gap by ``delta * ln 2``.

Only width-sized vectors and matrices reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.parse import at

log = logging.getLogger(__name__)


def design(df: DataFrame, features: str = "features", label: str = "label", width: int | None = None,
           extra: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Project to numbered double columns x0.. and y, the layout the passes read."""
    if width is None:
        width = df.select(F.max(F.size(features))).first()[0] or 0
    cols = [at(F.col(features), j).alias(f"x{j}") for j in range(width)]
    return df.select(*extra, *cols, F.col(label).cast("double").alias("y")), width


#: Spark generates no code for aggregations over more columns; that many sums travel as one array.
MAX_COLUMNS = 100


def sum_over_rows(design_df: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """One pass: the sum of ``terms(x, y)``, ``size`` numbers, over blocks of rows.

    ``x`` has the features and a last column of ones.  Weights travel as data
    inside ``terms``, so the plan, and the code generated for it, is the same
    in every pass of a fit.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            *xs, y = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            total += terms(np.column_stack([*xs, np.ones(len(y))]), y)
        yield pa.RecordBatch.from_arrays([pa.array([total])] if size > MAX_COLUMNS else [pa.array([v]) for v in total], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], names)

    names = ["sums"] if size > MAX_COLUMNS else [f"s{i}" for i in range(size)]
    features = [c for c in design_df.columns if c.startswith("x")]
    if size > MAX_COLUMNS:
        # One row of sums from each task, added up one after another.
        partials = design_df.select(*features, "y").mapInArrow(partial, "sums array<double>")
        return np.array(partials.repartition(1).mapInArrow(add, "sums array<double>").collect()[0]["sums"], dtype=float)
    partials = design_df.select(*features, "y").mapInArrow(partial, ", ".join(f"{c} double" for c in names))
    return np.array(partials.agg(*[F.sum(c) for c in names]).first(), dtype=float)


# ---------------------------------------------------------------- moments

@dataclass
class Moments:
    """Count, means and population covariances of the features and the label."""
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float

    def second_moments(self, standardize: bool = False, sd: np.ndarray | None = None):
        """E[z z^T] and E[z y] for z = (x, 1), optionally with standardised x."""
        p = len(self.mean_x)
        g = np.zeros((p + 1, p + 1))
        c = np.zeros(p + 1)
        if standardize:
            scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
            g[:p, :p] = self.cov_xx * np.outer(scale, scale)
            c[:p] = self.cov_xy * scale
        else:
            g[:p, :p] = self.cov_xx + np.outer(self.mean_x, self.mean_x)
            g[:p, p] = g[p, :p] = self.mean_x
            c[:p] = self.cov_xy + self.mean_x * self.mean_y
        g[p, p] = 1.0
        c[p] = self.mean_y
        return g, c


def moments(design_df: DataFrame, width: int) -> Moments:
    """One pass: n, means and population covariances (stable pairwise merges)."""
    xs = [f"x{j}" for j in range(width)]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.var_pop("y").alias("vy")]
    aggs += [F.avg(x).alias(f"m_{x}") for x in xs]
    aggs += [F.covar_pop(x, "y").alias(f"cy_{x}") for x in xs]
    for i in range(width):
        for j in range(i, width):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}"))
    row = design_df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no examples to fit")
    cov = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    return Moments(n, np.array([row[f"m_{x}"] for x in xs], dtype=float), float(row["my"]),
                   cov, np.array([row[f"cy_{x}"] for x in xs], dtype=float), float(row["vy"]))


def about_zero(mom: Moments) -> Moments:
    """The same moments about zero instead of the means, which fits taken from them go through: no intercept."""
    return Moments(mom.n, np.zeros_like(mom.mean_x), 0.0, mom.cov_xx + np.outer(mom.mean_x, mom.mean_x),
                   mom.cov_xy + mom.mean_x * mom.mean_y, mom.var_y + mom.mean_y ** 2)


# ---------------------------------------------------- fixed-budget descent

@dataclass
class GradientDescent:
    """One fixed-budget full-batch descent model."""
    loss: str = "squared"          # squared | logistic | hinge
    penalty: str = "none"          # none | l1 | l2
    reg: float = 0.0
    step: float = 1e-3
    iterations: int = 100
    initial_intercept: float = 1.0
    name: str = "model"
    weights: np.ndarray | None = field(default=None, repr=False)
    diverged: bool = False

    def update(self, w: np.ndarray, g: np.ndarray, t: int) -> np.ndarray:
        eta = self.step / np.sqrt(t)
        if self.penalty == "l2":
            return (1.0 - eta * self.reg) * w - eta * g
        if self.penalty == "l1":
            v = w - eta * g
            return np.sign(v) * np.maximum(np.abs(v) - eta * self.reg, 0.0)
        if self.penalty == "none":
            return w - eta * g
        raise ValueError(f"unknown penalty {self.penalty}")

    def start(self, width: int) -> np.ndarray:
        w = np.zeros(width + 1)
        w[width] = self.initial_intercept
        return w


def descend_squared(model: GradientDescent, g_mat: np.ndarray, c_vec: np.ndarray) -> GradientDescent:
    """Run every iteration of squared-loss descent on E[z z^T], E[z y]."""
    w = model.start(len(c_vec) - 1)
    with np.errstate(all="ignore"):
        for t in range(1, model.iterations + 1):
            w = model.update(w, g_mat @ w - c_vec, t)
            if not np.all(np.isfinite(w)):
                model.diverged, model.weights = True, w
                return model
    model.weights = w
    return model


def _slope(loss: str, margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Derivative of each example's loss by its margin."""
    if loss == "logistic":
        return _sigmoid(margin) - y
    if loss == "hinge":
        sign = 2 * y - 1
        return np.where(sign * margin < 1, -sign, 0.0)
    raise ValueError(f"unknown loss {loss}")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


def descend(design_df: DataFrame, width: int, models: Sequence[GradientDescent]) -> list[GradientDescent]:
    """Fit several fixed-budget models together, one pass per iteration for all of them.

    ``design_df`` should be persisted by the caller: every iteration reads it.
    Squared-loss models are solved from one moment pass instead.
    """
    models = list(models)
    squared = [m for m in models if m.loss == "squared"]
    if squared:
        mom = moments(design_df, width)
        g_mat, c_vec = mom.second_moments()
        for m in squared:
            descend_squared(m, g_mat, c_vec)
    rest = [m for m in models if m.loss != "squared"]
    if not rest:
        return models
    n = design_df.count()
    if n == 0:
        raise ValueError("no examples to fit")
    ws = [m.start(width) for m in rest]
    for t in range(1, max(m.iterations for m in rest) + 1):
        active = [k for k, m in enumerate(rest) if t <= m.iterations and not m.diverged]
        if not active:
            break
        gradients = _gradients(design_df, width, [(rest[k].loss, ws[k]) for k in active]) / n
        for k, gradient in zip(active, gradients):
            ws[k] = rest[k].update(ws[k], gradient, t)
            rest[k].diverged = not np.all(np.isfinite(ws[k]))
    for m, w in zip(rest, ws):
        m.weights = w
    return models


def _gradients(design_df: DataFrame, width: int, models: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Summed gradient of each model, given as loss and weights, from one pass."""
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([_slope(loss, x @ w, y) @ x for loss, w in models])

    return sum_over_rows(design_df, terms, len(models) * (width + 1)).reshape(len(models), -1)


# ------------------------------------------------------ exact least squares

def least_squares(mom: Moments, l2: float = 0.0) -> np.ndarray:
    """Minimise mean squared residual / 2 + l2 / 2 * |w|^2, intercept free.

    Returns weights followed by the intercept.  ``l2 = 0`` is ordinary least
    squares; ridge with ``sum r^2 + alpha |w|^2`` is ``l2 = alpha / n``.
    """
    p = len(mom.mean_x)
    a = mom.cov_xx + l2 * np.eye(p)
    w = np.linalg.solve(a, mom.cov_xy)
    return np.append(w, mom.mean_y - mom.mean_x @ w)


def lasso(mom: Moments, alpha: float, tol: float = 1e-13, max_sweeps: int = 100000) -> np.ndarray:
    """Minimise sum r^2 / (2n) + alpha |w|_1 by cyclic coordinate descent on the covariances."""
    p = len(mom.mean_x)
    c, b = mom.cov_xx, mom.cov_xy
    w = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if c[j, j] <= 0:
                continue
            rho = b[j] - c[j] @ w + c[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / c[j, j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(c[j, j]))
            w[j] = new
        if biggest < tol:
            break
    return np.append(w, mom.mean_y - mom.mean_x @ w)


# -------------------------------------------------- Newton for classifiers

def _loss_terms(loss: str, margin: np.ndarray, y: np.ndarray, delta: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each example's loss with its first and second derivative by the margin; ``delta`` smooths the hinge."""
    sign = 2 * y - 1
    z = sign * margin
    if loss == "logistic":
        chance = _sigmoid(margin)
        return np.logaddexp(0.0, -z), chance - y, chance * (1 - chance)
    if loss == "hinge":
        lack = (1 - z) / delta
        share = _sigmoid(lack)
        return delta * np.logaddexp(0.0, lack), -sign * share, share * (1 - share) / delta
    raise ValueError(f"unknown loss {loss}")


#: A hinge fit ends once its objective is this close to the minimum, relative to itself.
HINGE_GAP = 5e-5
#: Step lengths that one pass tries where a full step goes too far.
LADDER = 24


@dataclass
class NewtonResult:
    weights: np.ndarray
    objective: float
    passes: int


@dataclass(frozen=True)
class Objective:
    """What a classifier minimises: mean ``logistic`` or ``hinge`` loss + l1 * |w|_1 + l2 / 2 * |w|^2, the intercept free."""
    loss: str
    l1: float = 0.0
    l2: float = 0.0

    def cost(self, w: np.ndarray) -> float:
        return self.l1 * float(np.abs(w[:-1]).sum()) + 0.5 * self.l2 * float(np.sum(w[:-1] ** 2))


#: What a fit needs from the next pass: terms to sum over the rows, and how many they are.
Request = tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], int]


def _hinge_gap(width: int, l2: float, w: np.ndarray, delta: float) -> Generator[Request, np.ndarray, tuple[float, float]]:
    """The hinge objective at ``w`` and how far above the minimum it can be, from one pass.

    Each example's share of the smoothed slope is a dual variable in [0, 1];
    the dual objective at these bounds the minimum from below.
    """
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        sign = 2 * y - 1
        z = sign * (x @ w)
        share = _sigmoid((1 - z) / delta)
        return np.array([len(y), np.maximum(1 - z, 0.0).sum(), share.sum(), *((share * sign) @ x)])

    n, *sums = yield terms, width + 4
    loss, shares, *pull, balance = np.array(sums) / n
    value = loss + 0.5 * l2 * float(np.sum(w[:width] ** 2))
    # The shares of both classes must balance; what they lack is charged at the intercept's size.
    bound = shares - float(np.sum(np.square(pull))) / (2 * l2) - abs(balance) * (1 + abs(float(w[width])))
    return value, value - bound


def sparse_step(h: np.ndarray, g: np.ndarray, w: np.ndarray, l1: float) -> np.ndarray:
    """The step d with the least g.d + d.h.d / 2 + l1 * |w + d|_1, the last weight not penalised.

    The signs of the weights are settled one after another: while they hold,
    the best weights solve linear equations.  A weight that would change its
    sign on the way stops at zero, and the zero weight with the steepest slope
    enters next.
    """
    price = np.append(np.full(len(w) - 1, l1), 0.0)
    c = g - h @ w

    def value(z: np.ndarray) -> float:
        return float(c @ z + z @ h @ z / 2 + price @ np.abs(z))

    z, sign = w.copy(), np.sign(w)
    exact = 1e-10 * max(1.0, float(np.abs(c).max()))
    settled = False
    for _ in range(20 * len(w)):
        active = (sign != 0) | (price == 0)
        if settled:
            slope = c + h @ z
            wanted = np.where(active, 0.0, np.abs(slope) - price)
            enters = int(np.argmax(wanted))
            if wanted[enters] <= exact:
                break
            sign[enters] = -np.sign(slope[enters])
            active[enters] = True
        target = np.zeros(len(w))
        target[active] = np.linalg.solve(h[np.ix_(active, active)], -(c + price * sign)[active])
        ways = [target]
        for j in np.flatnonzero((price > 0) & (z * target < 0)):
            stop = z + z[j] / (z[j] - target[j]) * (target - z)
            stop[j] = 0.0
            ways.append(stop)
        best = min(ways, key=value)
        settled = best is target and len(ways) == 1
        if not settled and value(best) >= value(z):
            break
        z = best
        sign = np.sign(z)
    return z - w


def _newton_steps(width: int, n: int, aim: Objective, tol: float, max_iter: int,
                  deltas: Sequence[float] | None) -> Generator[Request, np.ndarray, NewtonResult]:
    """The steps of one fit; it asks for sums over the rows and is sent them."""
    loss, l1, l2 = aim.loss, aim.l1, aim.l2
    reg = np.ones(width + 1) * l2
    reg[width] = 0.0
    passes = 0
    # The smoothed hinge is above the hinge by at most delta * ln 2, and only near its bend.
    if deltas is None:
        deltas = [0.5 ** k for k in range(15)] if loss == "hinge" else [0.0]
    steps = [0.5 ** k for k in range(1, LADDER + 1)]
    upper = np.triu_indices(width + 1)

    def evaluate(w: np.ndarray, delta: float):
        def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            value, slope, bend = _loss_terms(loss, x @ w, y, delta)
            return np.concatenate([[value.sum()], slope @ x, ((x * bend[:, None]).T @ x)[upper]])

        value, *sums = (yield terms, 1 + len(w) + len(upper[0])) / n
        hessian = np.zeros((len(w), len(w)))
        hessian[upper] = sums[len(w):]
        hessian = np.triu(hessian) + np.triu(hessian, 1).T
        return value + aim.cost(w), np.array(sums[:len(w)]) + reg * w, hessian + np.diag(reg)

    def values(trials: list[np.ndarray], delta: float):
        def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.array([_loss_terms(loss, x @ w, y, delta)[0].sum() for w in trials])

        return (yield terms, len(trials)) / n + [aim.cost(w) for w in trials]

    w = np.zeros(width + 1)
    for stage, delta in enumerate(deltas):
        final = stage == len(deltas) - 1
        stop = tol if final else max(tol, 1e-3 * delta)
        f0, g, h = yield from evaluate(w, delta)
        passes += 1
        damp = 1e-9
        log.debug("stage delta=%s start passes=%d f=%.12g", delta, passes, f0)
        for _ in range(max_iter):
            scale = max(np.trace(h) / (width + 1), 1e-12)
            damped = h + damp * scale * np.eye(width + 1)
            try:
                d = sparse_step(damped, g, w, l1) if l1 else -np.linalg.solve(damped, g)
            except np.linalg.LinAlgError:
                d = sparse_step(scale * np.eye(width + 1), g, w, l1)
            decrement = -float(g @ d) - l1 * float(np.abs(w + d)[:width].sum() - np.abs(w[:width]).sum())
            if decrement <= 0 and not l1:
                d, decrement = -g / scale, float(g @ g) / scale
            if decrement < stop * max(1.0, abs(f0)):
                break
            f1, g1, h1 = yield from evaluate(w + d, delta)
            passes += 1
            if f1 <= f0 - 1e-4 * decrement:
                w, f0, g, h = w + d, f1, g1, h1
                damp = max(damp / 10.0, 1e-12)
                continue
            trials = [w + s * d for s in steps]
            passes += 1
            chosen = None
            for s, tw, value in zip(steps, trials, (yield from values(trials, delta))):
                if value <= f0 - 1e-4 * s * decrement:
                    chosen = tw
                    break
            if chosen is None:
                damp *= 100.0
                if damp > 1e6:
                    break
                continue
            w = chosen
            f0, g, h = yield from evaluate(w, delta)
            passes += 1
        if loss == "hinge" and l2 > 0 and not l1 and delta < 1e-3:
            value, gap = yield from _hinge_gap(width, l2, w, delta)
            passes += 1
            log.debug("objective %.12g, gap %.3g at delta=%s", value, gap, delta)
            if gap <= HINGE_GAP * value:
                return NewtonResult(w, float(value), passes)
    # Smoothed this little, the hinge differs from the plain one by less than rounding.
    objective = (yield from values([w], 1e-12))[0] if loss == "hinge" else f0
    return NewtonResult(w, float(objective), passes + 1)


def minimise_all(design_df: DataFrame, width: int, n: int, aims: Sequence[Objective], tol: float = 1e-9,
                 max_iter: int = 40, deltas: Sequence[float] | None = None) -> list[NewtonResult]:
    """Minimise several objectives over the same rows by damped Newton steps; each pass serves all unfinished fits.

    The hinge is smoothed and the smoothing width halves with each stage, from
    1 to 6e-5, which bounds the gap to the minimum by 4e-5, warm-starting each stage and solving early stages only as
    finely as their width warrants.  A pass returns value, gradient and Hessian
    at a point; a full step that decreases the objective is taken directly,
    otherwise one more pass tries a ladder of step lengths.  With an L1 penalty
    a step minimises the quadratic model plus the penalty.  A hinge fit with an
    L2 penalty alone ends at the first stage whose duality gap is small enough.
    """
    fits = [_newton_steps(width, n, aim, tol, max_iter, deltas) for aim in aims]
    requests = {i: next(fit) for i, fit in enumerate(fits)}
    results: dict[int, NewtonResult] = {}
    while requests:
        asked = list(requests.values())

        def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.concatenate([part(x, y) for part, _ in asked])

        ends = np.cumsum([size for _, size in asked])
        sums = np.split(sum_over_rows(design_df, terms, int(ends[-1])), ends[:-1])
        for i, found in zip(list(requests), sums):
            try:
                requests[i] = fits[i].send(found)
            except StopIteration as end:
                results[i] = end.value
                del requests[i]
    return [results[i] for i in range(len(fits))]


def minimise(design_df: DataFrame, width: int, n: int, loss: str, l2: float,
             tol: float = 1e-9, max_iter: int = 40, deltas: Sequence[float] | None = None) -> NewtonResult:
    """Minimise mean loss + l2 / 2 * |w|^2 (intercept unpenalised); see :func:`minimise_all`."""
    return minimise_all(design_df, width, n, [Objective(loss, l2=l2)], tol, max_iter, deltas)[0]


# ----------------------------------------------------------------- scoring

def margin_column(weights: Sequence[float], features: str = "features") -> Column:
    """w.x + intercept for an array column, weights followed by the intercept."""
    w = [float(v) for v in weights]
    expr = F.lit(w[-1])
    for j, wj in enumerate(w[:-1]):
        expr = expr + at(F.col(features), j) * F.lit(wj)
    return expr


def weights_frame(spark, weights: Sequence[float], extra: dict | None = None) -> DataFrame:
    """One row per weight: index 0.. and weight (the intercept last)."""
    rows = [(i, float(v)) for i, v in enumerate(weights)]
    df = spark.createDataFrame(rows, "index int, weight double")
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df
