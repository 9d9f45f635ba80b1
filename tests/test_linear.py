"""Linear fitting: descent matches a direct loop, exact solvers meet their optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.operators import linear


def _data(spark, n=300, p=3, seed=0, binary=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * np.array([1.0, 3.0, 0.5])[:p] + 1.0
    y = x @ np.array([0.5, -0.2, 1.0])[:p] + rng.normal(scale=0.3, size=n)
    if binary:
        y = (y > np.median(y)).astype(float)
    rows = [(list(map(float, xi)), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    d, width = linear.design(df, width=p)
    return d.persist(), width, x, y


def _loop(x, y, loss, penalty, reg, step, iters):
    z = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(z.shape[1])
    w[-1] = 1.0
    for t in range(1, iters + 1):
        m = z @ w
        if loss == "squared":
            r = m - y
        elif loss == "logistic":
            r = 1 / (1 + np.exp(-m)) - y
        else:
            s = 2 * y - 1
            r = np.where(s * m < 1, -s, 0.0)
        g = z.T @ r / len(y)
        eta = step / np.sqrt(t)
        if penalty == "l2":
            w = (1 - eta * reg) * w - eta * g
        elif penalty == "l1":
            v = w - eta * g
            w = np.sign(v) * np.maximum(np.abs(v) - eta * reg, 0)
        else:
            w = w - eta * g
    return w


@pytest.mark.parametrize("loss", ["squared", "logistic", "hinge"])
@pytest.mark.parametrize("penalty", ["none", "l1", "l2"])
def test_descent_matches_direct_loop(spark, loss, penalty):
    d, width, x, y = _data(spark, binary=loss != "squared")
    model = linear.GradientDescent(loss, penalty, 0.05, 0.05, 6)
    linear.descend(d, width, [model])
    expected = _loop(x, y, loss, penalty, 0.05, 0.05, 6)
    assert np.allclose(model.weights, expected, rtol=1e-9, atol=1e-12)


def test_descent_reports_divergence(spark):
    d, width, x, y = _data(spark)
    model = linear.GradientDescent("squared", "none", 0.0, 50.0, 400)
    linear.descend(d, width, [model])
    assert model.diverged


def test_least_squares_and_ridge_closed_form(spark):
    d, width, x, y = _data(spark)
    mom = linear.moments(d, width)
    z = np.column_stack([x, np.ones(len(y))])
    assert np.allclose(linear.least_squares(mom), np.linalg.lstsq(z, y, rcond=None)[0], atol=1e-9)
    alpha = 3.0
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(width), xc.T @ yc)
    got = linear.least_squares(mom, alpha / len(y))
    assert np.allclose(got[:-1], w, atol=1e-9)
    assert got[-1] == pytest.approx(y.mean() - x.mean(0) @ w)


def test_lasso_optimality(spark):
    d, width, x, y = _data(spark)
    alpha = 0.05
    w = linear.lasso(linear.moments(d, width), alpha)
    resid = y - x @ w[:-1] - w[-1]
    c = (x * resid[:, None]).mean(0)
    assert abs(resid.mean()) < 1e-6
    for j in range(width):
        assert abs(c[j]) <= alpha + 1e-5
        if w[j] != 0:
            assert c[j] == pytest.approx(alpha * np.sign(w[j]), abs=1e-5)


def test_hinge_minimum_beats_perturbations(spark):
    d, width, x, y = _data(spark, n=200, binary=True, seed=4)
    res = linear.minimise(d, width, len(y), "hinge", 0.01)
    s = 2 * y - 1

    def objective(w):
        return np.mean(np.maximum(0, 1 - s * (x @ w[:-1] + w[-1]))) + 0.005 * np.sum(w[:-1] ** 2)

    assert res.objective == pytest.approx(objective(res.weights), rel=1e-9)
    rng = np.random.default_rng(1)
    for _ in range(300):
        trial = res.weights + rng.normal(scale=1e-2, size=res.weights.shape)
        assert objective(trial) >= res.objective * (1 - 1e-4)


def test_logistic_newton_gradient_vanishes(spark):
    d, width, x, y = _data(spark, binary=True, seed=2)
    l2 = 1.0 / len(y)
    res = linear.minimise(d, width, len(y), "logistic", l2)
    z = np.column_stack([x, np.ones(len(y))])
    p = 1 / (1 + np.exp(-(z @ res.weights)))
    g = z.T @ (p - y) / len(y) + np.append(l2 * res.weights[:-1], 0.0)
    assert np.max(np.abs(g)) < 1e-6
