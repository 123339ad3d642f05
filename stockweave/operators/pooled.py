"""One logistic model over the rows of all symbols, fitted where the rows lie.

The objective is that of ``newton_fit``. Each Newton step is one pass: every task adds up the
objective, gradient and Hessian over its own rows, and only these sums, a few hundred numbers
whatever the size of the data, are combined and solved on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators.model import L2, ONE_CLASS_INTERCEPT, class_weights, standardisation_stats

#: A step is taken if it lowers the objective by this share of what its slope promises.
ENOUGH = 1e-4
MOST_PASSES = 200


def objective_sums(rows: DataFrame, theta: np.ndarray) -> np.ndarray:
    """Sums over (x, y, w): weights, weighted log loss, its gradient and its Hessian, in one array.

    ``theta`` is the intercept followed by the coefficients.
    """
    size = len(theta)

    def add_up(batches):
        sums = np.zeros(2 + size + size * size)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, size - 1)
            x = np.hstack([np.ones((len(x), 1)), x])
            y, w = (batch.column(name).to_numpy() for name in ("y", "w"))
            z = x @ theta
            p = 1 / (1 + np.exp(-z))
            sums += np.concatenate([[w.sum(), w @ (np.logaddexp(0, z) - y * z)], x.T @ (w * (p - y)),
                                    ((x * (w * p * (1 - p))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "part"])

    total = rows.mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("sum"))
    result = np.zeros(2 + size + size * size)
    for row in total.collect():
        result[row.place] = row.sum
    return result


def fit_distributed(rows: DataFrame, inputs: int, lam: float = L2, tol: float = 1e-10) -> np.ndarray:
    """Minimise the weighted, L2-penalised log loss over (x, y, w); returns intercept and coefficients.

    ``rows`` are read once per step, so they should be stored. Raises if the optimum is not
    reached, which a convex objective with a penalty does not allow for finite inputs.
    """
    penalty = np.append(0.0, np.full(inputs, lam))

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = objective_sums(rows, theta)
        weight, size = sums[0], inputs + 1
        return (sums[1] / weight + penalty @ theta ** 2 / 2, sums[2:2 + size] / weight + penalty * theta,
                sums[2 + size:].reshape(size, size) / weight + np.diag(penalty))

    theta = np.zeros(inputs + 1)
    value, gradient, hessian = evaluate(theta)
    share = 1.0
    for _ in range(MOST_PASSES):
        if np.abs(gradient).max() < tol:
            return theta
        step = np.linalg.solve(hessian, gradient)
        tried = theta - share * step
        found = evaluate(tried)
        if found[0] <= value - ENOUGH * share * (gradient @ step) + 1e-15:
            theta, (value, gradient, hessian), share = tried, found, 1.0
        else:
            share /= 2
    raise ArithmeticError(f"no optimum after {MOST_PASSES} passes; largest gradient {np.abs(gradient).max():.3g}")


def train_pooled_model(train: DataFrame, names: list[str], label: str, lam: float = L2) -> DataFrame:
    """One model over all training rows, as a model table row without a symbol.

    Means, scales and class weights are taken over all rows together; NULL inputs count as the
    mean. Rows with one label only give the constant model of that label; no rows, no model.
    """
    spark = train.sparkSession
    pool = train.where(F.col(label).isNotNull()).select(F.lit(0).alias("pool"), label, *names)
    # One row per input and one per label, at any size of the data.
    stats = standardisation_stats(pool, names, ["pool"]).orderBy("pos").collect()
    weights = {r[label]: r for r in class_weights(pool, label, ["pool"]).collect()}
    rows = {y: weights[y].rows if y in weights else 0 for y in (1, -1)}
    means, scales = [s.mean for s in stats], [s.scale for s in stats]
    if not weights:
        theta = None
    elif len(weights) == 1:
        theta = np.append(ONE_CLASS_INTERCEPT if rows[1] else -ONE_CLASS_INTERCEPT, np.zeros(len(names)))
    else:
        x = [F.coalesce((F.col(n).cast("double") - F.lit(m)) / F.lit(s), F.lit(0.0)) for n, m, s in zip(names, means, scales)]
        inputs = pool.select(F.array(*x).alias("x"), (F.col(label) == 1).cast("double").alias("y"),
                             F.when(F.col(label) == 1, weights[1].weight).otherwise(weights[-1].weight).alias("w"))
        theta = fit_distributed(inputs.checkpoint(), len(names), lam)
    fitted = [] if theta is None else [(names, means, scales, theta[1:].tolist(), float(theta[0]), sum(rows.values()), rows[1], rows[-1])]
    return spark.createDataFrame(fitted, "features array<string>, means array<double>, scales array<double>, "
                                         "coefficients array<double>, intercept double, n_train long, n_up long, n_down long")
