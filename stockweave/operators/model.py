"""Temporal split, class weights, standardisation and per-symbol logistic fits.

Training data per symbol is the symbol's feature rows up to ``train_end``:
one row per trading day, so a symbol's training set is bounded by the
calendar, not by the size of the bar log. ``train_models`` standardises,
weighs and fits in one grouped pass, one group per symbol. That lets thousands
of symbols train in one job instead of one MLlib job per symbol.

Objective (minimised exactly by damped Newton steps):

    sum_i w_i * logloss(y_i, p_i) / sum_i w_i + (lambda / 2) * ||beta||^2,
    p_i = 1 / (1 + exp(-(b + beta . x_i)))

with y = 1 for price_direction = 1, else 0; balanced class weights w; inputs
standardised with training means and scales, NULL -> 0; the intercept b is
not penalised. A symbol with one class gets beta = 0 and b = +/-30.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockweave.schemas import MODEL_FEATURES

TRAIN_END = "2025-01-30"
EVAL_END = "2025-02-28"
L2 = 0.01
ONE_CLASS_INTERCEPT = 30.0


def split_label(train_end=TRAIN_END, eval_end=EVAL_END):
    d = F.col("date")
    return (F.when(d <= F.lit(train_end).cast("date"), F.lit("train"))
            .when(d <= F.lit(eval_end).cast("date"), F.lit("eval")).otherwise(F.lit("unused")))


def with_training_flag(features: DataFrame, train_end=TRAIN_END, eval_end=EVAL_END) -> DataFrame:
    """``is_training_data``: TRUE up to train_end, FALSE up to eval_end, NULL after."""
    d = F.col("date")
    flag = (F.when(d <= F.lit(train_end).cast("date"), F.lit(True))
            .when(d <= F.lit(eval_end).cast("date"), F.lit(False)))
    return features.withColumn("is_training_data", flag)


def temporal_split(features: DataFrame, train_end=TRAIN_END, eval_end=EVAL_END) -> DataFrame:
    return features.withColumn("split", split_label(train_end, eval_end))


def training_rows(features: DataFrame, train_end=TRAIN_END) -> DataFrame:
    """Rows dated on or before ``train_end``; all rows when it is None."""
    if train_end is None:
        return features
    return features.filter(F.col("date") <= F.lit(train_end).cast("date"))


def split_row_counts(features: DataFrame, train_end=TRAIN_END, eval_end=EVAL_END) -> DataFrame:
    s = temporal_split(features, train_end, eval_end)
    return s.groupBy("symbol", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_direction") == 1).cast("long").alias("up"),
        F.count_if(F.col("price_direction") == -1).cast("long").alias("down"))


def class_weights(train: DataFrame, label: str = "price_direction", keys=("symbol",)) -> DataFrame:
    """weight = n / (k * rows) per model key and label, n training rows and k labels present."""
    keys = list(keys)
    per = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("rows"))
    w = per.withColumns({
        "_n": F.sum("rows").over(_by_key(keys)),
        "_k": F.count(F.lit(1)).over(_by_key(keys)),
    })
    return w.select(*keys, label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


def _by_key(keys):
    from pyspark.sql import Window
    return Window.partitionBy(*keys)


def standardisation_stats(train: DataFrame, features: list[str] | None = None, keys=("symbol",)) -> DataFrame:
    """(symbol, feature, non_null, mean, scale) over training rows, per model key.

    One wide grouped aggregate (partial aggregation before the shuffle), then
    the small per-symbol result is unpivoted; the training rows themselves are
    never multiplied by the number of inputs.
    """
    names = features or MODEL_FEATURES
    aggs = []
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    keys = list(keys)
    wide = train.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i).alias("pos"), F.col(f"n{i}").alias("non_null"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd")) for i, n in enumerate(names)])).alias("f"))
    sd = F.col("f.sd")
    scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return long.select(*keys, "f.feature", "f.pos", "f.non_null", "f.mean", scale.alias("scale"))


def model_inputs(train: DataFrame, stats: DataFrame, weights: DataFrame,
                 features: list[str] | None = None, label: str = "price_direction",
                 keys=("symbol",)) -> DataFrame:
    """Training rows as (keys..., x array<double> standardised with NULL -> 0, y, w)."""
    names = features or MODEL_FEATURES
    keys = list(keys)
    packed = stats.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean", "scale"))).alias("_st"))
    packed = packed.select(*keys, F.col("_st.mean").alias("means"), F.col("_st.scale").alias("scales"))
    rows = train.join(packed, keys, "inner")
    rows = rows.join(weights.select(*keys, label, F.col("weight").alias("w")), [*keys, label], "inner")
    xs = [F.coalesce((F.col(n).cast("double") - F.col("means")[i]) / F.col("scales")[i], F.lit(0.0))
          for i, n in enumerate(names)]
    y = (F.col(label) == 1).cast("double")
    return rows.select(*keys, F.array(*xs).alias("x"), y.alias("y"), "w")


def newton_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, lam: float = L2,
               tol: float = 1e-12, max_iter: int = 100, start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Minimise the weighted, L2-penalised logistic objective; returns (intercept, beta).

    ``start`` (intercept first) saves steps if it is near the optimum.
    """
    n, d = x.shape
    if n == 0:
        return 0.0, np.zeros(d)
    if np.all(y == y[0]):
        return (ONE_CLASS_INTERCEPT if y[0] == 1 else -ONE_CLASS_INTERCEPT), np.zeros(d)
    xa = np.hstack([np.ones((n, 1)), x])
    wn = w / w.sum()
    pen = np.full(d + 1, lam)
    pen[0] = 0.0
    theta = np.zeros(d + 1) if start is None else start

    def objective(t):
        z = xa @ t
        return float(np.sum(wn * (np.logaddexp(0.0, z) - y * z)) + 0.5 * np.sum(pen * t * t))

    f = objective(theta)
    for _ in range(max_iter):
        z = xa @ theta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = xa.T @ (wn * (p - y)) + pen * theta
        hess = (xa * (wn * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        hess[0, 0] += 1e-12
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while True:
            cand = theta - t * step
            fc = objective(cand)
            if fc <= f + 1e-4 * t * -float(grad @ step) or t < 1e-10:
                break
            t *= 0.5
        theta, f_old, f = cand, f, fc
        if np.max(np.abs(grad)) < tol or abs(f_old - f) < 1e-16:
            break
    return float(theta[0]), theta[1:]


FIT_FIELDS = [
    T.StructField("intercept", T.DoubleType()), T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
]


def _fit_group(lam: float, keys: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["x"].tolist(), dtype=float) if len(pdf) else np.zeros((0, 0))
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        b, beta = newton_fit(x, y, w, lam)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"intercept": [b], "coefficients": [beta.tolist()], "n_train": [len(pdf)]})
        return pd.DataFrame(out)
    return fit


def fit_logistic_by_symbol(inputs: DataFrame, lam: float = L2, keys=("symbol",)) -> DataFrame:
    """One (keys..., intercept, coefficients, n_train) row per model key of ``inputs``."""
    keys = list(keys)
    schema = T.StructType([inputs.schema[k] for k in keys] + FIT_FIELDS)
    return inputs.groupBy(*keys).applyInPandas(_fit_group(lam, keys), schema)


NUMBERS = pa.list_(pa.float64())
MODEL_FIELDS = {"means": NUMBERS, "scales": NUMBERS, "coefficients": NUMBERS, "intercept": pa.float64(),
                "n_train": pa.int64(), "n_up": pa.int64(), "n_down": pa.int64()}
MODEL_TYPES = "means array<double>, scales array<double>, coefficients array<double>, intercept double, n_train long, n_up long, n_down long"


def fit_rows(x: np.ndarray, label: np.ndarray, lam: float = L2, start: np.ndarray | None = None) -> dict:
    """One model from inputs as they are (NaN where missing): standardised, with balanced classes.

    Means, scales and weights are those of ``standardisation_stats`` and ``class_weights``.
    """
    known = ~np.isnan(x)
    count = known.sum(axis=0)
    low, high = np.where(known, x, np.inf).min(axis=0), np.where(known, x, -np.inf).max(axis=0)
    # Equal values have no spread, however their mean is rounded.
    means = np.where(low == high, low, np.where(known, x, 0.0).sum(axis=0) / np.maximum(count, 1))
    centred = np.where(known, x - means, 0.0)
    scales = np.sqrt((centred ** 2).sum(axis=0) / np.maximum(count - 1, 1))
    scales[scales == 0] = 1.0
    _, kind, rows = np.unique(label, return_inverse=True, return_counts=True)
    intercept, beta = newton_fit(centred / scales, (label == 1).astype(float), len(label) / (len(rows) * rows[kind]), lam, start=start)
    return {"means": [m if n else None for m, n in zip(means.tolist(), count)], "scales": scales.tolist(), "coefficients": beta.tolist(),
            "intercept": intercept, "n_train": len(label), "n_up": int((label == 1).sum()), "n_down": int((label == -1).sum())}


def train_models(features: DataFrame, train_end=TRAIN_END, lam: float = L2,
                 names: list[str] | None = None, label: str = "price_direction",
                 keys=("symbol",), cutoffs: list[date] | None = None) -> DataFrame:
    """Model table: (keys..., features, means, scales, coefficients, intercept, n_train, n_up, n_down).

    ``label`` names the +/-1 target column; training rows with a NULL label are left out.
    ``keys`` names the model key (one model per symbol by default); with
    ``train_end=None`` every given row is a training row. ``cutoffs`` asks for a model per key
    and cut-off, in a column ``train_end``, from the rows up to each. A key's rows are
    shuffled once, whatever the number of its models.
    """
    names = names or MODEL_FEATURES
    keys = list(keys)
    train = training_rows(features, train_end).filter(F.col(label).isNotNull()).dropna(subset=keys)
    ends = {} if cutoffs is None else {"train_end": pa.date32()}

    def fit(rows: pa.Table) -> pa.Table:
        x, y, days = np.column_stack([rows[f"x{i}"].to_numpy() for i in range(len(names))]), rows["y"].to_numpy(), rows["day"].to_numpy()
        key = {f"k{i}": rows[f"k{i}"][0].as_py() for i in range(len(keys))}
        found, start = [], None
        for end in [None] if cutoffs is None else sorted(cutoffs):
            known = slice(None) if end is None else days <= np.datetime64(end)
            if len(y[known]):
                model = fit_rows(x[known], y[known], lam, start)
                # The next optimum is close to this one.
                start = np.array([model["intercept"], *model["coefficients"]]) if any(model["coefficients"]) else None
                found.append({**key, "train_end": end, **model})
        return pa.Table.from_pylist(found, pa.schema([*(rows.schema.field(k) for k in key), *ends.items(), *MODEL_FIELDS.items()]))

    inputs = train.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)), F.col("date").alias("day"), F.col(label).alias("y"),
                          *(F.col(n).cast("double").alias(f"x{i}") for i, n in enumerate(names)))
    columns = [f"k{i} {features.schema[k].dataType.simpleString()}" for i, k in enumerate(keys)] + ["train_end date"] * len(ends)
    models = inputs.groupBy(*(f"k{i}" for i in range(len(keys)))).applyInArrow(fit, ", ".join([*columns, MODEL_TYPES]))
    return models.select(*(F.col(f"k{i}").alias(k) for i, k in enumerate(keys)), *ends, F.array(*[F.lit(n) for n in names]).alias("features"),
                         *MODEL_FIELDS)


def fit_without_groups(train: DataFrame, groups: dict[str, list[str]], label: str, lam: float = L2) -> DataFrame:
    """Per symbol, a model with all inputs (``left_out`` is 'none') and one without each group of them.

    All models of a symbol are fitted in one task from one matrix of standardised inputs. An
    input that is left out has the coefficient 0.
    """
    names = [name for group in groups.values() for name in group]
    stats = standardisation_stats(train, names)
    inputs = model_inputs(train, stats, class_weights(train, label), names, label)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x, y, w = np.array(rows["x"].tolist(), float), rows["y"].to_numpy(), rows["w"].to_numpy()
        found = []
        for left_out in ("none", *groups):
            kept = np.array([name not in groups.get(left_out, ()) for name in names])
            coefficients = np.zeros(len(names))
            intercept, coefficients[kept] = newton_fit(x[:, kept], y, w, lam)
            found.append((rows["symbol"].iloc[0], left_out, intercept, coefficients.tolist()))
        return pd.DataFrame(found, columns=["symbol", "left_out", "intercept", "coefficients"])

    fits = inputs.groupBy("symbol").applyInPandas(fit, "symbol string, left_out string, intercept double, coefficients array<double>")
    scales = stats.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("pos", "mean", "scale"))).alias("st"))
    return fits.join(scales, "symbol").select("symbol", "left_out", F.array(*map(F.lit, names)).alias("features"), F.col("st.mean").alias("means"),
                                              F.col("st.scale").alias("scales"), "coefficients", "intercept")


#: Folders of a model table. Listing and replacing one folder per symbol takes longer than the models themselves.
MODEL_PARTS = 16


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Store the model table, replacing only the models of the symbols given; returns the whole table.

    Models lie in a fixed number of parts by symbol, and only the parts of these symbols are written
    again. A table that has a folder per symbol keeps them.
    """
    from stockweave.session import ensure_checkpoint_dir
    from stockweave.sinks.tables import read_back, replace_partitions, table_exists
    spark, schema = models.sparkSession, models.schema
    stored = _read_models(spark, path) if table_exists(spark, path) else None
    if stored is not None and "part" not in stored.columns:
        replace_partitions(models, path, ["symbol"])
        return read_back(spark, path, schema)
    models = models.withColumn("part", F.pmod(F.crc32(F.col("symbol").cast("binary")), F.lit(MODEL_PARTS)).cast("int"))
    if stored is not None:
        ensure_checkpoint_dir(spark)
        models = models.checkpoint()
        others = stored.join(models.select("part").distinct(), "part", "left_semi").join(models.select("symbol"), "symbol", "left_anti")
        models = models.unionByName(others, allowMissingColumns=True)
    replace_partitions(models, path, ["part"], sort_within=["symbol"])
    return read_back(spark, path, schema)


def load_models(spark, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored models, optionally only some symbols (other parts of the sorted files are skipped)."""
    models = _read_models(spark, path).drop("part")
    if symbols is not None:
        models = models.filter(F.col("symbol").isin(list(symbols)))
    return models


def _read_models(spark, path: str) -> DataFrame:
    from stockweave.sinks.tables import read_partitioned
    return read_partitioned(spark, path, {"symbol": "string", "part": "int"})
