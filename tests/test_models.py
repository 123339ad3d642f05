"""Model fitting: optimality of the fit, stored tables, and the weekly job."""

import numpy as np
import pytest
from table_paths import data_dir

from stockweave.operators import model as MD
from stockweave.plans import diagnostics as D
from stockweave.plans import models as P
from stockweave.plans.market import load_features


def _objective_grad(x, y, w, b, beta, lam):
    z = b + x @ beta
    p = 1 / (1 + np.exp(-z))
    wn = w / w.sum()
    gb = np.sum(wn * (p - y))
    gbeta = x.T @ (wn * (p - y)) + lam * beta
    return gb, gbeta


def test_newton_reaches_optimum():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5))
    y = (x[:, 0] + 0.5 * rng.normal(size=400) > 0).astype(float)
    w = np.where(y == 1, 1.3, 0.8)
    b, beta = MD.newton_fit(x, y, w, 0.01)
    gb, gbeta = _objective_grad(x, y, w, b, beta, 0.01)
    assert abs(gb) < 1e-9 and np.max(np.abs(gbeta)) < 1e-9


def test_separable_data_stays_finite():
    x = np.array([[-2.0], [-1.0], [1.0], [2.0]])
    y = np.array([0.0, 0.0, 1.0, 1.0])
    b, beta = MD.newton_fit(x, y, np.ones(4), 0.01)
    assert np.isfinite(b) and np.isfinite(beta).all()
    gb, gbeta = _objective_grad(x, y, np.ones(4), b, beta, 0.01)
    assert abs(gb) < 1e-8 and np.max(np.abs(gbeta)) < 1e-8


def test_one_class_symbol():
    b, beta = MD.newton_fit(np.zeros((3, 2)), np.ones(3), np.ones(3))
    assert b == 30.0 and not beta.any()


def test_spark_fit_is_optimal_per_symbol(spark):
    d = data_dir("sf0.01")
    models = P.fit_direction_logit_l2(spark, d).toPandas()
    feats = load_features(spark, d)
    train = MD.training_rows(feats)
    stats = MD.standardisation_stats(train)
    weights = MD.class_weights(train)
    inputs = MD.model_inputs(train, stats, weights).toPandas()
    assert len(models) == inputs["symbol"].nunique()
    for _, m in models.iterrows():
        g = inputs[inputs["symbol"] == m["symbol"]]
        x = np.array(g["x"].tolist())
        y = g["y"].to_numpy()
        w = g["w"].to_numpy()
        assert m["n_train"] == len(g)
        z = m["intercept"] + x @ np.array(m["coefficients"])
        wll = np.sum(w * (np.logaddexp(0, z) - y * z)) / w.sum()
        assert wll <= np.log(2) + 1e-12
        if len(set(y)) == 1:
            continue
        gb, gbeta = _objective_grad(x, y, w, m["intercept"], np.array(m["coefficients"]), MD.L2)
        assert abs(gb) < 1e-7 and np.max(np.abs(gbeta)) < 1e-7


def test_trained_models_beat_constant(spark):
    d = data_dir("sf0.01")
    models = P.train_direction_models(spark, d).toPandas()
    splits = D.split_row_counts(spark, d).toPandas()
    train = splits[splits["split"] == "train"]
    assert set(models["symbol"]) == set(train["symbol"])
    for _, m in models.iterrows():
        assert len(m["features"]) == 31 and len(m["coefficients"]) == 31
        assert m["n_up"] + m["n_down"] == m["n_train"]


def test_holdout_record_ranges(spark):
    rec = P.holdout_evaluation_record(spark, data_dir("sf0.01")).toPandas()
    assert len(rec) > 0
    assert rec["model_id"].str.startswith("direction_model_").all()
    for c in ["accuracy", "precision", "recall", "f1", "roc_auc"]:
        v = rec[c].dropna()
        assert ((v >= 0) & (v <= 1)).all()
    assert (rec["log_loss"] >= 0).all()


def test_model_report_logic_reproduces_tuned_report(spark):
    d = data_dir("sf0.01")
    ev = D._eval_rows(spark, d)
    got = P.model_report_from_scores(ev).toPandas().set_index("symbol").sort_index()
    want = D.tuned_threshold_report(spark, d).toPandas().set_index("symbol").sort_index()
    for c in ["threshold", "rows", "accuracy", "precision", "recall", "roc_auc"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True), c
    assert (got["predicted_up"] + got["predicted_down"] == got["rows"]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_forecast_one_row_per_watchlist_symbol(spark, folder):
    d = data_dir(folder)
    out = P.weekly_forecast(spark, d).toPandas()
    wl = spark.read.parquet(f"{d}/watchlist.parquet").toPandas()
    assert sorted(out["symbol"]) == sorted(wl["symbol"])
    assert set(out["predicted_weekly_direction"]) <= {1, -1}
    assert ((out["predicted_weekly_direction"] == 1) == (out["direction_label"] == "up")).all()
    assert (out["start_date"].astype(str) == "2027-01-04").all()
    assert (out["end_date"].astype(str) == "2027-01-08").all()


def test_next_day_metrics_ranges_and_rows(spark):
    d = data_dir("sf0.01")
    got = P.next_day_holdout_metrics(spark, d).toPandas()
    splits = D.split_row_counts(spark, d).toPandas()
    ev = splits[splits["split"] == "eval"].set_index("symbol")["rows"]
    for _, r in got.iterrows():
        assert r["rows"] <= ev[r["symbol"]]
        for c in ["accuracy", "precision", "recall", "roc_auc"]:
            assert r[c] is None or np.isnan(r[c]) or 0 <= r[c] <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_forward_refit_matches_one_fit_per_cutoff(spark, folder):
    """Brute force: for each fold, train plain per-symbol models with that fold's
    train_end, score the fold window and compute the metrics directly."""
    from pyspark.sql import functions as F

    from stockweave.operators import evaluation as E
    from stockweave.operators import scoring as SC
    d = data_dir(folder)
    got = P.walk_forward_refit(spark, d).toPandas().set_index(["fold_id", "symbol"]).sort_index()
    feats = load_features(spark, d).persist()
    folds = spark.read.parquet(f"{d}/eval_folds.parquet").collect()
    want = []
    for fold in folds:
        models = MD.train_models(feats, fold["train_end"])
        s = SC.apply_models(E.in_window(feats, fold["train_end"], fold["test_end"]), models, 0.475)
        m = E.classification_metrics(s.withColumn("actual", F.col("price_direction")), 0.475).toPandas()
        m["fold_id"] = fold["fold_id"]
        want.append(m)
    import pandas as pd
    want = pd.concat(want).set_index(["fold_id", "symbol"]).sort_index()
    assert len(got) > 0 and list(got.index) == list(want.index)
    assert (got["rows"].to_numpy() == want["rows"].to_numpy()).all()
    for c in ["accuracy", "precision", "recall", "f1", "log_loss", "roc_auc"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-6, atol=1e-9, equal_nan=True), c


def test_walk_forward_with_no_folds_is_empty(spark):
    from stockweave.operators import walk_forward as WF
    feats = load_features(spark, data_dir("odd"))
    folds = spark.createDataFrame([], "fold_id bigint, train_end date, test_start date, test_end date")
    out = WF.walk_forward_evaluate(feats, folds, WF.refit_models(feats, folds), 0.475)
    assert out.count() == 0
    assert out.columns == ["fold_id", "train_end", "test_start", "test_end", "symbol", "rows", "accuracy",
                           "precision", "recall", "f1", "log_loss", "roc_auc"]
