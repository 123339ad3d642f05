"""Backtests, drift and lead-lag against reference SQL; stored and pooled models against plain fits."""

import os

import numpy as np
import pytest
from oracle import assert_same, run_sql
from pyspark.sql import functions as F
from table_paths import data_dir

from stockweave.operators import model as MD
from stockweave.operators.pooled import train_pooled_model
from stockweave.plans import backtests as B
from stockweave.plans import diagnostics as D
from stockweave.plans import indicators as I
from stockweave.plans import models as P


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (B.backtest_weekly_calls, B.BACKTEST_SQL, ["symbol", "week_start"]),
    (B.call_strategy_returns, B.STRATEGY_SQL, ["week_start"]),
    (D.feature_drift_report, D.FEATURE_DRIFT_SQL, ["symbol", "feature"]),
    (D.sentiment_lead_lag, D.SENTIMENT_LEAD_LAG_SQL, ["symbol", "lag"]),
])
def test_job_matches_reference_sql(spark, job, sql, key, folder):
    assert_same(job(spark, data_dir(folder)), run_sql(data_dir(folder), sql), key=key, rel=1e-8, abs_=1e-8)


def test_pooled_fit_equals_a_fit_on_one_machine(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(3, 5, (500, 3))
    up = x[:, 0] - x[:, 2] + rng.normal(0, 4, 500) > 0
    rows = [(*map(float, r), None if k % 50 == 0 else 1 if u else -1) for k, (r, u) in enumerate(zip(x, up))]
    rows[7] = (None, *rows[7][1:])
    train = spark.createDataFrame(rows, "a double, b double, c double, label long")
    model = train_pooled_model(train, ["a", "b", "c"], "label").first()

    known = [r for r in rows if r[3] is not None]
    values = np.array([r[:3] for r in known], float)
    scaled = np.nan_to_num((values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0, ddof=1))
    y = np.array([r[3] == 1 for r in known], float)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    intercept, beta = MD.newton_fit(scaled, y, weight)
    assert np.allclose([model.intercept, *model.coefficients], [intercept, *beta], rtol=1e-6)
    assert (model.n_train, model.n_up) == (490, int(y.sum()))
    assert train_pooled_model(train.where("label = 1"), ["a"], "label").first().intercept == 30
    assert train_pooled_model(train.where("label = 9"), ["a"], "label").count() == 0


def test_pooled_model_is_compared_on_every_symbol(spark):
    found = P.train_pooled_model(spark, data_dir("odd")).toPandas()
    assert len(found) and found["symbol"].is_unique and (found["test_rows"] > 0).all()
    assert found["pooled_log_loss"].between(0, 3).all()
    assert (found["own_log_loss"].isna() == (found["train_rows"] == 0)).all()


def test_retraining_one_symbol_leaves_the_others_untouched(spark, scratch, monkeypatch):
    folder = data_dir("sf0.01")
    P.train_direction_models(spark, folder, target=scratch)
    columns = ["symbol", "coefficients", "intercept", "n_train"]
    before = {r.symbol: r for r in MD.load_models(spark, scratch).select(columns).collect()}
    assert not P.retrain_selected_models(spark, folder, scratch, []).where("retrained").count()
    # ZQX was listed after the first cut-off and gets its first model; names are case-sensitive.
    after = P.retrain_selected_models(spark, folder, scratch, ["ZQX", "ZQX", "BDZK", "bprz"])
    assert {(r.symbol, str(r.train_end)) for r in after.where("retrained").collect()} == {("ZQX", "2026-12-31"), ("BDZK", "2026-12-31")}
    after = {r.symbol: r for r in after.select(columns).collect()}
    assert {s: after[s] == before.get(s) for s in after} == {"ZQX": False, "BDZK": False, "BPRZ": True, "ASGV": True}
    assert after["BDZK"].n_train > before["BDZK"].n_train

    # Jobs that are given stored models train none.
    monkeypatch.setattr(MD, "train_models", None)
    calls = P.forecast_from_stored_models(spark, folder, scratch).toPandas()
    assert set(calls["scored_rows"]) <= {0, 7} and calls["mean_prob_up"].isna().sum() == (calls["scored_rows"] == 0).sum()
    assert P.model_report(spark, folder, scratch).count() and P.holdout_evaluation_record(spark, folder, models_dir=scratch).count()
    assert P.fitted_rolling_evaluation(spark, folder, models_dir=scratch).where(F.col("rows") > 0).count()


def test_each_group_is_left_out_of_its_own_model(spark):
    rows = P.next_day_rows(spark, data_dir("odd"), P.MODEL_FEATURES)
    train = P.labelled_by(rows, MD.TRAIN_END)
    models = {(r.symbol, r.left_out): r for r in MD.fit_without_groups(train, P.INPUT_GROUPS, "next_direction").collect()}
    names = [n for group in P.INPUT_GROUPS.values() for n in group]
    assert sorted(names) == sorted(P.MODEL_FEATURES)
    for group, inputs in P.INPUT_GROUPS.items():
        kept = [n for n in names if n not in inputs]
        for model in MD.train_models(train, None, names=kept, label="next_direction").collect():
            found = models[model.symbol, group]
            assert np.allclose([c for n, c in zip(names, found.coefficients) if n in kept], model.coefficients, atol=1e-6)
            assert all(c == 0 for n, c in zip(names, found.coefficients) if n in inputs)
    report = P.ablate_input_groups(spark, data_dir("odd")).toPandas()
    assert (report.groupby("symbol")["left_out"].nunique() == 5).all() and (report.groupby("symbol")["test_rows"].nunique() == 1).all()


def test_only_better_models_replace_stored_ones(spark, scratch):
    folder = data_dir("sf0.01")
    P.train_next_day_models(spark, folder, scratch)
    before = {r.symbol: r for r in MD.load_models(spark, scratch).collect()}
    report = {r.symbol: r for r in P.promote_better_models(spark, folder, scratch).collect()}
    after = {r.symbol: r for r in MD.load_models(spark, scratch).collect()}
    assert "ZQX" in report and report["ZQX"].promoted and report["ZQX"].stored_log_loss is None
    for symbol, row in report.items():
        if symbol in before:
            better = row.test_rows > 0 and row.new_log_loss < row.stored_log_loss
            assert row.promoted == better and (after[symbol] == before[symbol]) == (not better)
        assert after[symbol].train_end == row.model_train_end


def test_vendor_indicators_are_replicated(spark):
    found = I.replicate_vendor_indicators(spark, data_dir("sf0.1")).toPandas().sort_values(["symbol", "date"])
    assert len(found) and not found.duplicated(["symbol", "date"]).any()
    # The vendor revised a few closes after computing its values; most days agree in all twelve.
    off = found["differs"].map(len) > 0
    assert 0 < off.mean() < 0.3, off.mean()
    first_off = found[off].groupby("symbol").size()
    assert set(found["symbol"]) - set(first_off.index), "a history without revisions agrees throughout"


def test_a_model_table_has_few_folders_and_replaces_only_given_symbols(spark, scratch):
    models = spark.range(100).select(F.format_string("S%03d", "id").alias("symbol"), F.col("id").cast("double").alias("intercept"))
    MD.save_models(models, f"{scratch}/models")
    newer = models.where("intercept < 5").withColumn("intercept", F.col("intercept") - 1000)
    saved = MD.save_models(newer.union(spark.createDataFrame([("000001", 7.0)], newer.schema)), f"{scratch}/models")
    expected = {f"S{i:03d}": float(i - 1000 if i < 5 else i) for i in range(100)} | {"000001": 7.0}
    for found in (saved, MD.load_models(spark, f"{scratch}/models")):
        assert found.columns == ["symbol", "intercept"]
        assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert len([f for f in os.listdir(f"{scratch}/models") if "=" in f]) <= MD.MODEL_PARTS


def test_a_model_table_with_a_folder_per_symbol_stays_in_use(spark, scratch):
    models = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, intercept double")
    models.write.partitionBy("symbol").parquet(f"{scratch}/models")
    MD.save_models(models.where("symbol = 'B'").withColumn("intercept", F.lit(3.0)), f"{scratch}/models")
    assert {r.symbol: r.intercept for r in MD.load_models(spark, f"{scratch}/models").collect()} == {"A": 1.0, "B": 3.0}
