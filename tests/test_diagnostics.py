"""Diagnostics: reference SQL on stored tables, plus the hand-worked example."""

import pytest
from table_paths import data_dir
from oracle import assert_same, run_sql

from stockweave.operators import evaluation as E
from stockweave.plans import diagnostics as D

CASES = [
    ("standin_scores", D.standin_scores, D.STANDIN_SCORES_SQL, ["symbol", "date"]),
    ("classification_metrics", D.classification_metrics, D.CLASSIFICATION_METRICS_SQL, ["symbol"]),
    ("roc_curve", D.roc_curve, D.ROC_CURVE_SQL, ["symbol", "threshold"]),
    ("youden_thresholds", D.youden_thresholds, D.YOUDEN_SQL, ["symbol"]),
    ("confusion_at_tuned_threshold", D.confusion_at_tuned_threshold, D.CONFUSION_SQL, ["symbol", "actual"]),
    ("calibration_deciles", D.calibration_deciles, D.CALIBRATION_SQL, ["symbol", "bin"]),
    ("rolling_fold_evaluation", D.rolling_fold_evaluation, D.ROLLING_SQL, ["fold_id", "symbol"]),
    ("tuned_threshold_report", D.tuned_threshold_report, D.TUNED_REPORT_SQL, ["symbol"]),
    ("weekly_call_from_scores", D.weekly_call_from_scores, D.WEEKLY_CALL_SQL, ["symbol"]),
    ("split_row_counts", D.split_row_counts, D.SPLIT_COUNTS_SQL, ["symbol", "split"]),
    ("class_weights", D.class_weights, D.CLASS_WEIGHTS_SQL, ["symbol", "price_direction"]),
    ("feature_standardisation_stats", D.feature_standardisation_stats, D.STANDARDISATION_SQL,
     ["symbol", "feature"]),
    ("score_fixed_model", D.score_fixed_model, D.SCORE_FIXED_MODEL_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), run_sql(d, sql), key=key, rel=1e-8, abs_=1e-8)


def _toy(spark):
    rows = [("A", "2025-02-03", 1, 0.9), ("A", "2025-02-04", -1, 0.8),
            ("A", "2025-02-05", 1, 0.7), ("A", "2025-02-06", -1, 0.1)]
    return spark.createDataFrame(rows, "symbol string, d string, actual long, prob_up double").selectExpr(
        "symbol", "to_date(d) AS date", "actual", "prob_up")


def test_hand_worked_auc_youden_confusion(spark):
    s = _toy(spark)
    m = E.classification_metrics(s).collect()[0]
    assert m["roc_auc"] == pytest.approx(0.75)
    y = E.youden_thresholds(E.roc_curve(s)).collect()[0]
    assert y["threshold"] == 0.9 and y["youden_j"] == pytest.approx(0.5)
    assert y["recall"] == pytest.approx(0.5) and y["fpr"] == 0
    conf = {r["actual"]: (r["predicted_up"], r["predicted_down"])
            for r in E.confusion_at_threshold(s, E.youden_thresholds(E.roc_curve(s))).collect()}
    assert conf == {1: (1, 1), -1: (0, 2)}


def test_approx_auc_within_bound(spark):
    d = data_dir("sf0.01")
    exact = {r["symbol"]: r["roc_auc"] for r in D.classification_metrics(spark, d).collect()}
    approx = D.approx_roc_auc(spark, d).collect()
    assert approx
    for r in approx:
        assert abs(r["roc_auc"] - exact[r["symbol"]]) <= 0.01


def test_approx_calibration_close_to_exact(spark):
    d = data_dir("sf0.01")
    exact = {(r["symbol"], r["bin"]): r for r in D.calibration_deciles(spark, d).collect()}
    approx = D.approx_calibration_deciles(spark, d).collect()
    n = {}
    for r in exact.values():
        n[r["symbol"]] = n.get(r["symbol"], 0) + r["rows"]
    total = {}
    for r in approx:
        total[r["symbol"]] = total.get(r["symbol"], 0) + r["rows"]
        e = exact.get((r["symbol"], r["bin"]))
        if e is not None:
            assert abs(r["rows"] - e["rows"]) <= 0.02 * n[r["symbol"]] + 1
    assert total == n
