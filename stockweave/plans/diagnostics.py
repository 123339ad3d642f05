"""Model diagnostics on scored feature rows.

The stand-in scorer (``standin_scores``) gives every feature row with an RSI a
fixed probability, so every diagnostic here has an exact expected result.
The same functions take any scored frame ``(symbol, date, actual, prob_up)``,
e.g. the hold-out scores of trained models (see ``plans.models``).

Evaluation rows are 2025-01-30 < date <= 2025-02-28 unless given otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import evaluation as E
from stockweave.operators import model as MD
from stockweave.operators import scoring as SC
from stockweave.operators.calibration import apply_curves, fit_curves
from stockweave.operators.calls import weekly_vote
from stockweave.operators.drift import feature_drift
from stockweave.operators.drift import sentiment_lead_lag as lead_lag
from stockweave.operators.peers import closest_peers as peers_of
from stockweave.plans.market import FEATURES_CTE, load_current_bars, load_daily_sentiment, load_features
from stockweave.session import work_dir
from stockweave.sinks.tables import replace_table
from stockweave.sources import tables as src

EVAL_AFTER = "2025-01-30"
EVAL_THROUGH = "2025-02-28"
ROLLING_THRESHOLD = 0.475


def load_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores for every feature row with an RSI."""
    return SC.standin_scores(load_features(spark, data_dir))


def _eval_rows(spark, data_dir, after=EVAL_AFTER, through=EVAL_THROUGH):
    return E.in_window(load_standin(spark, data_dir), after, through)


def standin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed RSI-based probability per feature row, so that every diagnostic is exactly checkable."""
    return load_standin(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hold-out accuracy, precision, recall, F1, log loss and exact ROC AUC per symbol."""
    return E.classification_metrics(_eval_rows(spark, data_dir), threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol ROC points, one per distinct hold-out score."""
    return E.roc_curve(_eval_rows(spark, data_dir))


def youden_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol decision threshold maximising Youden's J (ties to the higher threshold)."""
    return E.youden_thresholds(E.roc_curve(_eval_rows(spark, data_dir)))


def confusion_at_tuned_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per symbol at its tuned threshold."""
    ev = _eval_rows(spark, data_dir)
    return E.confusion_at_threshold(ev, E.youden_thresholds(E.roc_curve(ev)))


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table by exact probability deciles per symbol."""
    return E.calibration_deciles(_eval_rows(spark, data_dir)).select(
        "symbol", "bin", "rows", "avg_pred", "frac_pos")


def approx_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table with deciles from a bounded-memory quantile sketch."""
    return E.approx_calibration_deciles(_eval_rows(spark, data_dir)).select(
        "symbol", "bin", "rows", "avg_pred", "frac_pos")


def approx_roc_auc(spark: SparkSession, data_dir: str, eval_end: str = EVAL_THROUGH,
                   max_error: float = 0.005) -> DataFrame:
    """Binned AUC per symbol; symbols whose binning error bound exceeds ``max_error``
    are recomputed exactly, so every value is within the bound."""
    ev = _eval_rows(spark, data_dir, EVAL_AFTER, eval_end)
    approx = E.approx_roc_auc(ev)
    ok = approx.filter(F.col("max_error") <= max_error).drop("max_error")
    redo = approx.filter(F.col("max_error") > max_error).select("symbol")
    exact = E.roc_auc(ev.join(redo, "symbol", "left_semi"), ["symbol"]).select(
        "symbol", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "negatives", "roc_auc")
    return ok.unionByName(exact)


def rolling_fold_evaluation(spark: SparkSession, data_dir: str, threshold: float = ROLLING_THRESHOLD) -> DataFrame:
    """Metrics of the fixed scorer on each weekly fold window, per fold and symbol."""
    return E.rolling_evaluate(load_standin(spark, data_dir), src.eval_folds(spark, data_dir), threshold)


def tuned_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics per symbol at that symbol's own tuned threshold."""
    ev = _eval_rows(spark, data_dir)
    return E.tuned_threshold_report(ev, E.youden_thresholds(E.roc_curve(ev)))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and model input, how far its values since the hold-out window are from those of the training rows."""
    return feature_drift(load_features(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hold-out scores with their probability corrected by each symbol's training rows; the curves are written
    as a table, so that later scores can use them."""
    scored = load_standin(spark, data_dir)
    curves = fit_curves(scored.where(F.col("date") <= F.lit(EVAL_AFTER).cast("date")))
    curves = replace_table(curves, target or work_dir(spark, "calibration_curves"))
    return apply_curves(E.in_window(scored, EVAL_AFTER, EVAL_THROUGH), curves).select(
        "symbol", "date", "actual", "prob_up", "calibrated_prob")


def closest_peers(spark: SparkSession, data_dir: str, top: int = 5, min_days: int = 250) -> DataFrame:
    """Per symbol, the others whose daily returns correlate most with its own."""
    return peers_of(load_current_bars(spark, data_dir), top, min_days)


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the correlation of news sentiment with returns up to five rows before and after."""
    return lead_lag(load_current_bars(spark, data_dir), load_daily_sentiment(spark, data_dir))


def weekly_call_from_scores(spark: SparkSession, data_dir: str, run_date: str = "2027-01-01",
                            target: str | None = None) -> DataFrame:
    """Weekly up-or-down call per watchlist symbol from its last seven scores, written as the
    published calls table."""
    calls = weekly_vote(load_standin(spark, data_dir), src.watchlist(spark, data_dir), run_date)
    return replace_table(calls, target or work_dir(spark, "weekly_calls"))


def split_row_counts(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END,
                     eval_end: str = MD.EVAL_END) -> DataFrame:
    """Feature rows per symbol in the train / eval / unused parts of the temporal split, by label."""
    return MD.split_row_counts(load_features(spark, data_dir), train_end, eval_end)


def class_weights(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END) -> DataFrame:
    """Balanced class weights per symbol and label from the training rows."""
    return MD.class_weights(MD.training_rows(load_features(spark, data_dir), train_end))


def feature_standardisation_stats(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END) -> DataFrame:
    """Training mean and scale per symbol and model input."""
    stats = MD.standardisation_stats(MD.training_rows(load_features(spark, data_dir), train_end))
    return stats.select("symbol", "feature", "non_null", "mean", "scale")


#: The fixed demonstration model applied by ``score_fixed_model``.
FIXED_MODEL = dict(features=["rsi", "band_position", "macd_histogram", "trend_3_day"],
                   means=[50.0, 0.0, 0.0, 0.0], scales=[10.0, 0.25, 1.0, 1.0],
                   coefficients=[1.0, 0.5, 0.8, 0.3], intercept=0.0)


def score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows scored with a fixed per-symbol logistic model: class, per-class probabilities
    and the predicted class's probability."""
    feats = load_features(spark, data_dir)
    models = SC.fixed_models(feats, **FIXED_MODEL)
    scored = SC.apply_models(feats, models)
    return scored.select("symbol", "date", "prob_up", "predicted_price_direction",
                         "predicted_price_direction_probs", "predicted_prob")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

STANDIN_CTE = FEATURES_CTE + """,
standin AS (
  SELECT symbol, date, price_direction AS actual, 1 / (1 + exp(-(rsi - 50) / 10)) AS prob_up,
         CAST(CASE WHEN 1 / (1 + exp(-(rsi - 50) / 10)) >= 0.5 THEN 1 ELSE -1 END AS BIGINT) AS predicted
  FROM features WHERE rsi IS NOT NULL),
ev AS (SELECT * FROM standin WHERE date > DATE '2025-01-30' AND date <= DATE '2025-02-28')"""


def metrics_sql(rows: str, keys: str, threshold: str, cols: str) -> str:
    """Metrics of ``rows`` per ``keys`` at ``threshold`` (an expression), with a
    brute-force pairwise AUC."""
    return f"""
conf AS (
  SELECT {keys}, count(*) AS rows,
         count(*) FILTER (WHERE prob_up >= {threshold} AND actual = 1) AS tp,
         count(*) FILTER (WHERE prob_up >= {threshold} AND actual <> 1) AS fp,
         count(*) FILTER (WHERE prob_up < {threshold} AND actual = 1) AS fn,
         count(*) FILTER (WHERE prob_up < {threshold} AND actual <> 1) AS tn,
         avg(-ln(least(greatest(CASE WHEN actual = 1 THEN prob_up ELSE 1 - prob_up END, 1e-15), 1 - 1e-15)))
           AS log_loss
  FROM {rows} GROUP BY {keys}),
pairs AS (
  SELECT {', '.join('p.' + k.strip() for k in keys.split(','))},
         avg(CASE WHEN p.prob_up > n.prob_up THEN 1.0 WHEN p.prob_up = n.prob_up THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM {rows} AS p JOIN {rows} AS n
    ON {' AND '.join(f'p.{k.strip()} = n.{k.strip()}' for k in keys.split(','))}
  WHERE p.actual = 1 AND n.actual <> 1 GROUP BY {', '.join('p.' + k.strip() for k in keys.split(','))}),
metrics AS (
  SELECT c.*, (tp + tn) / rows AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, a.roc_auc
  FROM conf AS c LEFT JOIN pairs AS a USING ({keys}))
SELECT {cols} FROM (
  SELECT *, CASE WHEN precision > 0 AND recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
  FROM metrics) AS m"""


STANDIN_SCORES_SQL = "WITH" + STANDIN_CTE + "\nSELECT symbol, date, actual, prob_up, predicted FROM standin"

CLASSIFICATION_METRICS_SQL = "WITH" + STANDIN_CTE + "," + metrics_sql(
    "ev", "symbol", "0.5", "symbol, rows, accuracy, precision, recall, f1, log_loss, roc_auc")

ROC_CTE = STANDIN_CTE + """,
thr AS (SELECT DISTINCT symbol, prob_up AS threshold FROM ev),
pts AS (
  SELECT t.symbol, t.threshold,
         count(*) FILTER (WHERE e.prob_up >= t.threshold AND e.actual = 1) AS true_positives,
         count(*) FILTER (WHERE e.prob_up >= t.threshold AND e.actual <> 1) AS false_positives,
         count(*) FILTER (WHERE e.prob_up < t.threshold AND e.actual <> 1) AS true_negatives,
         count(*) FILTER (WHERE e.prob_up < t.threshold AND e.actual = 1) AS false_negatives
  FROM thr AS t JOIN ev AS e USING (symbol) GROUP BY t.symbol, t.threshold),
roc AS (
  SELECT *, CASE WHEN true_positives + false_negatives > 0
                 THEN true_positives / (true_positives + false_negatives) END AS recall,
            CASE WHEN false_positives + true_negatives > 0
                 THEN false_positives / (false_positives + true_negatives) END AS fpr
  FROM pts),
roc_j AS (SELECT *, recall - fpr AS youden_j FROM roc),
youden AS (
  SELECT symbol, threshold, recall, fpr, youden_j FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY youden_j DESC, threshold DESC) AS _r
    FROM roc_j WHERE youden_j IS NOT NULL) AS t WHERE _r = 1)"""

ROC_CURVE_SQL = "WITH" + ROC_CTE + """
SELECT symbol, threshold, true_positives, false_positives, true_negatives, false_negatives, recall, fpr, youden_j
FROM roc_j"""

YOUDEN_SQL = "WITH" + ROC_CTE + "\nSELECT * FROM youden"

CONFUSION_SQL = "WITH" + ROC_CTE + """,
c AS (SELECT e.symbol, y.threshold, e.actual, e.prob_up >= y.threshold AS up FROM ev AS e JOIN youden AS y USING (symbol))
SELECT y.symbol, CAST(a.actual AS BIGINT) AS actual, y.threshold,
       (SELECT count(*) FROM c WHERE c.symbol = y.symbol AND c.up AND
               (CASE WHEN a.actual = 1 THEN c.actual = 1 ELSE c.actual <> 1 END)) AS predicted_up,
       (SELECT count(*) FROM c WHERE c.symbol = y.symbol AND NOT c.up AND
               (CASE WHEN a.actual = 1 THEN c.actual = 1 ELSE c.actual <> 1 END)) AS predicted_down
FROM youden AS y CROSS JOIN (VALUES (1), (-1)) AS a(actual)"""

CALIBRATION_SQL = "WITH" + STANDIN_CTE + """,
edges AS (SELECT symbol, quantile_cont(prob_up, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
          FROM ev GROUP BY symbol),
binned AS (
  SELECT ev.*, CAST(""" + " + ".join(f"CAST(e[{i}] < prob_up AS INTEGER)" for i in range(1, 10)) + """ AS BIGINT) AS bin
  FROM ev JOIN edges USING (symbol))
SELECT symbol, bin, count(*) AS rows, avg(prob_up) AS avg_pred, avg(CASE WHEN actual = 1 THEN 1.0 ELSE 0.0 END)
       AS frac_pos
FROM binned GROUP BY symbol, bin"""

ROLLING_SQL = "WITH" + STANDIN_CTE + """,
fr AS (SELECT f.fold_id, f.train_end, f.test_start, f.test_end, s.* FROM standin AS s
       JOIN eval_folds AS f ON s.date > f.train_end AND s.date <= f.test_end),""" + metrics_sql(
    "fr", "fold_id, train_end, test_start, test_end, symbol", "0.475",
    "fold_id, train_end, test_start, test_end, symbol, rows, accuracy, precision, recall, roc_auc")

TUNED_REPORT_SQL = "WITH" + ROC_CTE + """,
tv AS (SELECT ev.*, y.threshold FROM ev JOIN youden AS y USING (symbol)),""" + metrics_sql(
    "tv", "symbol, threshold", "threshold",
    "symbol, threshold, rows, accuracy, precision, recall, f1, log_loss, roc_auc")

WEEKLY_CALL_SQL = "WITH" + STANDIN_CTE + """,
last7 AS (SELECT symbol, predicted FROM (
            SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _r FROM standin) AS t
          WHERE _r <= 7),
votes AS (SELECT symbol, sum(predicted) AS s FROM last7 GROUP BY symbol)
SELECT w.symbol, CAST(CASE WHEN v.s > 0 THEN 1 ELSE -1 END AS BIGINT) AS predicted_weekly_direction,
       CASE WHEN v.s > 0 THEN 'up' ELSE 'down' END AS direction_label,
       CAST(date_trunc('week', DATE '2027-01-01') AS DATE) + 7 AS start_date,
       CAST(date_trunc('week', DATE '2027-01-01') AS DATE) + 11 AS end_date
FROM watchlist AS w LEFT JOIN votes AS v USING (symbol)"""

SPLIT_COUNTS_SQL = "WITH" + FEATURES_CTE + """
SELECT symbol, CASE WHEN date <= DATE '2025-01-30' THEN 'train' WHEN date <= DATE '2025-02-28' THEN 'eval'
                    ELSE 'unused' END AS split,
       count(*) AS rows, count(*) FILTER (WHERE price_direction = 1) AS up,
       count(*) FILTER (WHERE price_direction = -1) AS down
FROM features GROUP BY 1, 2"""

TRAIN_CTE = FEATURES_CTE + """,
train AS (SELECT * FROM features WHERE date <= DATE '2025-01-30')"""

CLASS_WEIGHTS_SQL = "WITH" + TRAIN_CTE + """,
per AS (SELECT symbol, price_direction, count(*) AS rows FROM train GROUP BY 1, 2)
SELECT symbol, price_direction, rows,
       sum(rows) OVER (PARTITION BY symbol) / (count(*) OVER (PARTITION BY symbol) * rows) AS weight
FROM per"""

_MODEL_INPUTS = MD.MODEL_FEATURES

STANDARDISATION_SQL = "WITH" + TRAIN_CTE + """,
long AS (SELECT t.symbol, x.feature, x.v FROM train AS t, LATERAL (VALUES """ + ", ".join(
    f"('{n}', CAST(t.{n} AS DOUBLE))" for n in _MODEL_INPUTS) + """) AS x(feature, v))
SELECT symbol, feature, count(v) AS non_null, avg(v) AS mean,
       CASE WHEN stddev_samp(v) IS NULL OR stddev_samp(v) = 0 THEN 1.0 ELSE stddev_samp(v) END AS scale
FROM long GROUP BY symbol, feature"""

SCORE_FIXED_MODEL_SQL = "WITH" + FEATURES_CTE + """,
z AS (
  SELECT symbol, date,
         0.0 + (((0.0 + coalesce(1.0 * (rsi - 50.0) / 10.0, 0.0))
                 + coalesce(0.5 * (band_position - 0.0) / 0.25, 0.0))
                 + coalesce(0.8 * (macd_histogram - 0.0) / 1.0, 0.0))
                 + coalesce(0.3 * (trend_3_day - 0.0) / 1.0, 0.0) AS z
  FROM features),
p AS (SELECT symbol, date, 1 / (1 + exp(-z)) AS prob_up FROM z)
SELECT symbol, date, prob_up, CAST(CASE WHEN prob_up >= 0.5 THEN 1 ELSE -1 END AS BIGINT) AS predicted_price_direction,
       [{'label': CAST(1 AS BIGINT), 'prob': prob_up}, {'label': CAST(-1 AS BIGINT), 'prob': 1 - prob_up}]
         AS predicted_price_direction_probs,
       CASE WHEN prob_up >= 0.5 THEN prob_up ELSE 1 - prob_up END AS predicted_prob
FROM p"""

FEATURE_DRIFT_SQL = "WITH" + FEATURES_CTE + """,
long AS (SELECT f.symbol, f.date <= DATE '2025-01-30' AS train, x.feature, x.v FROM features AS f, LATERAL (VALUES """ + ", ".join(
    f"('{n}', CAST(f.{n} AS DOUBLE))" for n in _MODEL_INPUTS) + """) AS x(feature, v)
         WHERE f.date <= DATE '2025-01-30' OR f.date > DATE '2025-02-28'),
totals AS (SELECT symbol, feature, count(v) FILTER (WHERE train) AS train_values, count(v) FILTER (WHERE NOT train) AS recent_values,
                  avg(v) FILTER (WHERE train) AS train_mean, avg(v) FILTER (WHERE NOT train) AS recent_mean
           FROM long GROUP BY symbol, feature HAVING count(DISTINCT train) = 2),
running AS (SELECT symbol, feature, count(*) FILTER (WHERE train) OVER w AS a, count(*) FILTER (WHERE NOT train) OVER w AS b
            FROM long WHERE v IS NOT NULL WINDOW w AS (PARTITION BY symbol, feature ORDER BY v))
SELECT t.*, max(abs(a / nullif(train_values, 0) - b / nullif(recent_values, 0))) AS distance
FROM totals AS t LEFT JOIN running USING (symbol, feature) GROUP BY ALL"""

SENTIMENT_LEAD_LAG_SQL = "WITH" + FEATURES_CTE + """,
numbered AS (
  SELECT c.symbol, row_number() OVER w AS n, s.sentiment_score AS score, c.close / nullif(lag(c.close) OVER w, 0) - 1 AS change
  FROM current_bars AS c LEFT JOIN daily_sentiment AS s USING (symbol, date) WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date)),
pairs AS (
  SELECT a.symbol, CAST(lags.lag AS INTEGER) AS lag, a.score, b.change
  FROM numbered AS a CROSS JOIN range(-5, 6) AS lags(lag)
  LEFT JOIN numbered AS b ON b.symbol = a.symbol AND b.n = a.n + lags.lag AND a.score IS NOT NULL AND b.change IS NOT NULL)
SELECT symbol, lag, count(change) AS pairs,
       CASE WHEN count(DISTINCT change) > 1 AND count(DISTINCT score) FILTER (WHERE change IS NOT NULL) > 1
            THEN corr(score, change) END AS correlation
FROM pairs GROUP BY symbol, lag"""


# Every run of neighbouring scores is averaged: a score's value is the greatest, over the runs' starts up to it,
# of the least average of a run from there that reaches it.
CALIBRATE_SQL = "WITH" + STANDIN_CTE + """,
counts AS (SELECT symbol, prob_up, count(*) AS n, count(*) FILTER (WHERE actual = 1) AS up
           FROM standin WHERE date <= DATE '2025-01-30' GROUP BY symbol, prob_up),
placed AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS ns, sum(up) OVER w AS ups
           FROM counts WINDOW w AS (PARTITION BY symbol ORDER BY prob_up)),
runs AS (SELECT a.symbol, a.i AS first, b.i AS last, (b.ups - a.ups + a.up) / (b.ns - a.ns + a.n) AS average
         FROM placed AS a JOIN placed AS b ON a.symbol = b.symbol AND a.i <= b.i),
least_average AS (SELECT symbol, last AS i, min(average) OVER (PARTITION BY symbol, first ORDER BY last DESC) AS value FROM runs),
curve AS (SELECT p.symbol, p.prob_up, max(l.value) AS value FROM placed AS p JOIN least_average AS l USING (symbol, i) GROUP BY ALL),
lowest AS (SELECT symbol, min(value) AS value FROM curve GROUP BY symbol)
SELECT e.symbol, e.date, e.actual, e.prob_up, coalesce(c.value, l.value) AS calibrated_prob
FROM ev AS e JOIN lowest AS l USING (symbol) ASOF LEFT JOIN curve AS c ON e.symbol = c.symbol AND e.prob_up >= c.prob_up"""

CLOSEST_PEERS_SQL = "WITH" + FEATURES_CTE + """,
changes AS (SELECT symbol, date, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS change FROM current_bars),
pairs AS (SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.change, b.change) AS correlation
          FROM changes AS a JOIN changes AS b ON a.date = b.date AND a.symbol <> b.symbol
          WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY a.symbol, b.symbol
          HAVING count(*) >= 250 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT symbol, CAST(row_number() OVER w AS INTEGER) AS rank, peer, common_days, correlation
FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) QUALIFY rank <= 5"""
