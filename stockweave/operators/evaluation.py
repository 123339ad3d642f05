"""Diagnostics of scored rows ``(symbol, date, actual, prob_up, ...)``.

``actual`` is the +/-1 label and ``prob_up`` the probability of class 1. Every
function is grouped (by symbol by default, or any key list), so thousands of
symbols are evaluated in one job; nothing is collected to the driver.

Exact ROC AUC is computed from counts per distinct score: AUC = sum over
scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N), i.e. the chance that a
random positive outscores a random negative with ties counting half. The
per-score counts come from a partially aggregated groupBy, so the window that
accumulates them only sees distinct scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.joins import expand_days, join_small

LOG_LOSS_EPS = 1e-15


def _thr(threshold) -> Column:
    if isinstance(threshold, Column):
        return threshold
    if isinstance(threshold, str):
        return F.col(threshold)
    return F.lit(float(threshold))


def in_window(scored: DataFrame, after, through) -> DataFrame:
    """Rows with after < date <= through."""
    return scored.filter((F.col("date") > F.lit(after).cast("date")) & (F.col("date") <= F.lit(through).cast("date")))


def score_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Positives and negatives per key and distinct score."""
    return scored.groupBy(*keys, "prob_up").agg(
        F.count_if(F.col("actual") == 1).cast("long").alias("pos"),
        F.count_if(F.col("actual") != 1).cast("long").alias("neg"))


def _rank_sums(counts: DataFrame, keys: list[str], sums: tuple[str, ...] = ()) -> DataFrame:
    """Per key: the AUC numerator ``_wins``, positives, negatives and the totals of
    the ``sums`` columns, from per-score counts (keys, prob_up, pos, neg, ...)."""
    w = Window.partitionBy(*keys).orderBy("prob_up").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return below.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
        F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
        *[F.sum(c).alias(c) for c in sums])


def _auc() -> Column:
    return F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.col("_wins") / (F.col("positives") * F.col("negatives")))


def roc_auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Exact AUC per key (NULL when a class is absent), with positives and negatives."""
    agg = _rank_sums(score_counts(scored, keys), keys)
    return agg.select(*keys, "positives", "negatives", _auc().alias("roc_auc"))


def classification_metrics(scored: DataFrame, threshold=0.5, keys: list[str] | None = None) -> DataFrame:
    """rows, accuracy, precision, recall, f1, log_loss and roc_auc per key.

    ``threshold`` is a number or the name of a column holding a per-row threshold.
    precision is NULL with no predicted positives, recall with no actual
    positives, and f1 unless both are positive.
    """
    keys = keys or ["symbol"]
    up = F.col("prob_up") >= _thr(threshold)
    pos = F.col("actual") == 1
    p_actual = F.when(pos, F.col("prob_up")).otherwise(1 - F.col("prob_up"))
    loss = -F.log(F.least(F.greatest(p_actual, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS)))
    # One partially aggregated pass: confusion counts and log-loss sums per distinct
    # score, which also feed the rank sums of the AUC.
    counts = scored.groupBy(*keys, "prob_up").agg(
        F.count_if(pos).cast("long").alias("pos"), F.count_if(F.col("actual") != 1).cast("long").alias("neg"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(up & pos).cast("long").alias("tp"), F.count_if(up & ~pos).cast("long").alias("fp"),
        F.count_if(~up & pos).cast("long").alias("fn"), F.count_if(~up & ~pos).cast("long").alias("tn"),
        F.sum(loss).alias("_loss"), F.count(loss).alias("_scored"))
    conf = _rank_sums(counts, keys, ("rows", "tp", "fp", "fn", "tn", "_loss", "_scored"))
    c = F.col
    precision = F.when(c("tp") + c("fp") > 0, c("tp") / (c("tp") + c("fp")))
    recall = F.when(c("tp") + c("fn") > 0, c("tp") / (c("tp") + c("fn")))
    log_loss = F.when(c("_scored") > 0, c("_loss") / c("_scored"))
    m = conf.select(*keys, "rows", ((c("tp") + c("tn")) / c("rows")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), log_loss.alias("log_loss"),
                    _auc().alias("roc_auc"))
    m = m.withColumn("f1", F.when((c("precision") > 0) & (c("recall") > 0),
                                  2 * c("precision") * c("recall") / (c("precision") + c("recall"))))
    return m.select(*keys, "rows", "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc")


def roc_curve(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One point per key and distinct score t, predicting positive when prob_up >= t."""
    keys = keys or ["symbol"]
    counts = score_counts(scored, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("prob_up").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys)
    pts = counts.select(*keys, F.col("prob_up").alias("threshold"),
                        F.sum("pos").over(w).cast("long").alias("true_positives"),
                        F.sum("neg").over(w).cast("long").alias("false_positives"),
                        F.sum("pos").over(tot).cast("long").alias("_p"),
                        F.sum("neg").over(tot).cast("long").alias("_n"))
    c = F.col
    pts = pts.withColumns({
        "true_negatives": c("_n") - c("false_positives"),
        "false_negatives": c("_p") - c("true_positives"),
        "recall": F.when(c("_p") > 0, c("true_positives") / c("_p")),
        "fpr": F.when(c("_n") > 0, c("false_positives") / c("_n")),
    })
    pts = pts.withColumn("youden_j", c("recall") - c("fpr"))
    return pts.select(*keys, "threshold", "true_positives", "false_positives", "true_negatives",
                      "false_negatives", "recall", "fpr", "youden_j")


def youden_thresholds(roc: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the ROC point with the greatest Youden's J; ties go to the highest threshold."""
    keys = keys or ["symbol"]
    # J times both class sizes is a whole number, so equal points compare as equal.
    up, down = F.col("true_positives") + F.col("false_negatives"), F.col("false_positives") + F.col("true_negatives")
    rank = F.col("true_positives") * down - F.col("false_positives") * up
    best = (roc.filter(F.col("youden_j").isNotNull())
            .groupBy(*keys).agg(F.max(F.struct(rank.alias("rank"), "threshold", "recall", "fpr", "youden_j")).alias("b")))
    return best.select(*keys, "b.threshold", "b.recall", "b.fpr", "b.youden_j")


def confusion_at_threshold(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Two rows per symbol of ``thresholds`` (actual 1 and -1) with predicted up/down counts."""
    rows = scored.join(thresholds.select("symbol", "threshold"), "symbol", "inner")
    up = F.col("prob_up") >= F.col("threshold")
    pos = F.col("actual") == 1
    agg = rows.groupBy("symbol", "threshold").agg(
        F.count_if(pos & up).cast("long").alias("pu"), F.count_if(pos & ~up).cast("long").alias("pd"),
        F.count_if(~pos & up).cast("long").alias("nu"), F.count_if(~pos & ~up).cast("long").alias("nd"))
    both = agg.select("symbol", "threshold", F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("actual"), F.col("pu").alias("predicted_up"),
                 F.col("pd").alias("predicted_down")),
        F.struct(F.lit(-1).cast("long").alias("actual"), F.col("nu").alias("predicted_up"),
                 F.col("nd").alias("predicted_down")))).alias("r"))
    return both.select("symbol", "r.actual", "threshold", "r.predicted_up", "r.predicted_down")


def _binned(scored: DataFrame, edges: DataFrame) -> DataFrame:
    rows = scored.join(edges, "symbol", "inner")
    bin_ = F.size(F.filter(F.col("edges"), lambda e: e < F.col("prob_up"))).cast("long")
    return rows.groupBy("symbol", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prob_up").alias("avg_pred"),
        F.avg((F.col("actual") == 1).cast("double")).alias("frac_pos"))


def calibration_deciles(scored: DataFrame, q: int = 10) -> DataFrame:
    """Reliability table: bins by exact probability quantiles (linear interpolation),
    closed on the right; one row per non-empty bin."""
    probs = [i / q for i in range(1, q)]
    edges = scored.groupBy("symbol").agg(F.percentile("prob_up", probs).alias("edges"))
    return _binned(scored, edges)


def approx_calibration_deciles(scored: DataFrame, q: int = 10, accuracy: int = 10_000) -> DataFrame:
    """As ``calibration_deciles`` with edges from a bounded-memory quantile sketch
    (rank error at most 1/accuracy of n)."""
    probs = [i / q for i in range(1, q)]
    edges = scored.groupBy("symbol").agg(F.percentile_approx("prob_up", probs, accuracy).alias("edges"))
    return _binned(scored, edges)


def approx_roc_auc(scored: DataFrame, bins: int = 1 << 20) -> DataFrame:
    """AUC per symbol from scores rounded onto ``bins`` equal-width cells of [0, 1].

    Counts are pre-aggregated per (symbol, cell) before the shuffle, so work per
    symbol is bounded by the cell count, not the row count. Pairs in one cell
    count half; the absolute error is at most half the share of
    positive-negative pairs that share a cell, which this also reports as
    ``max_error``.
    """
    cell = F.least(F.floor(F.col("prob_up") * bins), F.lit(bins - 1)).cast("long")
    counts = scored.groupBy("symbol", cell.alias("cell")).agg(
        F.count_if(F.col("actual") == 1).cast("long").alias("pos"),
        F.count_if(F.col("actual") != 1).cast("long").alias("neg"))
    w = Window.partitionBy("symbol").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = below.groupBy("symbol").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
        F.sum(F.col("pos") * F.col("neg") * 0.5).alias("_tied"),
        F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"))
    pn = F.col("positives") * F.col("negatives")
    return (agg.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
            .select("symbol", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "negatives",
                    (F.col("_wins") / pn).alias("roc_auc"), (F.col("_tied") / pn).alias("max_error")))


def rolling_evaluate(scored: DataFrame, folds: DataFrame, threshold=0.475) -> DataFrame:
    """Evaluate fixed scores on each fold window train_end < date <= test_end, per fold and symbol.

    Each fold is expanded to the days of its window and joined to the scores on
    the day, so the join is a hash join whatever the number of folds; the
    expanded table is broadcast when its size check passes. A row counts in
    every fold it falls in.
    """
    f = expand_days(folds.select("fold_id", "train_end", "test_start", "test_end"), "train_end", "test_end", "date")
    rows = join_small(scored, f, "date", "inner")
    keys = ["fold_id", "train_end", "test_start", "test_end", "symbol"]
    m = classification_metrics(rows, threshold, keys)
    return m.select(*keys, "rows", "accuracy", "precision", "recall", "roc_auc")


def tuned_threshold_report(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """classification_metrics at each symbol's own threshold."""
    rows = scored.join(thresholds.select("symbol", "threshold"), "symbol", "inner")
    m = classification_metrics(rows, "threshold", ["symbol", "threshold"])
    return m.select("symbol", "threshold", "rows", "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc")


def concat_metrics(frames: list[DataFrame]) -> DataFrame:
    """Stack metric rows by column name (across folds, symbols or models)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
