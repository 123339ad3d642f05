"""Per-symbol direction models: training, hold-out evaluation, diagnostics and
the weekly forecast.

The label is the same-day direction (close >= previous close). Because the
previous close and the close-to-close difference are model inputs, hold-out
metrics of these models measure how well the label is reconstructed, not
forecasting skill; ``forward_direction_labels`` gives a next-day label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import evaluation as E
from stockweave.operators import model as MD
from stockweave.operators import pooled as PL
from stockweave.operators import scoring as SC
from stockweave.operators import walk_forward as WF
from stockweave.operators.bars import current_bars
from stockweave.operators.calls import summarised_calls, weekly_vote
from stockweave.operators.features import (
    SIGNAL_COLUMNS, build_features, build_panel, forward_direction_labels, latest_rows, next_rows)
from stockweave.plans.diagnostics import ROLLING_THRESHOLD
from stockweave.plans.market import load_current_bars, load_daily_sentiment, load_features
from stockweave.schemas import INDICATORS, MODEL_FEATURES
from stockweave.session import work_dir
from stockweave.sinks.tables import replace_table
from stockweave.sources import tables as src


def fit_direction_logit_l2(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END,
                           lam: float = MD.L2, target: str | None = None) -> DataFrame:
    """L2-penalised weighted logistic fit per symbol; stores the model rows with
    features, means and scales, and returns (symbol, intercept, coefficients, n_train)."""
    models = MD.train_models(load_features(spark, data_dir), train_end, lam)
    stored = replace_table(models, target or work_dir(spark, "logit_models"))
    return stored.select("symbol", "intercept", "coefficients", "n_train")


def train_direction_models(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END,
                           target: str | None = None) -> DataFrame:
    """Train and store one model per symbol (replacing each symbol's stored model), with its training cut-off."""
    models = MD.train_models(load_features(spark, data_dir), train_end)
    stored = MD.save_models(models.withColumn("train_end", F.lit(train_end).cast("date")),
                            target or work_dir(spark, "direction_models"))
    return stored.drop("train_end")


def retrain_selected_models(spark: SparkSession, data_dir: str, models_dir: str, symbols: Sequence[str] = ("ZQX",),
                            train_end: str = "2026-12-31") -> DataFrame:
    """Retrain the stored models of some symbols on all their rows up to ``train_end``.

    Only these symbols' bars are read, and only their part of the model table is replaced;
    every other model keeps its values to the last bit. A symbol without rows keeps its model.
    Returns the whole table; ``retrained`` marks the models of this run.
    """
    chosen = F.col("symbol").isin(*set(symbols))
    features = build_features(current_bars(src.bar_history(spark, data_dir).where(chosen)), load_daily_sentiment(spark, data_dir))
    trained = MD.train_models(features, train_end).withColumn("train_end", F.lit(train_end).cast("date")).checkpoint()
    if not trained.isEmpty():
        MD.save_models(trained, models_dir)
    marks = trained.select("symbol", F.lit(True).alias("retrained"))
    return MD.load_models(spark, models_dir).join(marks, "symbol", "left").select(
        "symbol", "train_end", F.coalesce("retrained", F.lit(False)).alias("retrained"), "n_train", "n_up", "n_down",
        "coefficients", "intercept")


def forecast_from_stored_models(spark: SparkSession, data_dir: str, models_dir: str, run_date: str = "2027-01-01",
                                out_dir: str | None = None) -> DataFrame:
    """Publish the weekly calls from stored models; nothing is trained.

    Each watchlist symbol's latest seven feature rows are scored and vote on its call. A
    symbol without a model or rows is called down, with no scored rows.
    """
    out = out_dir or work_dir(spark, "stored_model_calls")
    latest = latest_rows(load_features(spark, data_dir), 7).drop("rank")
    scored = replace_table(SC.apply_models(latest, MD.load_models(spark, models_dir)).select(
        "symbol", "date", "prob_up", "predicted_price_direction"), f"{out}/weekly_predictions")
    return replace_table(summarised_calls(scored, src.watchlist(spark, data_dir), run_date), f"{out}/published_calls")


def next_day_rows(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Feature rows with the symbol's next date and its direction as ``next_direction`` and ``actual``, where there is one."""
    features = build_features(load_current_bars(spark, data_dir), load_daily_sentiment(spark, data_dir))
    # There is a feature row for every bar, so the labels come from the windows that the features use.
    return next_rows(features, names).where("next_direction is not null").select(
        "symbol", "date", *names, "next_date", "next_direction", F.col("next_direction").alias("actual"))


def labelled_by(rows: DataFrame, train_end: str) -> DataFrame:
    """Rows whose label was known on ``train_end``: the next row is not later."""
    return rows.where(F.col("next_date") <= F.lit(train_end).cast("date"))


#: Every model input, by what it comes from.
INPUT_GROUPS = {
    "indicators": INDICATORS, "signals": SIGNAL_COLUMNS, "sentiment": ["sentiment_score", "news_count"],
    "prices": ["close", "volume", "moving_avg_7_day", "moving_avg_30_day", "prev_close", "prev_close_2", "prev_close_3",
               "price_diff_1_day", "trend_3_day"]}


def ablate_input_groups(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END, eval_end: str = MD.EVAL_END) -> DataFrame:
    """Next-day log loss per symbol with all inputs and without each group of them; a group helps where it rises without it."""
    rows = next_day_rows(spark, data_dir, MODEL_FEATURES).checkpoint()
    models = MD.fit_without_groups(labelled_by(rows, train_end), INPUT_GROUPS, "next_direction").checkpoint()
    scored = SC.apply_models(E.in_window(rows, train_end, eval_end), models, extra=("left_out",))
    return E.classification_metrics(scored, keys=["symbol", "left_out"]).select(
        "symbol", "left_out", F.col("rows").alias("test_rows"), "log_loss")


def train_next_day_models(spark: SparkSession, data_dir: str, target: str, train_end: str = MD.TRAIN_END) -> DataFrame:
    """Train and store one next-day model per symbol, with its training cut-off."""
    train = labelled_by(next_day_rows(spark, data_dir, MODEL_FEATURES), train_end)
    models = MD.train_models(train, None, label="next_direction")
    return MD.save_models(models.withColumn("train_end", F.lit(train_end).cast("date")), target)


def promote_better_models(spark: SparkSession, data_dir: str, models_dir: str, train_end: str = "2026-09-30",
                          test_end: str = "2026-12-31") -> DataFrame:
    """Train newer next-day models, and store those that beat the stored one on days that neither has seen.

    A symbol without a stored model gets its new one; all other stored models stay as they are.
    """
    rows = next_day_rows(spark, data_dir, MODEL_FEATURES).checkpoint()
    test = E.in_window(rows, train_end, test_end)
    stored = MD.load_models(spark, models_dir).checkpoint()
    new = MD.train_models(labelled_by(rows, train_end), None, label="next_direction")
    new = new.withColumn("train_end", F.lit(train_end).cast("date")).checkpoint()

    def losses(models: DataFrame, name: str) -> DataFrame:
        return E.classification_metrics(SC.apply_models(test, models)).select("symbol", F.col("log_loss").alias(name))

    better = F.coalesce(F.col("stored_end").isNull() | (F.col("new_log_loss") < F.col("stored_log_loss")), F.lit(False))
    compared = (new.select("symbol").join(stored.select("symbol", F.col("train_end").alias("stored_end")), "symbol", "left")
                .join(test.groupBy("symbol").agg(F.count("*").alias("test_rows")), "symbol", "left")
                .join(losses(stored, "stored_log_loss"), "symbol", "left").join(losses(new, "new_log_loss"), "symbol", "left")
                .withColumn("promoted", better).checkpoint())
    winners = new.join(compared.where("promoted").select("symbol"), "symbol", "left_semi")
    if not winners.isEmpty():
        MD.save_models(winners, models_dir)
    kept_end = F.when(F.col("promoted"), F.lit(train_end).cast("date")).otherwise(F.col("stored_end"))
    return compared.select("symbol", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "stored_log_loss", "new_log_loss",
                           "promoted", kept_end.alias("model_train_end"))


#: Inputs that mean the same for every symbol: none depends on the level of its price.
POOLED_INPUTS = ["rsi", "stochastic_k", "stochastic_d", "trend_3_day", "sentiment_score", "news_count", *SIGNAL_COLUMNS]


def train_pooled_model(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END, eval_end: str = MD.EVAL_END,
                       target: str | None = None) -> DataFrame:
    """Train one next-day model across all symbols, store it, and compare it with each symbol's own.

    Training rows end with their next row at ``train_end``, so no label looks beyond it. The
    log losses are taken over the rows after it, up to ``eval_end``.
    """
    rows = next_day_rows(spark, data_dir, POOLED_INPUTS).checkpoint()
    train = labelled_by(rows, train_end)
    test = E.in_window(rows, train_end, eval_end).withColumn("pool", F.lit(0))
    pooled = replace_table(PL.train_pooled_model(train, POOLED_INPUTS, "next_direction"), target or work_dir(spark, "pooled_model"))
    own = MD.train_models(train, None, names=POOLED_INPUTS, label="next_direction").checkpoint()

    def losses(models: DataFrame, key: str, name: str) -> DataFrame:
        return E.classification_metrics(SC.apply_models(test, models, keys=(key,))).select("symbol", F.col("log_loss").alias(name))

    counts = test.groupBy("symbol").agg(F.count("*").alias("test_rows"))
    return (counts.join(train.groupBy("symbol").agg(F.count("*").alias("train_rows")), "symbol", "left")
            .join(losses(pooled.withColumn("pool", F.lit(0)), "pool", "pooled_log_loss"), "symbol", "left")
            .join(losses(own, "symbol", "own_log_loss"), "symbol", "left")
            .select("symbol", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "test_rows", "pooled_log_loss", "own_log_loss"))


def _scored(features: DataFrame, models: DataFrame) -> DataFrame:
    s = SC.apply_models(features, models)
    return s.withColumn("actual", F.col("price_direction"))


def _models(spark: SparkSession, features: DataFrame, models_dir: str | None) -> DataFrame:
    """The stored models of ``models_dir``, or newly trained ones without it."""
    return MD.load_models(spark, models_dir) if models_dir else MD.train_models(features).checkpoint()


def _holdout(spark: SparkSession, data_dir: str, models_dir: str | None) -> DataFrame:
    """The scored hold-out rows."""
    features = load_features(spark, data_dir)
    if not models_dir:
        features = features.checkpoint()
    return _scored(E.in_window(features, MD.TRAIN_END, MD.EVAL_END), _models(spark, features, models_dir))


def evaluation_record(scored_eval: DataFrame, evaluation_time=None) -> DataFrame:
    """Hold-out metrics at 0.5 stamped with model id and evaluation time."""
    m = E.classification_metrics(scored_eval, 0.5)
    ts = F.current_timestamp() if evaluation_time is None else F.lit(evaluation_time).cast("timestamp")
    return m.select(F.concat(F.lit("direction_model_"), F.col("symbol")).alias("model_id"), "symbol",
                    ts.alias("evaluation_time"), "rows", "accuracy", "precision", "recall", "f1",
                    "log_loss", "roc_auc")


def holdout_evaluation_record(spark: SparkSession, data_dir: str, target: str | None = None,
                              models_dir: str | None = None) -> DataFrame:
    """Score the hold-out split and write the evaluation record table; trains the models unless given stored ones."""
    return replace_table(evaluation_record(_holdout(spark, data_dir, models_dir)), target or work_dir(spark, "evaluation_records"))


def model_report(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Tuned threshold, metrics at it and confusion counts on the hold-out window, of stored or newly trained models."""
    return model_report_from_scores(_holdout(spark, data_dir, models_dir).select("symbol", "date", "actual", "prob_up"))


def model_report_from_scores(ev: DataFrame) -> DataFrame:
    """Tuned threshold, metrics at it and confusion totals per symbol, from any scored frame."""
    ev = ev.persist()
    thresholds = E.youden_thresholds(E.roc_curve(ev))
    report = E.tuned_threshold_report(ev, thresholds)
    conf = E.confusion_at_threshold(ev, thresholds).groupBy("symbol").agg(
        F.sum("predicted_up").cast("long").alias("predicted_up"),
        F.sum("predicted_down").cast("long").alias("predicted_down"))
    return report.join(conf, "symbol", "left").select(
        "symbol", "threshold", "rows", "accuracy", "precision", "recall", "roc_auc", "predicted_up", "predicted_down")


def fitted_rolling_evaluation(spark: SparkSession, data_dir: str, threshold: float = ROLLING_THRESHOLD,
                              models_dir: str | None = None) -> DataFrame:
    """Rolling fold evaluation of stored or newly trained models, without refitting."""
    features = load_features(spark, data_dir).checkpoint()
    return E.rolling_evaluate(_scored(features, _models(spark, features, models_dir)), src.eval_folds(spark, data_dir), threshold)


def weekly_forecast(spark: SparkSession, data_dir: str, run_date: str = "2027-01-01",
                    out_dir: str | None = None) -> DataFrame:
    """The weekly job: panel, features, training, hold-out record, scoring of each
    symbol's 7 latest rows, vote, and the published calls (one per watchlist symbol)."""
    out = out_dir or work_dir(spark, "weekly")
    current = load_current_bars(spark, data_dir).checkpoint(eager=True)
    replace_table(build_panel(current, src.news_sentiment(spark, data_dir), src.macro_indicators(spark, data_dir)),
                  f"{out}/panel")
    feats = replace_table(build_features(current, load_daily_sentiment(spark, data_dir)), f"{out}/features",
                          partition_by=["symbol"])
    models = replace_table(MD.train_models(feats), f"{out}/models", partition_by=["symbol"])
    scored = _scored(feats, models)
    replace_table(evaluation_record(E.in_window(scored, MD.TRAIN_END, MD.EVAL_END)), f"{out}/evaluation_records")
    last7 = latest_rows(scored.drop("rank") if "rank" in scored.columns else scored, 7)
    last7 = replace_table(last7.select("symbol", "date", "prob_up", "predicted_price_direction",
                                       "predicted_price_direction_probs", "predicted_prob"),
                          f"{out}/weekly_predictions")
    calls = weekly_vote(last7, src.watchlist(spark, data_dir), run_date, "predicted_price_direction")
    return replace_table(calls, f"{out}/published_calls")


def next_day_holdout_metrics(spark: SparkSession, data_dir: str, train_end: str = MD.TRAIN_END,
                             eval_end: str = MD.EVAL_END) -> DataFrame:
    """Per-symbol models trained on the *next* row's direction and evaluated on the hold-out
    window: the same inputs and fit as ``train_direction_models``, but a label the inputs
    cannot reveal, so the metrics measure forecasting skill."""
    current = load_current_bars(spark, data_dir)
    feats = build_features(current, load_daily_sentiment(spark, data_dir))
    labelled = feats.join(forward_direction_labels(current).select("symbol", "date", "next_direction"),
                          ["symbol", "date"], "left").persist()
    models = MD.train_models(labelled, train_end, label="next_direction").checkpoint(eager=True)
    scored = SC.apply_models(labelled.filter(F.col("next_direction").isNotNull()), models)
    ev = E.in_window(scored.withColumn("actual", F.col("next_direction")), train_end, eval_end)
    return E.classification_metrics(ev, 0.5)


def walk_forward_refit(spark: SparkSession, data_dir: str, threshold: float = ROLLING_THRESHOLD,
                       lam: float = MD.L2) -> DataFrame:
    """Walk-forward evaluation over the fold table: each symbol's model is refitted on
    the rows up to every fold's train_end and scored on that fold's window only, so
    every fold measures a model that could have existed at its cut-off."""
    feats = load_features(spark, data_dir).persist()
    folds = src.eval_folds(spark, data_dir)
    models = WF.refit_models(feats, folds, lam).checkpoint(eager=True)
    return WF.walk_forward_evaluate(feats, folds, models, threshold)
