"""Walk-forward evaluation: refit every symbol's model at each fold's cut-off.

``rolling_evaluate`` scores every fold window with one fixed model, so folds
after the training cut-off measure a model that has not seen recent data.
Here each fold's window is scored by a model trained only on the rows dated
on or before that fold's ``train_end`` -- what a weekly retraining schedule
would have produced at the time.

Models are keyed by (train_end, symbol): folds sharing a cut-off share their
models. A symbol's rows go to one task once, which fits the model of every
cut-off from the rows up to it. Fold windows are joined by an equi-join on the
day (``expand_days``), never a per-row comparison with every fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators import evaluation as E
from stockweave.operators import model as MD
from stockweave.operators import scoring as SC
from stockweave.operators.joins import expand_days, join_small

FOLD_COLUMNS = ["fold_id", "train_end", "test_start", "test_end"]
MODEL_KEYS = ["train_end", "symbol"]


def refit_models(features: DataFrame, folds: DataFrame, lam: float = MD.L2) -> DataFrame:
    """Model table keyed by (train_end, symbol): one fit per cut-off and symbol."""
    # At most one cut-off per day.
    cutoffs = [r.train_end for r in folds.select("train_end").distinct().dropna().collect()]
    return MD.train_models(features, None, lam, cutoffs=cutoffs)


def walk_forward_evaluate(features: DataFrame, folds: DataFrame, models: DataFrame,
                          threshold: float = 0.475) -> DataFrame:
    """Metrics per fold and symbol of each fold's window train_end < date <= test_end,
    scored by the model refitted at that fold's train_end.

    A row counts in every fold it falls in, as in ``rolling_evaluate``.
    """
    windows = expand_days(folds.select(*FOLD_COLUMNS), "train_end", "test_end", "date")
    rows = join_small(features, windows, "date", "inner")
    scored = SC.apply_models(rows, models, threshold, keys=MODEL_KEYS).withColumn("actual", F.col("price_direction"))
    keys = [*FOLD_COLUMNS, "symbol"]
    m = E.classification_metrics(scored, threshold, keys)
    return m.select(*keys, "rows", "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc")
