"""Probabilities corrected by how often the price really rose (isotonic regression per symbol)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators.evaluation import score_counts

CURVE = "symbol string, from_prob double, value double"


def rising_steps(scores, ups, rows) -> list[tuple[float, float]]:
    """The never falling step function with the least squared error: (first score, share of ups) of each step.

    ``scores`` are distinct and ascending; ``ups`` of ``rows`` rows at each score went up. Neighbouring
    steps are merged as long as the later one is not higher.
    """
    steps: list[list] = []
    for score, up, count in zip(scores, ups, rows):
        steps.append([score, up, count])
        # Shares are compared as whole numbers, so equal ones count as equal.
        while len(steps) > 1 and steps[-1][1] * steps[-2][2] <= steps[-2][1] * steps[-1][2]:
            _, up, count = steps.pop()
            steps[-1][1] += up
            steps[-1][2] += count
    return [(score, up / count) for score, up, count in steps]


def fit_curves(scored: DataFrame) -> DataFrame:
    """One row per symbol and step of its curve, from scored rows with ``actual`` and ``prob_up``.

    Tasks count equal scores before the shuffle; what is left of a symbol is bounded by its trading days.
    """
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("prob_up")
        steps = rising_steps(counts["prob_up"].tolist(), counts["pos"].tolist(), (counts["pos"] + counts["neg"]).tolist())
        return pd.DataFrame([(counts["symbol"].iat[0], *step) for step in steps], columns=["symbol", "from_prob", "value"])

    counts = score_counts(scored.where("prob_up is not null").withColumn("actual", F.coalesce("actual", F.lit(-1))), ["symbol"])
    return counts.groupBy("symbol").applyInPandas(fit, CURVE)


def apply_curves(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``: the step at the row's ``prob_up``, or the lowest step below all of them.

    Rows of symbols without a curve are left out.
    """
    steps = curves.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("from_prob", "value"))).alias("steps"))
    reached = F.size(F.filter("steps", lambda step: step["from_prob"] <= F.col("prob_up")))
    value = F.element_at("steps", F.greatest(reached, F.lit(1)))["value"]
    return scored.join(steps, "symbol").withColumn("calibrated_prob", F.when(F.col("prob_up").isNotNull(), value)).drop("steps")
