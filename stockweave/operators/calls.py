"""Weekly up-or-down calls from scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.functions.columns import week_after
from stockweave.operators.features import latest_rows


def weekly_vote(scored: DataFrame, symbols: DataFrame, run_date, prediction: str = "predicted") -> DataFrame:
    """Majority vote over each symbol's 7 latest scored rows, for every symbol in ``symbols``.

    1 if the predictions sum above 0, else -1 (ties and symbols without rows
    give -1), stamped with the Monday to Friday of the following week.
    """
    last = latest_rows(scored.select("symbol", "date", F.col(prediction).alias("_p")), 7)
    votes = last.groupBy("symbol").agg(F.sum("_p").alias("_s"))
    out = symbols.select("symbol").distinct().join(votes, "symbol", "left")
    start, end = week_after(F.lit(run_date).cast("date"))
    direction = F.when(F.col("_s") > 0, F.lit(1)).otherwise(F.lit(-1)).cast("long")
    return out.select("symbol", direction.alias("predicted_weekly_direction")).select(
        "symbol", "predicted_weekly_direction",
        F.when(F.col("predicted_weekly_direction") == 1, F.lit("up")).otherwise(F.lit("down")).alias("direction_label"),
        start.alias("start_date"), end.alias("end_date"))


def summarised_calls(scored: DataFrame, watchlist: DataFrame, run_date) -> DataFrame:
    """The vote of every watchlist symbol with the number of its scored rows and their mean probability."""
    summary = scored.groupBy("symbol").agg(F.count("*").alias("scored_rows"), F.avg("prob_up").alias("mean_prob_up"))
    calls = weekly_vote(scored, watchlist, run_date, "predicted_price_direction")
    return calls.join(summary, "symbol", "left").select(
        "symbol", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), "mean_prob_up", "predicted_weekly_direction",
        "direction_label", "start_date", "end_date")
