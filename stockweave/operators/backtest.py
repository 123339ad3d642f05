"""Weekly calls as they could have been made in the past, and what they would have earned.

The bar log is cut into point-in-time versions: a version of a bar counts from the first
Monday after its load until a later load replaces it. Of several loads in one week, only the
last can matter on a Monday, so a bar has one version per week of loads at most, however often
it was delivered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.bars import WINNER_ORDER
from stockweave.operators.scoring import standin_probability

#: Latest rows of a symbol that vote on its weekly call.
VOTES = 7
CALLS = "symbol string, week_start date, scored_rows int, call long"


def monday(day: Column | str) -> Column:
    """The Monday of a day's week."""
    return F.date_trunc("week", day).cast("date")


def known_versions(log: DataFrame) -> DataFrame:
    """(symbol, date, known_from, vote): what each bar says from a Monday on, until its next row.

    The vote is 1 where the RSI makes a rise at least as likely as not, else -1; it is NULL without an RSI.
    """
    known_from = F.date_add(F.greatest(monday("date"), monday("loaded_at")), 7)
    latest = log.groupBy("symbol", "date", known_from.alias("known_from")).agg(
        F.max(F.struct(*WINNER_ORDER)).alias("bar"))
    vote = F.when(standin_probability(F.col("bar.rsi")) >= 0.5, 1).when(F.col("bar.rsi").isNotNull(), -1)
    return latest.select("symbol", "date", "known_from", vote.cast("int").alias("vote"))


def symbol_calls(versions: pd.DataFrame) -> pd.DataFrame:
    """A symbol's call on every Monday from its first known bar to its last week."""
    versions = versions.sort_values(["known_from", "date"])
    days, place = np.unique(versions["date"].to_numpy("datetime64[D]"), return_inverse=True)
    known_from = versions["known_from"].to_numpy("datetime64[D]")
    votes, said = np.zeros(len(days), np.int64), versions["vote"].fillna(0).to_numpy(np.int64)
    mondays = np.arange(known_from[0], days[-1] + 1, 7)
    ends, at, rows = np.searchsorted(known_from, mondays, side="right"), 0, []
    for week, end in zip(mondays, ends):
        votes[place[at:end]] = said[at:end]
        at = end
        # Bars of later days are not known yet and have no vote.
        last = votes[np.flatnonzero(votes)[-VOTES:]]
        if len(last):
            rows.append((versions["symbol"].iloc[0], week.astype(object), len(last), 1 if last.sum() > 0 else -1))
    return pd.DataFrame(rows, columns=["symbol", "week_start", "scored_rows", "call"])


def weekly_outcomes(current: DataFrame) -> DataFrame:
    """Per symbol and week with a close from Monday to Friday: the last close before it, and its last one."""
    def last_close(condition: Column) -> Column:
        return F.max(F.when(condition & F.col("close").isNotNull(), F.struct("date", "close")))["close"]

    weeks = current.groupBy("symbol", monday("date").alias("week_start")).agg(
        last_close(F.lit(True)).alias("last"), last_close(F.weekday("date") < 5).alias("end_close"))
    before = Window.partitionBy("symbol").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return (weeks.withColumn("start_close", F.last("last", ignorenulls=True).over(before))
            .where("start_close is not null and end_close is not null").drop("last"))


def backtest_weekly_calls(log: DataFrame, current: DataFrame) -> DataFrame:
    """Every past week's call by the bars known on its Monday, and what the price then did."""
    # A symbol's versions are bounded by the calendar, not by its deliveries.
    calls = known_versions(log).groupBy("symbol").applyInPandas(symbol_calls, CALLS)
    rows = calls.join(weekly_outcomes(current), ["symbol", "week_start"])
    actual = F.when(F.col("end_close") >= F.col("start_close"), 1).otherwise(-1).cast("long")
    change = F.when(F.col("start_close") != 0, F.col("end_close") / F.col("start_close") - 1)
    return rows.select("symbol", "week_start", "scored_rows", "call", "start_close", "end_close", change.alias("week_return"),
                       actual.alias("actual"), (F.col("call") == actual).alias("hit"))


def strategy_returns(weekly: DataFrame) -> DataFrame:
    """Per week, the return of the symbols called up and of all symbols, with growth and drawdown so far."""
    up = F.col("call") == 1
    weeks = weekly.groupBy("week_start").agg(
        F.count("*").alias("symbols"), F.count_if(up).alias("up_calls"), F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        F.coalesce(F.avg(F.when(up, F.col("week_return"))), F.lit(0.0)).alias("strategy_return"),
        F.coalesce(F.avg("week_return"), F.lit(0.0)).alias("market_return"))
    # One row per week of the calendar is left, so a single task can order them.
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    for name in ("strategy", "market"):
        weeks = weeks.withColumn(f"{name}_growth", F.product(1 + F.col(f"{name}_return")).over(so_far))
    highest = F.greatest(F.max("strategy_growth").over(so_far), F.lit(1.0))
    return weeks.withColumn("drawdown", F.col("strategy_growth") / highest - 1)
