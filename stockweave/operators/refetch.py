"""Which days must be requested again from the feeds, as unbroken ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions.columns import is_trading_day, previous_trading_day


def unbroken_runs(days: DataFrame, previous: Callable[[str], Column]) -> DataFrame:
    """Join the distinct days of each name into ranges; ``previous`` gives the day that must come before a day."""
    by_name = Window.partitionBy("name").orderBy("day")
    starts = F.coalesce(F.lag("day").over(by_name) != previous("day"), F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_name))
    return numbered.groupBy("name", "run").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.count("*").alias("days")).drop("run")


def missing_bar_days(watchlist: DataFrame, available: DataFrame, run_date: str) -> DataFrame:
    """Trading days of listed symbols, up to the day before the run, that ``available`` (symbol, date) lacks."""
    last = F.least(F.date_sub(F.lit(run_date).cast("date"), 1), "delisted_on")
    listed = watchlist.select(F.col("symbol").alias("name"), "listed_on", last.alias("last")).where("name != '' and listed_on <= last")
    needed = listed.select("name", F.explode(F.sequence("listed_on", "last")).alias("day")).where(is_trading_day("day")).distinct()
    # The watchlist bounds what is needed, so repeated deliveries are not counted first.
    return needed.join(available.select(F.col("symbol").alias("name"), F.col("date").alias("day")), ["name", "day"], "left_anti")


def failed_request_days(responses: DataFrame) -> DataFrame:
    """Calendar days of tickers that only failed responses were requested for; ``responses`` has a ``status``."""
    asked = (responses.where("requested_from <= requested_to")
             .select("status", "requested_from", "requested_to", F.explode(F.split("requested_tickers", ",")).alias("name"))
             .where("name != ''").distinct()
             .select("name", "status", F.explode(F.sequence("requested_from", "requested_to")).alias("day")))
    return asked.groupBy("name", "day").agg(F.every(F.col("status") == "error").alias("failed")).where("failed").drop("failed")


def plan_refetches(watchlist: DataFrame, available: DataFrame, responses: DataFrame, run_date: str) -> DataFrame:
    """One row per feed, name and unbroken range of days to request again."""
    bars = unbroken_runs(missing_bar_days(watchlist, available, run_date), previous_trading_day)
    sentiment = unbroken_runs(failed_request_days(responses), lambda day: F.date_sub(day, 1))
    return (bars.withColumn("source", F.lit("bars")).unionByName(sentiment.withColumn("source", F.lit("sentiment")))
            .select("source", "name", "from_date", "to_date", "days"))
