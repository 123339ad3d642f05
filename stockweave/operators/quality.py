"""Data-quality profiles of the bar append log and stored sentiment.

The log's hot symbol carries many re-deliveries, so every profile first
aggregates at a fine grain -- all columns, then (symbol, date) -- with partial
aggregation before each shuffle, which spreads a hot symbol (or even a hot
day) across tasks, and only then rolls the much smaller per-date rows up to
the symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions.columns import (MICROS_PER_DAY, is_trading_day, is_weekend, previous_trading_day,
                                          utc_date)
from stockweave.operators.joins import join_small
from stockweave.schemas import BAR_COLUMNS, BAR_VALUES

_OTHER_VALUES = [c for c in BAR_VALUES if c not in ("close", "volume")]


def per_date_profile(log: DataFrame) -> DataFrame:
    """Per (symbol, date): rows, distinct rows, versions (distinct rows ignoring
    loaded_at), NULL-close rows, and the earliest and latest rows."""
    full = log.select(*BAR_COLUMNS).groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_version = full.groupBy("symbol", "date", *BAR_VALUES).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.struct("loaded_at", F.col("close").isNull().alias("_cn"), "close")).alias("_first"),
        F.max(F.struct("loaded_at", "close", "volume", *_OTHER_VALUES)).alias("_last"))
    return per_version.groupBy("symbol", "date").agg(
        F.sum("n").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("close").isNull(), F.col("n")).otherwise(0)).alias("null_close"),
        F.min("_first").alias("first"), F.max("_last").alias("last"))


def bar_quality_report(log: DataFrame) -> DataFrame:
    p = per_date_profile(log)
    c = F.col
    return p.groupBy("symbol").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.count_if(c("rows") > 1).cast("long").alias("redelivered_dates"),
        F.count_if(c("versions") > 1).cast("long").alias("corrected_dates"),
        F.sum("null_close").cast("long").alias("null_close"),
        F.sum(F.when(is_weekend("date"), c("rows")).otherwise(0)).cast("long").alias("weekend_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def revision_history(log: DataFrame) -> DataFrame:
    """Bars with two or more versions: first and last load and the change in close."""
    p = per_date_profile(log).filter(F.col("versions") >= 2)
    return p.select("symbol", "date", F.col("versions").cast("long").alias("versions"),
                    F.col("first.loaded_at").alias("first_loaded_at"),
                    F.col("last.loaded_at").alias("last_loaded_at"),
                    F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close"),
                    (F.col("last.close") - F.col("first.close")).alias("close_change"))


def delay_days(loaded_at, date) -> F.Column:
    """Days (fractional) from 00:00 UTC of ``date`` to ``loaded_at``."""
    return (F.unix_micros(F.col(loaded_at)) - F.unix_date(F.col(date)).cast("long") * MICROS_PER_DAY) / MICROS_PER_DAY


def late_arrivals(log: DataFrame, days: float = 3) -> DataFrame:
    late = log.select("symbol", "date", delay_days("loaded_at", "date").alias("delay")).filter(F.col("delay") > days)
    return late.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.floor(F.max("delay")).cast("long").alias("max_delay_days"))


def trading_day_gaps(log: DataFrame) -> DataFrame:
    """Trading days strictly between each symbol's first and last stored date that
    have no row, with the length of the run of missing days each belongs to."""
    dates = log.select("symbol", "date").distinct()
    span = dates.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.filter(F.datediff("_hi", "_lo") > 1).select(
        "symbol", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("missing_date"))
    missing = (days.filter(is_trading_day("missing_date"))
               .join(dates.withColumnRenamed("date", "missing_date"), ["symbol", "missing_date"], "left_anti"))
    w = Window.partitionBy("symbol").orderBy("missing_date")
    starts = missing.withColumn(
        "_start", (F.lag("missing_date").over(w).isNull()
                   | (F.lag("missing_date").over(w) != previous_trading_day("missing_date"))).cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.select("symbol", "missing_date",
                       F.count(F.lit(1)).over(Window.partitionBy("symbol", "_run")).alias("gap_days"))


def load_report(log: DataFrame) -> DataFrame:
    """Per symbol and UTC load day: rows, distinct dates, and dates first stored that day."""
    per = (log.select("symbol", "date", "loaded_at")
           .withColumn("load_date", utc_date("loaded_at"))
           .groupBy("symbol", "date", "load_date").agg(F.count(F.lit(1)).alias("n"),
                                                       F.min("loaded_at").alias("_first")))
    first = F.min("_first").over(Window.partitionBy("symbol", "date"))
    per = per.withColumn("_is_new", F.col("_first") == first)
    return per.groupBy("symbol", "load_date").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_dates"),
        F.count_if(F.col("_is_new")).cast("long").alias("new_dates"))


def sentiment_quality_report(news: DataFrame, watchlist: DataFrame) -> DataFrame:
    rows = news.groupBy("ticker", "date", "news_count", "sentiment_score").agg(F.count(F.lit(1)).alias("n"))
    c = F.col
    per_date = rows.groupBy("ticker", "date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(c("sentiment_score") == "", c("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(c("sentiment_score") == "None", c("n")).otherwise(0)).alias("none"),
        F.sum(F.when(c("news_count").isNull(), c("n")).otherwise(0)).alias("null_counts"))
    per = per_date.groupBy("ticker").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count_if(c("date").isNotNull() & (c("distinct_rows") > 1)).cast("long").alias("conflicting_dates"),
        F.sum("blank").cast("long").alias("blank_scores"), F.sum("none").cast("long").alias("none_scores"),
        F.sum("null_counts").cast("long").alias("null_counts"),
        F.sum(F.when(c("date").isNull(), c("rows")).otherwise(0)).cast("long").alias("null_dates"),
        F.sum(F.when(is_weekend("date"), c("rows")).otherwise(0)).cast("long").alias("weekend_rows"))
    listed = watchlist.select("ticker").distinct().withColumn("on_watchlist", F.lit(True))
    out = join_small(per, listed, "ticker", "left")
    return out.withColumn("on_watchlist", F.coalesce("on_watchlist", F.lit(False)))


def reconcile(decoded: DataFrame, current: DataFrame) -> DataFrame:
    """Decoded payload bars against stored current bars: 'match', 'differs' or 'missing'."""
    right = current.select("symbol", "date", F.col("close").alias("stored_close"),
                           F.col("volume").alias("stored_volume"), F.lit(True).alias("_stored"))
    j = decoded.select("symbol", "date", F.col("close").alias("payload_close"),
                       F.col("volume").alias("payload_volume")).join(right, ["symbol", "date"], "left")
    status = (F.when(F.col("_stored").isNull(), F.lit("missing"))
              .when(F.col("payload_close").eqNullSafe(F.col("stored_close"))
                    & F.col("payload_volume").eqNullSafe(F.col("stored_volume")), F.lit("match"))
              .otherwise(F.lit("differs")))
    return j.select("symbol", "date", "payload_close", "stored_close", "payload_volume", "stored_volume",
                    status.alias("status"))
