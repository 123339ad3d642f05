"""Stored news sentiment reduced to one clean row per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.functions.columns import finite_number, strip_exchange


def daily_sentiment_by_symbol(news: DataFrame) -> DataFrame:
    """(symbol, date, sentiment_score, news_count, rows).

    Exact repeats count once. The score is the mean of the distinct rows'
    scores that read as finite numbers; the count is the greatest non-NULL
    count. Plan: a partial aggregate removes repeats before the shuffle.
    """
    distinct = news.filter(F.col("date").isNotNull()).select(
        "ticker", "date", "news_count", "sentiment_score").dropDuplicates()
    return (distinct
            .withColumn("symbol", strip_exchange("ticker"))
            .groupBy("symbol", "date")
            .agg(F.avg(finite_number("sentiment_score")).alias("sentiment_score"),
                 F.max("news_count").alias("news_count"),
                 F.count(F.lit(1)).alias("rows")))
