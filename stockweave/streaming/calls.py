"""Weekly calls kept up to date while bars and news sentiment land.

Two streams keep the current bars and the daily sentiment as tables that only grow. A third one
follows both tables: for every symbol with new rows, it scores the latest feature rows again and
stores them with the number of input rows they rest on. That number never falls, so the scores
with the highest one are the latest, whatever the order of arrival, and a batch that runs again
after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockweave import schemas
from stockweave.functions.columns import finite_number, strip_exchange
from stockweave.operators.calls import summarised_calls
from stockweave.operators.features import LOOK_BACK, build_features, by_date
from stockweave.operators.features import latest_rows as last_days
from stockweave.operators.joins import join_small
from stockweave.operators.scoring import apply_models
from stockweave.session import make_folder
from stockweave.sinks.tables import append, read_partitioned, replace_table, table_exists
from stockweave.streaming.loaders import BY_YEAR, file_stream, stream_current_bars
from stockweave.streaming.merge import add_rows, latest_rows, run_available

SENTIMENT = "symbol string, date date, sentiment_score double, news_count bigint, rows bigint, year int"
SCORES = "symbol string, inputs bigint, scored array<struct<date:date,prob_up:double,predicted_price_direction:bigint>>"
SCORED_ROWS = 7


def stream_daily_sentiment(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Keep one sentiment row per symbol and day, from the distinct rows that have arrived."""
    news = file_stream(spark, source, schemas.NEWS_SENTIMENT, max_files_per_trigger).where("date is not null")
    daily = (news.select("ticker", "date", "news_count", "sentiment_score").dropDuplicates()
             .groupBy(strip_exchange("ticker").alias("symbol"), "date")
             .agg(F.avg(finite_number("sentiment_score")).alias("sentiment_score"), F.max("news_count").alias("news_count"),
                  F.count("*").alias("rows")))

    def store(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch.withColumn("year", F.year("date")), f"{out_dir}/table", "year", "symbol")

    run_available(daily, store, f"{out_dir}/_checkpoints/daily")


def recent_days(days: DataFrame, sentiment: DataFrame) -> DataFrame:
    """The bar dates that a symbol's latest scores rest on, each with the sentiment that holds on it."""
    carried = F.last("sentiment_score", ignorenulls=True).over(by_date().rowsBetween(Window.unboundedPreceding, 0))
    known = days.join(sentiment, ["symbol", "date"], "left").select("symbol", "date", carried.alias("sentiment_score"), "news_count")
    return last_days(known, SCORED_ROWS + LOOK_BACK)


def scores_of(bars: DataFrame, recent: DataFrame, models: DataFrame) -> DataFrame:
    """Per symbol, its latest scored rows. Of ``bars``, which may hold several updates of a bar, only recent ones count."""
    start = recent.groupBy("symbol").agg(F.min("date").alias("start"))
    # Bars without a date come first in a symbol's order, so they never displace a later one.
    used = join_small(bars, start, "symbol", "inner").where(F.coalesce(F.col("date") >= F.col("start"), F.lit(True))).drop("start")
    features = build_features(latest_rows(used, ["symbol", "date"], ["versions"]), recent)
    scored = apply_models(last_days(features, SCORED_ROWS), models)
    return scored.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("date", "prob_up", "predicted_price_direction"))).alias("scored"))


def stream_weekly_calls(spark: SparkSession, bar_source: str, news_source: str, models: DataFrame, watchlist: DataFrame,
                        run_date: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all new bars and sentiment, and return the published calls, one per watchlist symbol.

    The result is that of scoring the whole tables at once. Symbols without a model or bars are called down.
    """
    stream_current_bars(spark, bar_source, f"{out_dir}/bars", max_files_per_trigger)
    stream_daily_sentiment(spark, news_source, f"{out_dir}/sentiment", max_files_per_trigger)
    scores = f"{out_dir}/scores"

    def rescore(batch: DataFrame, batch_id: int) -> None:
        if not table_exists(spark, f"{out_dir}/bars/table"):
            return
        touched = batch.distinct().persist()
        bars = read_partitioned(spark, f"{out_dir}/bars/table", BY_YEAR).join(touched, "symbol", "left_semi")
        news = (read_partitioned(spark, f"{out_dir}/sentiment/table", BY_YEAR) if table_exists(spark, f"{out_dir}/sentiment/table")
                else spark.createDataFrame([], SENTIMENT)).join(touched, "symbol", "left_semi")
        # Only dates, counts and sentiment are followed through the whole history.
        days = bars.groupBy("symbol", "date").agg(F.max("versions").alias("rows"))
        sentiment = latest_rows(news, ["symbol", "date"], ["rows"])
        recent = recent_days(days, sentiment).persist()
        counts = days.select("symbol", "rows").union(sentiment.select("symbol", "rows")).groupBy("symbol").agg(F.sum("rows").alias("inputs"))
        append(scores_of(bars, recent, models).join(counts, "symbol").select("symbol", "inputs", "scored"), scores)
        recent.unpersist()
        touched.unpersist()

    # Either table may not exist yet, but a stream needs its folder.
    new_rows = [file_stream(spark, make_folder(spark, f"{out_dir}/{name}/table"), "symbol string, year int").select("symbol")
                for name in ("bars", "sentiment")]
    run_available(new_rows[0].union(new_rows[1]), rescore, f"{out_dir}/_checkpoints/calls", output_mode="append")

    stored = spark.read.schema(SCORES).parquet(scores) if table_exists(spark, scores) else spark.createDataFrame([], SCORES)
    latest = latest_rows(stored, ["symbol"], ["inputs"]).select("symbol", F.inline("scored"))
    return replace_table(summarised_calls(latest, watchlist, run_date), f"{out_dir}/published_calls")
