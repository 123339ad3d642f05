"""Plan shape and properties of the core pipeline."""

import pandas as pd
from table_paths import data_dir
from pyspark.sql import functions as F

from stockweave.operators.bars import current_bars
from stockweave.operators.features import build_features
from stockweave.operators.sentiment import daily_sentiment_by_symbol
from stockweave.plans import diagnostics, indicators, market, models
from stockweave.sources import tables as src


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_bars_pre_aggregates_before_each_exchange(spark):
    plan = plan_text(market.load_current_bars(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan and "partial_count" in plan
    # The distinct over all columns is partially aggregated on the map side.
    first_exchange = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "HashAggregate" in first_exchange


def test_no_single_partition_and_no_row_at_a_time_udf(spark):
    d = data_dir("sf0.001")
    for df in [market.load_features(spark, d), indicators.indicators_from_bars(spark, d),
               diagnostics.classification_metrics(spark, d), market.market_breadth_daily(spark, d)]:
        plan = plan_text(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan


def test_future_rows_do_not_change_past_features(spark):
    d = data_dir("odd")
    log = src.bar_history(spark, d)
    news = src.news_sentiment(spark, d)
    cutoff = "2024-06-30"
    full = build_features(current_bars(log), daily_sentiment_by_symbol(news)).filter(F.col("date") <= cutoff)
    early = build_features(current_bars(log.filter(F.col("date") <= cutoff)),
                           daily_sentiment_by_symbol(news.filter(F.col("date") <= cutoff)))
    key = ["symbol", "date"]
    a = full.toPandas().sort_values(key).reset_index(drop=True)
    b = early.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_symbols_are_independent(spark):
    d = data_dir("odd")
    log = src.bar_history(spark, d)
    news = src.news_sentiment(spark, d)
    one = "BDZK"
    alone = build_features(current_bars(log.filter(F.col("symbol") == one)), daily_sentiment_by_symbol(news))
    together = build_features(current_bars(log), daily_sentiment_by_symbol(news)).filter(F.col("symbol") == one)
    key = ["date"]
    pd.testing.assert_frame_equal(alone.toPandas().sort_values(key).reset_index(drop=True),
                                  together.toPandas().sort_values(key).reset_index(drop=True))


def test_weekly_forecast_runs_on_smallest_folder(spark):
    out = models.weekly_forecast(spark, data_dir("sf0.001"))
    assert out.count() == src.watchlist(spark, data_dir("sf0.001")).count()
