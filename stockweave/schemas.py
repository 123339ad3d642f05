"""Explicit schemas and column lists for every stored and landed table."""

from __future__ import annotations

from pyspark.sql import types as T

#: The twelve indicator columns stored with each bar, in table order.
INDICATORS = [
    "rsi", "macd", "macd_signal", "macd_histogram", "stochastic_k", "stochastic_d",
    "atr", "lower_band", "middle_band", "upper_band", "sma", "ema",
]
PRICES = ["open", "high", "low", "close"]
BAR_VALUES = PRICES + ["volume"] + INDICATORS
BAR_COLUMNS = ["symbol", "date"] + BAR_VALUES + ["loaded_at"]

_D = T.DoubleType()

BAR_HISTORY = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, _D) for c in PRICES]
    + [T.StructField("volume", T.LongType())]
    + [T.StructField(c, _D) for c in INDICATORS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

BAR_PAYLOADS = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("symbol", T.StringType()),
     T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ["price", "rsi", "macd", "stoch", "atr", "bbands", "sma", "ema"]]
)

NEWS_SENTIMENT = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("news_count", T.LongType()), T.StructField("sentiment_score", T.StringType()),
])

SENTIMENT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("requested_tickers", T.StringType()), T.StructField("requested_from", T.DateType()),
    T.StructField("requested_to", T.DateType()), T.StructField("body", T.StringType()),
])

MACRO_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("indicator", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType()),
])

MACRO_COLUMNS = ["consumer_price_index", "unemployment_rate", "federal_funds_rate"]
MACRO_INDICATORS = T.StructType(
    [T.StructField("date", T.DateType())] + [T.StructField(c, _D) for c in MACRO_COLUMNS]
)

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()), T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()), T.StructField("delisted_on", T.DateType()),
    T.StructField("active", T.BooleanType()), T.StructField("added_at", T.TimestampType()),
])

EVAL_FOLDS = T.StructType([
    T.StructField("fold_id", T.LongType()), T.StructField("train_end", T.DateType()),
    T.StructField("test_start", T.DateType()), T.StructField("test_end", T.DateType()),
])

TABLES = {
    "bar_history": BAR_HISTORY,
    "bar_payloads": BAR_PAYLOADS,
    "history_payloads": BAR_PAYLOADS,
    "news_sentiment": NEWS_SENTIMENT,
    "sentiment_payloads": SENTIMENT_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "macro_indicators": MACRO_INDICATORS,
    "watchlist": WATCHLIST,
    "eval_folds": EVAL_FOLDS,
}

#: The 31 numeric model inputs, in model order.
MODEL_FEATURES = [
    "close", "volume", "sentiment_score", "news_count", "moving_avg_7_day", "moving_avg_30_day",
    "prev_close", "prev_close_2", "prev_close_3", "price_diff_1_day", "trend_3_day",
] + INDICATORS + [
    "band_position", "band_signal", "macd_signal_direction", "macd_trend", "rsi_signal",
    "stoch_signal", "ma_crossover", "relative_volatility",
]

FEATURE_COLUMNS = [
    "date", "symbol", "close", "volume", "sentiment_score", "news_count", "moving_avg_7_day",
    "moving_avg_30_day", "prev_close", "prev_close_2", "prev_close_3", "price_diff_1_day",
    "trend_3_day",
] + INDICATORS + [
    "band_position", "band_signal", "macd_signal_direction", "macd_trend", "rsi_signal",
    "stoch_signal", "ma_crossover", "relative_volatility", "price_direction",
]
