"""Weekly panel, rule signals and model features.

Every window here is ``PARTITION BY symbol ORDER BY date`` and frames count
rows, not days. Catalyst evaluates all lags, moving frames and the sentiment
fill that share one window spec in a single exchange + sort + window pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions import signals as S
from stockweave.functions.columns import finite_number, strip_exchange
from stockweave.operators.joins import join_small
from stockweave.schemas import BAR_VALUES, FEATURE_COLUMNS, INDICATORS, MACRO_COLUMNS



def by_date():
    """``PARTITION BY symbol ORDER BY date``."""
    return Window.partitionBy("symbol").orderBy("date")

SIGNAL_COLUMNS = ["band_position", "band_signal", "macd_signal_direction", "macd_trend",
                  "rsi_signal", "stoch_signal", "ma_crossover", "relative_volatility"]

#: Earlier rows of a symbol that a feature row depends on, apart from sentiment, which carries over from any day.
LOOK_BACK = 29


def with_rule_signals(bars: DataFrame) -> DataFrame:
    """Add the eight rule signals computed from each row's stored indicators.

    The moving-average crossover compares with the symbol's previous row by date.
    """
    c = F.col
    prev_ema = F.lag("ema").over(by_date())
    prev_sma = F.lag("sma").over(by_date())
    return bars.withColumns({
        "band_position": S.band_position(c("close"), c("lower_band"), c("middle_band"), c("upper_band")),
        "band_signal": S.band_signal(c("close"), c("lower_band"), c("upper_band")),
        "macd_signal_direction": S.macd_signal_direction(c("macd_histogram")),
        "macd_trend": S.macd_trend(c("macd"), c("macd_signal")),
        "rsi_signal": S.rsi_signal(c("rsi")),
        "stoch_signal": S.stoch_signal(c("stochastic_k"), c("stochastic_d")),
        "ma_crossover": S.ma_crossover(c("ema"), c("sma"), prev_ema, prev_sma),
        "relative_volatility": S.relative_volatility(c("atr"), c("close")),
    })


def rule_signals(current: DataFrame) -> DataFrame:
    return with_rule_signals(current).select("symbol", "date", *SIGNAL_COLUMNS)


def build_features(current: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """The 34-column feature table: one row per current bar.

    ``daily_sentiment`` is one row per (symbol, date) (see
    ``daily_sentiment_by_symbol``), so the left join never fans out.
    The label ``price_direction`` is the same-day direction (close >= previous
    close); see ``forward_direction_labels`` for a label that does not leak.
    """
    sent = daily_sentiment.select("symbol", "date", F.col("sentiment_score").alias("_score"),
                                  F.col("news_count").alias("_count"))
    joined = current.join(sent, ["symbol", "date"], "left")
    c = F.col
    fill = by_date().rowsBetween(Window.unboundedPreceding, 0)
    prev = [F.lag("close", k).over(by_date()) for k in (1, 2, 3)]
    feats = joined.withColumns({
        "sentiment_score": F.coalesce(F.last("_score", ignorenulls=True).over(fill), F.lit(0.0)),
        "news_count": F.coalesce(c("_count"), F.lit(0).cast("long")),
        "moving_avg_7_day": F.avg("close").over(by_date().rowsBetween(-6, 0)),
        "moving_avg_30_day": F.avg("close").over(by_date().rowsBetween(-LOOK_BACK, 0)),
        "prev_close": prev[0],
        "prev_close_2": prev[1],
        "prev_close_3": prev[2],
    })
    feats = feats.withColumns({
        "price_diff_1_day": c("close") - c("prev_close"),
        "trend_3_day": S.trend_3_day(c("prev_close"), c("prev_close_2"), c("prev_close_3")),
        "price_direction": S.price_direction(c("close"), c("prev_close")),
    })
    return with_rule_signals(feats).select(*FEATURE_COLUMNS)


def build_panel(current: DataFrame, news: DataFrame, macro: DataFrame) -> DataFrame:
    """The 24-column panel: current bars left-joined to raw sentiment and macro rows.

    Joins are on the exact date, so weekend sentiment and first-of-month macro
    rows only meet bars on that same day; repeats fan out as stored. The macro
    table is small and fixed, and is broadcast after a size check.
    """
    sent = news.select(strip_exchange("ticker").alias("symbol"), "date",
                       finite_number("sentiment_score").alias("sentiment_score"), "news_count")
    panel = current.select("symbol", "date", *BAR_VALUES).join(sent, ["symbol", "date"], "left")
    panel = join_small(panel, macro.select("date", *MACRO_COLUMNS), "date", "left")
    return panel.select("symbol", "date", *BAR_VALUES, "sentiment_score", "news_count", *MACRO_COLUMNS)


def next_rows(current: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Each bar with the date, close and direction of the symbol's next row, NULL on its last one; keeps columns ``names``."""
    out = current.select("symbol", "date", "close", *(n for n in names if n != "close"), F.lead("date").over(by_date()).alias("next_date"),
                         F.lead("close").over(by_date()).alias("next_close"))
    label = (F.when(F.col("next_date").isNull(), F.lit(None))
             .when(F.col("next_close") >= F.col("close"), F.lit(1)).otherwise(F.lit(-1)).cast("long"))
    return out.withColumn("next_direction", label)


def forward_direction_labels(current: DataFrame) -> DataFrame:
    """Next-row direction: 1 if the next close >= this close, -1 otherwise, NULL on the last row."""
    return next_rows(current).select("symbol", "date", "close", "next_close", "next_direction")


def latest_rows(df: DataFrame, n: int = 7, rank_col: str = "rank") -> DataFrame:
    """The ``n`` latest-dated rows per symbol, ranked 1 for the latest.

    Spark plans this as a per-partition top-k (WindowGroupLimit) before the
    shuffle, so a symbol's full history never moves.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def recent_trend_snapshot(features: DataFrame, n: int = 7) -> DataFrame:
    top = latest_rows(features.select("symbol", "date", "close", "moving_avg_7_day",
                                      "trend_3_day", "price_direction"), n)
    return top.select("symbol", "date", "rank", "close", "moving_avg_7_day", "trend_3_day", "price_direction")


def ma_crossover_events(current: DataFrame) -> DataFrame:
    """Every day the EMA crosses the SMA: 'golden' upward, 'death' downward."""
    sig = with_rule_signals(current).filter(F.col("ma_crossover") != 0)
    direction = F.when(F.col("ma_crossover") == 1, F.lit("golden")).otherwise(F.lit("death"))
    return sig.select("symbol", "date", "close", "ema", "sma", "ma_crossover", direction.alias("direction"))


def _count(cond):
    return F.count_if(cond).cast("long")


def market_breadth_daily(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cross-sectional counts per date (and any extra keys, e.g. sector). Partial
    aggregation runs before the shuffle on the grouping keys."""
    c = F.col
    agg = features.groupBy("date", *(by or [])).agg(
        F.count(F.lit(1)).alias("symbols"),
        _count(c("price_direction") == 1).alias("up"),
        _count(c("rsi_signal") == 1).alias("rsi_overbought"),
        _count(c("rsi_signal") == -1).alias("rsi_oversold"),
        _count(c("band_signal") == 1).alias("above_band"),
        _count(c("band_signal") == -1).alias("below_band"),
    )
    return agg.withColumn("advance_ratio", c("up") / c("symbols"))


HIT_RATE_SIGNALS = ["trend_3_day", "band_signal", "macd_signal_direction", "macd_trend",
                    "rsi_signal", "stoch_signal", "ma_crossover"]


def signal_hit_rates(features: DataFrame, forward: DataFrame) -> DataFrame:
    """Share of firing signals whose sign matched the next row's direction.

    The seven signals are unpivoted into (signal, value) rows and counted with
    one grouped aggregate per (symbol, signal).
    """
    joined = features.select("symbol", "date", *HIT_RATE_SIGNALS).join(
        forward.select("symbol", "date", "next_direction"), ["symbol", "date"], "left")
    stacked = joined.select(
        "symbol", "next_direction",
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value"))
                            for s in HIT_RATE_SIGNALS])).alias("s"))
    fires = (F.col("s.value").isNotNull() & (F.col("s.value") != 0) & F.col("next_direction").isNotNull())
    hits = fires & (F.signum(F.col("s.value")) == F.col("next_direction"))
    out = stacked.groupBy("symbol", F.col("s.signal").alias("signal")).agg(
        F.count_if(fires).cast("long").alias("fires"), F.count_if(hits).cast("long").alias("hits"))
    return out.withColumn("hit_rate", F.when(F.col("fires") > 0, F.col("hits") / F.col("fires")))


def sentiment_coverage(current: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Share of each symbol's trading rows with same-day sentiment, and with a usable score."""
    s = daily_sentiment.select("symbol", "date", F.lit(True).alias("_has"),
                               F.col("sentiment_score").isNotNull().alias("_scored"))
    rows = current.select("symbol", "date").join(s, ["symbol", "date"], "left")
    per = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trading_rows"),
        F.count_if(F.col("_has")).cast("long").alias("with_sentiment"),
        F.count_if(F.col("_scored")).cast("long").alias("with_score"))
    first = daily_sentiment.groupBy("symbol").agg(F.min("date").alias("first_sentiment_date"))
    out = per.join(first, "symbol", "left")
    return out.select("symbol", "trading_rows", "with_sentiment", "with_score",
                      (F.col("with_sentiment") / F.col("trading_rows")).alias("coverage"),
                      "first_sentiment_date")


__all__ = ["build_features", "build_panel", "rule_signals", "with_rule_signals", "forward_direction_labels",
           "latest_rows", "recent_trend_snapshot", "ma_crossover_events", "market_breadth_daily",
           "signal_hit_rates", "sentiment_coverage", "INDICATORS", "SIGNAL_COLUMNS"]
