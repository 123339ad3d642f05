"""Jobs over stored bars and sentiment: current table, panel, features and
the reports derived from them.

Every job takes the session and the folder that holds the stored tables, and
returns a DataFrame. Jobs that publish a table write it under a fresh folder
of the session's checkpoint location (or ``target``) and return the table read
back, which also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators import bars as B
from stockweave.operators import features as FT
from stockweave.operators.sentiment import daily_sentiment_by_symbol
from stockweave.session import work_dir
from stockweave.sinks.tables import replace_table
from stockweave.sources import tables as src


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars (latest version per symbol and day) computed from the stored bar log."""
    return B.current_bars(src.bar_history(spark, data_dir))


def load_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored news sentiment reduced to one row per symbol and day."""
    return daily_sentiment_by_symbol(src.news_sentiment(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the stored bar log and news sentiment."""
    return FT.build_features(load_current_bars(spark, data_dir), load_daily_sentiment(spark, data_dir))


def current_bars(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the bar append log into the current table (latest version per symbol and date).

    The table is a function of the log, so it is rebuilt whole: a rerun over
    the same log writes the same rows.
    """
    target = target or work_dir(spark, "current_bars")
    return replace_table(load_current_bars(spark, data_dir), target)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean sentiment row per symbol and day: mean of the finite scores of the distinct
    rows, greatest count, and the number of distinct rows."""
    return load_daily_sentiment(spark, data_dir)


def rule_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight rule signals (bands, MACD, RSI, stochastic, crossover, volatility) per current bar."""
    return FT.rule_signals(load_current_bars(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The 24-column weekly panel (bars left-joined to raw sentiment and macro on exact dates),
    written as the panel table."""
    panel = FT.build_panel(load_current_bars(spark, data_dir), src.news_sentiment(spark, data_dir),
                           src.macro_indicators(spark, data_dir))
    return replace_table(panel, target or work_dir(spark, "panel"))


def build_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The 34-column feature table, written partitioned by symbol."""
    return replace_table(load_features(spark, data_dir), target or work_dir(spark, "features"),
                         partition_by=["symbol"])


def recent_trend_snapshot(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """For each symbol, trend and direction on its last ``n`` trading rows."""
    return FT.recent_trend_snapshot(load_features(spark, data_dir), n)


def forward_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-row direction per symbol and date, a label that does not leak the same-day move."""
    return FT.forward_direction_labels(load_current_bars(spark, data_dir))


def ma_crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day a symbol's EMA crosses its SMA ('golden' upward, 'death' downward)."""
    return FT.ma_crossover_events(load_current_bars(spark, data_dir))


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional breadth per date: rising symbols, RSI extremes and band breakouts."""
    return FT.market_breadth_daily(load_features(spark, data_dir))


def sector_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily breadth split by watchlist sector: rising symbols, RSI extremes and band breakouts
    per (date, sector). The watchlist is broadcast after a size check."""
    from stockweave.operators.joins import join_small
    feats = load_features(spark, data_dir)
    sectors = src.watchlist(spark, data_dir).select("symbol", "sector")
    out = FT.market_breadth_daily(join_small(feats, sectors, "symbol", "left"), by=["sector"])
    return out.select("date", "sector", "symbols", "up", "rsi_overbought", "rsi_oversold", "above_band",
                      "below_band", "advance_ratio")


def macro_asof_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current bar with, per macro series, the latest stored value dated on or before the
    bar's date and that value's date (values carried forward, unlike ``build_panel``)."""
    from stockweave.operators.macro import macro_asof
    bars = load_current_bars(spark, data_dir).select("symbol", "date", "close")
    return macro_asof(bars, src.macro_indicators(spark, data_dir))


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and rule signal, how often a firing signal's sign matched the next row's direction."""
    current = load_current_bars(spark, data_dir)
    feats = FT.build_features(current, load_daily_sentiment(spark, data_dir))
    return FT.signal_hit_rates(feats, FT.forward_direction_labels(current))


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the share of trading rows with same-day sentiment and with a usable score."""
    return FT.sentiment_coverage(load_current_bars(spark, data_dir), load_daily_sentiment(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, registered as views under
# their own names. Each constant states what the job above returns and is
# used by the tests to check it.
# ---------------------------------------------------------------------------

_INDICATOR_LIST = ("rsi, macd, macd_signal, macd_histogram, stochastic_k, stochastic_d, atr, "
                   "lower_band, middle_band, upper_band, sma, ema")
_BAR_VALUE_LIST = "open, high, low, close, volume, " + _INDICATOR_LIST
_WINNER_ORDER_SQL = ", ".join(
    ["loaded_at DESC", "close DESC NULLS LAST", "volume DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in ["open", "high", "low"] + _INDICATOR_LIST.split(", ")])

CURRENT_BARS_CTE = f"""
current_bars AS (
  SELECT symbol, date, {_BAR_VALUE_LIST}, loaded_at, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol, date) AS versions,
           row_number() OVER (PARTITION BY symbol, date ORDER BY {_WINNER_ORDER_SQL}) AS _rn
    FROM (SELECT DISTINCT * FROM bar_history) AS d) AS r
  WHERE _rn = 1)"""

DAILY_SENTIMENT_CTE = """
daily_sentiment AS (
  SELECT replace(ticker, '.US', '') AS symbol, date,
         avg(CASE WHEN isfinite(try_cast(sentiment_score AS DOUBLE))
                  THEN try_cast(sentiment_score AS DOUBLE) END) AS sentiment_score,
         max(news_count) AS news_count, count(*) AS rows
  FROM (SELECT DISTINCT ticker, date, news_count, sentiment_score
        FROM news_sentiment WHERE date IS NOT NULL) AS d
  GROUP BY 1, 2)"""

SIGNALS_SELECT = """
    (close - middle_band) / NULLIF(upper_band - lower_band, 0) AS band_position,
    CAST(CASE WHEN close > upper_band THEN 1 WHEN close < lower_band THEN -1 ELSE 0 END AS BIGINT) AS band_signal,
    CAST(sign(macd_histogram) AS DOUBLE) AS macd_signal_direction,
    CAST(CASE WHEN macd > 0 AND macd_signal > 0 THEN 1 WHEN macd < 0 AND macd_signal < 0 THEN -1 ELSE 0 END
         AS BIGINT) AS macd_trend,
    CAST(CASE WHEN rsi > 70 THEN 1 WHEN rsi < 30 THEN -1 ELSE 0 END AS BIGINT) AS rsi_signal,
    CAST(CASE WHEN stochastic_k > 80 AND stochastic_d > 80 THEN 1
              WHEN stochastic_k < 20 AND stochastic_d < 20 THEN -1 ELSE 0 END AS BIGINT) AS stoch_signal,
    CAST(CASE WHEN ema > sma AND lag(ema) OVER w <= lag(sma) OVER w THEN 1
              WHEN ema < sma AND lag(ema) OVER w >= lag(sma) OVER w THEN -1 ELSE 0 END AS BIGINT) AS ma_crossover,
    atr / NULLIF(close, 0) AS relative_volatility"""

FEATURES_CTE = CURRENT_BARS_CTE + "," + DAILY_SENTIMENT_CTE + f""",
feature_base AS (
  SELECT c.*, s.sentiment_score AS _score, s.news_count AS _count,
         lag(c.close, 1) OVER w AS prev_close, lag(c.close, 2) OVER w AS prev_close_2,
         lag(c.close, 3) OVER w AS prev_close_3
  FROM current_bars AS c LEFT JOIN daily_sentiment AS s USING (symbol, date)
  WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date)),
features AS (
  SELECT date, symbol, close, volume,
    coalesce(last_value(_score IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)
      AS sentiment_score,
    coalesce(_count, 0) AS news_count,
    avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7_day,
    avg(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30_day,
    prev_close, prev_close_2, prev_close_3, close - prev_close AS price_diff_1_day,
    CAST(CASE WHEN prev_close > prev_close_2 AND prev_close_2 > prev_close_3 THEN 1 ELSE -1 END AS BIGINT)
      AS trend_3_day,
    {_INDICATOR_LIST},
    {SIGNALS_SELECT},
    CAST(CASE WHEN close >= prev_close THEN 1 ELSE -1 END AS BIGINT) AS price_direction
  FROM feature_base
  WINDOW w AS (PARTITION BY symbol ORDER BY date))"""

CURRENT_BARS_SQL = "WITH" + CURRENT_BARS_CTE + "\nSELECT * FROM current_bars"

DAILY_SENTIMENT_SQL = "WITH" + DAILY_SENTIMENT_CTE + "\nSELECT * FROM daily_sentiment"

FEATURES_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM features"

RULE_SIGNALS_SQL = "WITH" + CURRENT_BARS_CTE + f"""
SELECT symbol, date, {SIGNALS_SELECT}
FROM current_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

RECENT_TREND_SNAPSHOT_SQL = "WITH" + FEATURES_CTE + """
SELECT symbol, date, CAST(rank AS INTEGER) AS rank, close, moving_avg_7_day, trend_3_day, price_direction
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rank FROM features) AS t
WHERE rank <= 7"""

PANEL_SQL = "WITH" + CURRENT_BARS_CTE + f"""
SELECT c.symbol, c.date, {', '.join('c.' + x for x in _BAR_VALUE_LIST.split(', '))},
       CASE WHEN isfinite(try_cast(s.sentiment_score AS DOUBLE)) THEN try_cast(s.sentiment_score AS DOUBLE) END
         AS sentiment_score,
       s.news_count, m.consumer_price_index, m.unemployment_rate, m.federal_funds_rate
FROM current_bars AS c
LEFT JOIN news_sentiment AS s ON replace(s.ticker, '.US', '') = c.symbol AND s.date = c.date
LEFT JOIN macro_indicators AS m ON m.date = c.date"""

FORWARD_LABELS_SQL = "WITH" + CURRENT_BARS_CTE + """
SELECT symbol, date, close, lead(close) OVER w AS next_close,
       CAST(CASE WHEN lead(date) OVER w IS NULL THEN NULL
                 WHEN lead(close) OVER w >= close THEN 1 ELSE -1 END AS BIGINT) AS next_direction
FROM current_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

MA_CROSSOVER_EVENTS_SQL = "WITH" + CURRENT_BARS_CTE + f""",
sig AS (SELECT symbol, date, close, ema, sma, {SIGNALS_SELECT}
        FROM current_bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, close, ema, sma, ma_crossover,
       CASE WHEN ma_crossover = 1 THEN 'golden' ELSE 'death' END AS direction
FROM sig WHERE ma_crossover <> 0"""

MARKET_BREADTH_SQL = "WITH" + FEATURES_CTE + """
SELECT date, count(*) AS symbols, count(*) FILTER (WHERE price_direction = 1) AS up,
       count(*) FILTER (WHERE rsi_signal = 1) AS rsi_overbought,
       count(*) FILTER (WHERE rsi_signal = -1) AS rsi_oversold,
       count(*) FILTER (WHERE band_signal = 1) AS above_band,
       count(*) FILTER (WHERE band_signal = -1) AS below_band,
       count(*) FILTER (WHERE price_direction = 1) / count(*) AS advance_ratio
FROM features GROUP BY date"""

SIGNAL_HIT_RATES_SQL = "WITH" + FEATURES_CTE + """,
fwd AS (SELECT symbol, date,
               CASE WHEN lead(date) OVER w IS NULL THEN NULL
                    WHEN lead(close) OVER w >= close THEN 1 ELSE -1 END AS next_direction
        FROM current_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
stacked AS (
  SELECT f.symbol, x.signal, x.value, d.next_direction
  FROM features AS f JOIN fwd AS d USING (symbol, date),
  LATERAL (VALUES ('trend_3_day', CAST(f.trend_3_day AS DOUBLE)), ('band_signal', CAST(f.band_signal AS DOUBLE)),
                  ('macd_signal_direction', f.macd_signal_direction), ('macd_trend', CAST(f.macd_trend AS DOUBLE)),
                  ('rsi_signal', CAST(f.rsi_signal AS DOUBLE)), ('stoch_signal', CAST(f.stoch_signal AS DOUBLE)),
                  ('ma_crossover', CAST(f.ma_crossover AS DOUBLE))) AS x(signal, value))
SELECT symbol, signal,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 0 AND next_direction IS NOT NULL) AS fires,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 0 AND next_direction IS NOT NULL
                        AND sign(value) = next_direction) AS hits,
       CASE WHEN fires > 0 THEN hits / fires END AS hit_rate
FROM stacked GROUP BY symbol, signal"""

SENTIMENT_COVERAGE_SQL = "WITH" + CURRENT_BARS_CTE + "," + DAILY_SENTIMENT_CTE + """
SELECT c.symbol, count(*) AS trading_rows, count(s.symbol) AS with_sentiment,
       count(s.sentiment_score) AS with_score, count(s.symbol) / count(*) AS coverage,
       (SELECT min(d.date) FROM daily_sentiment AS d WHERE d.symbol = c.symbol) AS first_sentiment_date
FROM current_bars AS c LEFT JOIN daily_sentiment AS s USING (symbol, date)
GROUP BY c.symbol"""

SECTOR_BREADTH_SQL = "WITH" + FEATURES_CTE + """
SELECT f.date, w.sector, count(*) AS symbols, count(*) FILTER (WHERE price_direction = 1) AS up,
       count(*) FILTER (WHERE rsi_signal = 1) AS rsi_overbought,
       count(*) FILTER (WHERE rsi_signal = -1) AS rsi_oversold,
       count(*) FILTER (WHERE band_signal = 1) AS above_band,
       count(*) FILTER (WHERE band_signal = -1) AS below_band,
       count(*) FILTER (WHERE price_direction = 1) / count(*) AS advance_ratio
FROM features AS f LEFT JOIN watchlist AS w USING (symbol) GROUP BY f.date, w.sector"""

_ASOF_PARTS = []
for _c in ["consumer_price_index", "unemployment_rate", "federal_funds_rate"]:
    _ASOF_PARTS.append(f"""
{_c}_obs AS (SELECT date AS {_c}_date, max({_c}) AS {_c} FROM macro_indicators
             WHERE {_c} IS NOT NULL AND date IS NOT NULL GROUP BY date)""")

MACRO_ASOF_SQL = "WITH" + CURRENT_BARS_CTE + "," + ",".join(_ASOF_PARTS) + """
SELECT b.symbol, b.date, b.close, c.consumer_price_index, c.consumer_price_index_date,
       u.unemployment_rate, u.unemployment_rate_date, r.federal_funds_rate, r.federal_funds_rate_date
FROM current_bars AS b
ASOF LEFT JOIN consumer_price_index_obs AS c ON b.date >= c.consumer_price_index_date
ASOF LEFT JOIN unemployment_rate_obs AS u ON b.date >= u.unemployment_rate_date
ASOF LEFT JOIN federal_funds_rate_obs AS r ON b.date >= r.federal_funds_rate_date"""
