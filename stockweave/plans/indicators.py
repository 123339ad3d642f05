"""Indicator jobs: recompute the vendor's twelve indicator columns from stored bars,
and compare the two.

Each job reads the bar log, takes its current version and keeps the price
series (rows with all four prices). Output has one row per series row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators import indicators as I
from stockweave.operators.bars import price_series
from stockweave.plans.market import CURRENT_BARS_CTE, load_current_bars
from stockweave.session import work_dir
from stockweave.sinks.tables import replace_table
from stockweave.sources import bar_payloads as BP
from stockweave.sources import tables as src


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with all four prices, numbered per symbol by date."""
    return price_series(load_current_bars(spark, data_dir))


def _slim(spark, data_dir):
    return load_series(spark, data_dir).select("symbol", "date", "rn", "high", "low", "close")


def sma_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-row simple moving average of close, NULL until the window is full."""
    return I.sma(_slim(spark, data_dir), 50).select("symbol", "date", "sma")


def bollinger_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands at two population standard deviations."""
    return I.bollinger(_slim(spark, data_dir), 20, 2.0).select(
        "symbol", "date", "lower_band", "middle_band", "upper_band")


def stochastic_5_3_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow stochastic oscillator (5, 3, 3)."""
    return I.stochastic(_slim(spark, data_dir), 5, 3, 3).select("symbol", "date", "stochastic_k", "stochastic_d")


def _recursive(spark, data_dir):
    return I.recursive_indicators(_slim(spark, data_dir))


def ema_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-row exponential moving average of close, seeded with the first 50-row mean."""
    return _recursive(spark, data_dir).select("symbol", "date", "ema")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row Wilder RSI of close."""
    return _recursive(spark, data_dir).select("symbol", "date", "rsi")


def macd_12_26_9(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line (EMA12 - EMA26), its 9-row signal and the histogram."""
    return _recursive(spark, data_dir).select("symbol", "date", "macd", "macd_signal", "macd_histogram")


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row Wilder average true range."""
    return _recursive(spark, data_dir).select("symbol", "date", "atr")


def indicators_from_bars(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All twelve indicators in one pass, written as the computed indicator table."""
    out = I.all_indicators(load_series(spark, data_dir))
    return replace_table(out, target or work_dir(spark, "computed_indicators"))


def replicate_vendor_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve indicators computed from the vendor's own full price histories, with those that the vendor gives differently."""
    payloads = BP.latest_good_payloads(src.read_table(spark, data_dir, "history_payloads"))
    series = price_series(BP.decode_good_bars(payloads, priced=True)).checkpoint()
    return I.differing_indicators(series, I.all_indicators(series))


def vendor_indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and indicator, how the vendor-supplied values compare with recomputed ones."""
    series = load_series(spark, data_dir)
    return I.vendor_drift(series, I.all_indicators(series))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Recursive indicators use the closed form
#   v_t = r^(t-m) * seed + alpha * sum_{m < j <= t} r^(t-j) * x_j,  r = 1 - alpha,
# evaluated by brute force as a self-join, independent of the sequential pass.
# ---------------------------------------------------------------------------

SERIES_CTE = CURRENT_BARS_CTE + """,
series AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM current_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
moves AS (
  SELECT symbol, rn, close - lag(close) OVER w AS change,
         greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY rn)),
steps AS (
  SELECT symbol, rn, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
         CASE WHEN change < 0 THEN -change ELSE 0 END AS loss, tr FROM moves)"""


def recurrence_cte(name: str, source: str, column: str, n: int, seed_row: int, alpha: float) -> str:
    """CTE ``name(symbol, rn, name)``: exponential smoothing of ``column`` seeded at row
    ``seed_row`` with the mean of the n rows ending there."""
    r = f"CAST({1.0 - alpha!r} AS DOUBLE)"
    a = f"CAST({alpha!r} AS DOUBLE)"
    return f"""
{name}_seed AS (
  SELECT symbol, avg({column}) AS seed FROM {source}
  WHERE rn BETWEEN {seed_row - n + 1} AND {seed_row} GROUP BY symbol HAVING count(*) = {n}),
{name} AS (
  SELECT t.symbol, t.rn,
         power({r}, t.rn - {seed_row}) * sd.seed + {a} * coalesce(sum(power({r}, t.rn - j.rn) * j.{column}), 0)
           AS {name}
  FROM {source} AS t JOIN {name}_seed AS sd USING (symbol)
  LEFT JOIN {source} AS j ON j.symbol = t.symbol AND j.rn > {seed_row} AND j.rn <= t.rn
  WHERE t.rn >= {seed_row}
  GROUP BY t.symbol, t.rn, sd.seed)"""


def _frame(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY rn ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


SMA_50_SQL = "WITH" + SERIES_CTE + f"""
SELECT symbol, date, CASE WHEN rn >= 50 THEN avg(close) OVER {_frame(50)} END AS sma FROM series"""

BOLLINGER_20_SQL = "WITH" + SERIES_CTE + f""",
b AS (SELECT symbol, date, CASE WHEN rn >= 20 THEN avg(close) OVER {_frame(20)} END AS mid,
             CASE WHEN rn >= 20 THEN stddev_pop(close) OVER {_frame(20)} END AS sd FROM series)
SELECT symbol, date, mid - 2 * sd AS lower_band, mid AS middle_band, mid + 2 * sd AS upper_band FROM b"""

STOCHASTIC_SQL = "WITH" + SERIES_CTE + f""",
raw AS (SELECT symbol, date, rn,
          CASE WHEN rn >= 5 THEN
            CASE WHEN max(high) OVER {_frame(5)} = min(low) OVER {_frame(5)} THEN 50.0
                 ELSE 100.0 * (close - min(low) OVER {_frame(5)})
                      / (max(high) OVER {_frame(5)} - min(low) OVER {_frame(5)}) END END AS raw
        FROM series),
k AS (SELECT symbol, date, rn, CASE WHEN rn >= 7 THEN avg(raw) OVER {_frame(3)} END AS stochastic_k FROM raw)
SELECT symbol, date, stochastic_k, CASE WHEN rn >= 9 THEN avg(stochastic_k) OVER {_frame(3)} END AS stochastic_d
FROM k"""

EMA_50_SQL = "WITH" + SERIES_CTE + "," + recurrence_cte("ema", "series", "close", 50, 50, 2 / 51) + """
SELECT s.symbol, s.date, e.ema FROM series AS s LEFT JOIN ema AS e USING (symbol, rn)"""

_RSI_CTES = (recurrence_cte("g", "steps", "gain", 14, 15, 1 / 14) + ","
             + recurrence_cte("l", "steps", "loss", 14, 15, 1 / 14))

RSI_14_SQL = "WITH" + SERIES_CTE + "," + _RSI_CTES + """
SELECT s.symbol, s.date,
       CASE WHEN g.g IS NULL THEN NULL WHEN g.g + l.l = 0 THEN 50.0 ELSE 100 * g.g / (g.g + l.l) END AS rsi
FROM series AS s LEFT JOIN g USING (symbol, rn) LEFT JOIN l USING (symbol, rn)"""

ATR_14_SQL = "WITH" + SERIES_CTE + "," + recurrence_cte("atr", "steps", "tr", 14, 15, 1 / 14) + """
SELECT s.symbol, s.date, a.atr FROM series AS s LEFT JOIN atr AS a USING (symbol, rn)"""

_MACD_CTES = (recurrence_cte("e12", "series", "close", 12, 12, 2 / 13) + ","
              + recurrence_cte("e26", "series", "close", 26, 26, 2 / 27) + """,
line AS (SELECT symbol, rn, e12.e12 - e26.e26 AS macd FROM e12 JOIN e26 USING (symbol, rn)),"""
              + recurrence_cte("sig", "line", "macd", 9, 34, 2 / 10))

MACD_SQL = "WITH" + SERIES_CTE + "," + _MACD_CTES + """
SELECT s.symbol, s.date, line.macd, sig.sig AS macd_signal, line.macd - sig.sig AS macd_histogram
FROM series AS s LEFT JOIN line USING (symbol, rn) LEFT JOIN sig USING (symbol, rn)"""

ALL_INDICATORS_CTE = SERIES_CTE + "," + _RSI_CTES + "," + _MACD_CTES + "," + \
    recurrence_cte("atr", "steps", "tr", 14, 15, 1 / 14) + "," + \
    recurrence_cte("ema", "series", "close", 50, 50, 2 / 51) + f""",
win AS (
  SELECT symbol, date, rn,
    CASE WHEN rn >= 50 THEN avg(close) OVER {_frame(50)} END AS sma,
    CASE WHEN rn >= 20 THEN avg(close) OVER {_frame(20)} END AS mid,
    CASE WHEN rn >= 20 THEN stddev_pop(close) OVER {_frame(20)} END AS sd,
    CASE WHEN rn >= 5 THEN
      CASE WHEN max(high) OVER {_frame(5)} = min(low) OVER {_frame(5)} THEN 50.0
           ELSE 100.0 * (close - min(low) OVER {_frame(5)})
                / (max(high) OVER {_frame(5)} - min(low) OVER {_frame(5)}) END END AS raw
  FROM series),
wk AS (SELECT *, CASE WHEN rn >= 7 THEN avg(raw) OVER {_frame(3)} END AS stochastic_k FROM win),
wd AS (SELECT *, CASE WHEN rn >= 9 THEN avg(stochastic_k) OVER {_frame(3)} END AS stochastic_d FROM wk),
computed AS (
  SELECT w.symbol, w.date,
    CASE WHEN g.g IS NULL THEN NULL WHEN g.g + l.l = 0 THEN 50.0 ELSE 100 * g.g / (g.g + l.l) END AS rsi,
    line.macd, sig.sig AS macd_signal, line.macd - sig.sig AS macd_histogram,
    w.stochastic_k, w.stochastic_d, atr.atr,
    w.mid - 2 * w.sd AS lower_band, w.mid AS middle_band, w.mid + 2 * w.sd AS upper_band,
    w.sma, ema.ema
  FROM wd AS w LEFT JOIN g USING (symbol, rn) LEFT JOIN l USING (symbol, rn) LEFT JOIN line USING (symbol, rn)
  LEFT JOIN sig USING (symbol, rn) LEFT JOIN atr USING (symbol, rn) LEFT JOIN ema USING (symbol, rn))"""

INDICATORS_FROM_BARS_SQL = "WITH" + ALL_INDICATORS_CTE + "\nSELECT * FROM computed"

_IND = ["rsi", "macd", "macd_signal", "macd_histogram", "stochastic_k", "stochastic_d", "atr",
        "lower_band", "middle_band", "upper_band", "sma", "ema"]

VENDOR_DRIFT_SQL = "WITH" + ALL_INDICATORS_CTE + """,
pairs AS (
  SELECT s.symbol, x.indicator, x.v, x.c
  FROM series AS s JOIN computed AS c USING (symbol, date),
  LATERAL (VALUES """ + ", ".join(f"('{n}', s.{n}, c.{n})" for n in _IND) + """) AS x(indicator, v, c))
SELECT symbol, indicator,
       count(*) FILTER (WHERE v IS NOT NULL AND c IS NOT NULL) AS compared,
       count(*) FILTER (WHERE v IS NOT NULL AND c IS NULL) AS vendor_only,
       count(*) FILTER (WHERE v IS NULL AND c IS NOT NULL) AS computed_only,
       max(abs(v - c)) AS max_abs_diff, avg(abs(v - c)) AS mean_abs_diff
FROM pairs GROUP BY symbol, indicator"""
