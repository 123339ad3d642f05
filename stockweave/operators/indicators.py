"""Technical indicators recomputed from stored bars.

Input is a *price series*: current bars with all four prices present, numbered
``rn`` from 1 per symbol by date (``operators.bars.price_series``).

* Bounded-frame indicators -- SMA, Bollinger bands, slow stochastic -- are
  Spark window aggregates over ``rowsBetween`` frames, masked to NULL until the
  frame is full. They stay in generated code.
* Recursive indicators -- EMA, RSI, MACD, ATR -- depend on the entire prefix
  of the series, which no bounded frame expresses exactly. They run in one
  grouped pandas pass per symbol (``applyInPandas``) that receives only
  (symbol, date, high, low, close). A group is one symbol's deduplicated
  series, so its size is bounded by the trading calendar (about 252 rows per
  year), not by how many times a hot symbol was re-delivered. The pass is
  placed after the windows so it reuses their hash partitioning by symbol and
  adds no exchange.

Periods and smoothing follow Wilder (1978), Appel (2005), Lane (1984) and
Bollinger (2001); each function documents the exact recurrence and seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockweave.schemas import INDICATORS

#: Default periods: SMA and EMA 50, RSI 14, MACD 12/26/9, ATR 14, stochastic 5/3/3, Bollinger 20 x 2.
SMA_N = 50
EMA_N = 50
RSI_N = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
ATR_N = 14
STOCH_N, STOCH_K, STOCH_D = 5, 3, 3
BOLL_N, BOLL_K = 20, 2.0

RECURSIVE = ["rsi", "macd", "macd_signal", "macd_histogram", "atr", "ema"]


def _w():
    return Window.partitionBy("symbol").orderBy("rn")


def _frame(n: int):
    return _w().rowsBetween(1 - n, 0)


def sma(series: DataFrame, n: int = SMA_N, out: str = "sma") -> DataFrame:
    """Mean of close over this row and the n-1 before it; NULL before row n."""
    return series.withColumn(out, F.when(F.col("rn") >= n, F.avg("close").over(_frame(n))))


def bollinger(series: DataFrame, n: int = BOLL_N, k: float = BOLL_K) -> DataFrame:
    """middle = n-row mean, bands = middle -/+ k population standard deviations; from row n."""
    full = F.col("rn") >= n
    mid = F.avg("close").over(_frame(n))
    sd = F.stddev_pop("close").over(_frame(n))
    return series.withColumns({
        "_mid": F.when(full, mid), "_sd": F.when(full, sd),
    }).withColumns({
        "lower_band": F.col("_mid") - k * F.col("_sd"),
        "middle_band": F.col("_mid"),
        "upper_band": F.col("_mid") + k * F.col("_sd"),
    }).drop("_mid", "_sd")


def stochastic(series: DataFrame, n: int = STOCH_N, k_n: int = STOCH_K, d_n: int = STOCH_D) -> DataFrame:
    """Slow stochastic. raw = 100 (close - lowest low) / (highest high - lowest low) over n rows,
    50 on a flat range, from row n; K = k_n-row mean of raw (from row n + k_n - 1); D = d_n-row
    mean of K (from row n + k_n + d_n - 2)."""
    lo = F.min("low").over(_frame(n))
    hi = F.max("high").over(_frame(n))
    raw = F.when(F.col("rn") >= n, F.when(hi == lo, F.lit(50.0))
                 .otherwise(100.0 * (F.col("close") - lo) / (hi - lo)))
    k_from = n + k_n - 1
    d_from = k_from + d_n - 1
    out = series.withColumn("_raw", raw)
    out = out.withColumn("stochastic_k", F.when(F.col("rn") >= k_from, F.avg("_raw").over(_frame(k_n))))
    out = out.withColumn("stochastic_d", F.when(F.col("rn") >= d_from, F.avg("stochastic_k").over(_frame(d_n))))
    return out.drop("_raw")


# ---------------------------------------------------------------------------
# Recursive indicators: plain NumPy recurrences over one sorted series.
# ---------------------------------------------------------------------------

def ema_array(x: np.ndarray, n: int, first: int = 0, alpha: float | None = None) -> np.ndarray:
    """EMA seeded at index first+n-1 with the mean of x[first:first+n], then
    e = e_prev + alpha (x - e_prev). NaN before the seed."""
    a = 2.0 / (n + 1) if alpha is None else alpha
    out = np.full(len(x), np.nan)
    seed_at = first + n - 1
    if seed_at >= len(x):
        return out
    e = float(np.mean(x[first:first + n]))
    out[seed_at] = e
    for i in range(seed_at + 1, len(x)):
        e = e + a * (x[i] - e)
        out[i] = e
    return out


def wilder_array(x: np.ndarray, n: int, first: int) -> np.ndarray:
    """Wilder smoothing: seeded at index first+n-1 with the mean of x[first:first+n],
    then s = s_prev + (x - s_prev) / n."""
    return ema_array(x, n, first, alpha=1.0 / n)


def rsi_array(close: np.ndarray, n: int = RSI_N) -> np.ndarray:
    """100 G / (G + L), or 50 when both are 0. Changes start at the second row, so the
    first value is at row n + 1."""
    change = np.diff(close, prepend=np.nan)
    gain = np.where(change > 0, change, 0.0)
    loss = np.where(change < 0, -change, 0.0)
    g = wilder_array(gain, n, first=1)
    lo = wilder_array(loss, n, first=1)
    total = g + lo
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(total == 0, 50.0, 100.0 * g / total)
    return np.where(np.isnan(g), np.nan, rsi)


def atr_array(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = ATR_N) -> np.ndarray:
    """Wilder-smoothed true range, max(h - l, |h - prev close|, |l - prev close|), from row n + 1."""
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.maximum.reduce([high - low, np.abs(high - prev), np.abs(low - prev)])
    return wilder_array(tr, n, first=1)


def macd_arrays(close: np.ndarray, fast: int = MACD_FAST, slow: int = MACD_SLOW, signal: int = MACD_SIGNAL):
    """MACD line from row ``slow``; signal = EMA(signal) of the line seeded at row slow + signal - 1."""
    line = ema_array(close, fast) - ema_array(close, slow)
    sig = np.full(len(close), np.nan)
    if len(close) >= slow:
        sig = ema_array(np.nan_to_num(line, nan=0.0), signal, first=slow - 1)
    return line, sig, line - sig


def recursive_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """All recursive indicators for one symbol's series (any row order in, date order out)."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float)
    high = pdf["high"].to_numpy(dtype=float)
    low = pdf["low"].to_numpy(dtype=float)
    line, sig, hist = macd_arrays(close)
    out = pdf.copy()
    out["rsi"] = rsi_array(close)
    out["macd"] = line
    out["macd_signal"] = sig
    out["macd_histogram"] = hist
    out["atr"] = atr_array(high, low, close)
    out["ema"] = ema_array(close, EMA_N)
    for c in RECURSIVE:
        out[c] = out[c].astype("float64").where(out[c].notna(), None)
    return out


def recursive_indicators(series: DataFrame) -> DataFrame:
    """Add rsi, macd, macd_signal, macd_histogram, atr and ema (one grouped pass per symbol)."""
    fields = list(series.schema.fields) + [T.StructField(c, T.DoubleType()) for c in RECURSIVE
                                            if c not in series.columns]
    schema = T.StructType([f for f in fields if f.name not in RECURSIVE]
                          + [T.StructField(c, T.DoubleType()) for c in RECURSIVE])
    base = series.drop(*[c for c in RECURSIVE if c in series.columns])
    return base.groupBy("symbol").applyInPandas(recursive_frame, schema)


def all_indicators(series: DataFrame) -> DataFrame:
    """The twelve indicator columns per series row, in table order."""
    slim = series.select("symbol", "date", "rn", "high", "low", "close")
    win = stochastic(bollinger(sma(slim)))
    full = recursive_indicators(win)
    return full.select("symbol", "date", *INDICATORS)


def vendor_drift(series: DataFrame, computed: DataFrame) -> DataFrame:
    """Per symbol and indicator: how vendor values compare with recomputed ones.

    compared counts rows where both are present; vendor_only / computed_only the
    rows where only one is; the differences are over compared rows.
    """
    vendor = series.select("symbol", "date", *[F.col(c).alias(f"v_{c}") for c in INDICATORS])
    pair = vendor.join(computed.select("symbol", "date", *[F.col(c).alias(f"c_{c}") for c in INDICATORS]),
                       ["symbol", "date"], "inner")
    stacked = pair.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(f"v_{c}").alias("v"), F.col(f"c_{c}").alias("c"))
        for c in INDICATORS])).alias("p"))
    v, c = F.col("p.v"), F.col("p.c")
    both = v.isNotNull() & c.isNotNull()
    diff = F.when(both, F.abs(v - c))
    return stacked.groupBy("symbol", F.col("p.indicator").alias("indicator")).agg(
        F.count_if(both).cast("long").alias("compared"),
        F.count_if(v.isNotNull() & c.isNull()).cast("long").alias("vendor_only"),
        F.count_if(v.isNull() & c.isNotNull()).cast("long").alias("computed_only"),
        F.max(diff).alias("max_abs_diff"),
        F.avg(diff).alias("mean_abs_diff"),
    )


def differing_indicators(series: DataFrame, computed: DataFrame, most: float = 0.0001) -> DataFrame:
    """The computed rows with ``differs``, the indicators whose vendor value lies more than ``most`` away or has no computed one."""
    vendor = series.select("symbol", "date", *(F.col(c).alias(f"vendor_{c}") for c in INDICATORS))

    def name_if_off(c: str):
        given = F.col(f"vendor_{c}")
        return F.when(given.isNotNull() & (F.col(c).isNull() | (F.abs(given - F.col(c)) > most)), F.lit(c))

    return computed.join(vendor, ["symbol", "date"]).select(
        "symbol", "date", *INDICATORS, F.array_compact(F.array(*map(name_if_off, INDICATORS))).alias("differs"))
