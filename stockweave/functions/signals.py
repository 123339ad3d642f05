"""Rule-based technical signals as Column expressions.

A comparison with NULL is false, so a NULL input falls through to the
neutral value (0), except where the rule itself yields NULL (band position,
MACD direction and relative volatility).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockweave.functions.columns import ratio

#: Oscillator thresholds: RSI overbought/oversold and stochastic high/low.
RSI_HIGH, RSI_LOW = 70.0, 30.0
STOCH_HIGH, STOCH_LOW = 80.0, 20.0


def _three_way(up: Column, down: Column) -> Column:
    return F.when(up, F.lit(1)).when(down, F.lit(-1)).otherwise(F.lit(0)).cast("long")


def band_position(close: Column, lower: Column, middle: Column, upper: Column) -> Column:
    """(close - middle) / (upper - lower); centred on 0, NULL for a zero-width band."""
    return ratio(close - middle, upper - lower)


def band_signal(close: Column, lower: Column, upper: Column) -> Column:
    return _three_way(close > upper, close < lower)


def macd_signal_direction(histogram: Column) -> Column:
    return F.signum(histogram)


def macd_trend(macd: Column, signal: Column) -> Column:
    return _three_way((macd > 0) & (signal > 0), (macd < 0) & (signal < 0))


def rsi_signal(rsi: Column, high: float = RSI_HIGH, low: float = RSI_LOW) -> Column:
    return _three_way(rsi > high, rsi < low)


def stoch_signal(k: Column, d: Column, high: float = STOCH_HIGH, low: float = STOCH_LOW) -> Column:
    return _three_way((k > high) & (d > high), (k < low) & (d < low))


def ma_crossover(ema: Column, sma: Column, prev_ema: Column, prev_sma: Column) -> Column:
    """1 when the EMA crosses above the SMA, -1 when it crosses below, else 0."""
    return _three_way((ema > sma) & (prev_ema <= prev_sma), (ema < sma) & (prev_ema >= prev_sma))


def relative_volatility(atr: Column, close: Column) -> Column:
    return ratio(atr, close)


def price_direction(close: Column, prev_close: Column) -> Column:
    """Same-day label: 1 when close >= previous close, else -1 (also on NULL)."""
    return F.when(close >= prev_close, F.lit(1)).otherwise(F.lit(-1)).cast("long")


def trend_3_day(prev1: Column, prev2: Column, prev3: Column) -> Column:
    return F.when((prev1 > prev2) & (prev2 > prev3), F.lit(1)).otherwise(F.lit(-1)).cast("long")
