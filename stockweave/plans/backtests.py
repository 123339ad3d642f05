"""How the weekly calls would have done in the past, by what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators import backtest as BT
from stockweave.operators.bars import current_bars
from stockweave.plans.market import CURRENT_BARS_CTE
from stockweave.sources import tables as src


def backtest_weekly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past week's call, made from the bars loaded by its Monday, with what the price then did."""
    log = src.bar_history(spark, data_dir)
    return BT.backtest_weekly_calls(log, current_bars(log))


def call_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, the return of following the calls against that of holding every symbol."""
    return BT.strategy_returns(backtest_weekly_calls(spark, data_dir))


# Reference SQL (DuckDB): the log is filtered anew for every symbol and Monday.

_BACKTEST_CTE = CURRENT_BARS_CTE + """,
weeks AS (SELECT DISTINCT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start FROM current_bars),
known AS (
  SELECT w.symbol, w.week_start, b.date, b.rsi,
         row_number() OVER (PARTITION BY w.symbol, w.week_start, b.date
                            ORDER BY b.loaded_at DESC, b.close DESC NULLS LAST, b.volume DESC NULLS LAST) AS version
  FROM weeks AS w JOIN bar_history AS b
    ON b.symbol = w.symbol AND b.date < w.week_start AND b.loaded_at < w.week_start),
votes AS (
  SELECT symbol, week_start, CASE WHEN 1 / (1 + exp(-(rsi - 50) / 10)) >= 0.5 THEN 1 ELSE -1 END AS vote,
         row_number() OVER (PARTITION BY symbol, week_start ORDER BY date DESC) AS place
  FROM known WHERE version = 1 AND rsi IS NOT NULL),
calls AS (
  SELECT symbol, week_start, CAST(count(*) AS INTEGER) AS scored_rows,
         CAST(CASE WHEN sum(vote) > 0 THEN 1 ELSE -1 END AS BIGINT) AS call
  FROM votes WHERE place <= 7 GROUP BY symbol, week_start),
closes AS (
  SELECT w.symbol, w.week_start, max_by(c.close, c.date) FILTER (WHERE c.date < w.week_start) AS start_close,
         max_by(c.close, c.date) FILTER (WHERE c.date >= w.week_start) AS end_close
  FROM weeks AS w JOIN current_bars AS c
    ON c.symbol = w.symbol AND c.date <= w.week_start + 4 AND c.close IS NOT NULL
  GROUP BY w.symbol, w.week_start),
backtest AS (
  SELECT symbol, week_start, scored_rows, call, start_close, end_close,
         end_close / nullif(start_close, 0) - 1 AS week_return,
         CAST(CASE WHEN end_close >= start_close THEN 1 ELSE -1 END AS BIGINT) AS actual,
         call = CASE WHEN end_close >= start_close THEN 1 ELSE -1 END AS hit
  FROM calls JOIN closes USING (symbol, week_start)
  WHERE start_close IS NOT NULL AND end_close IS NOT NULL)"""

BACKTEST_SQL = "WITH" + _BACKTEST_CTE + "\nSELECT * FROM backtest"

STRATEGY_SQL = "WITH" + _BACKTEST_CTE + """,
weekly AS (
  SELECT week_start, count(*) AS symbols, count(*) FILTER (WHERE call = 1) AS up_calls, avg(CAST(hit AS INTEGER)) AS hit_rate,
         coalesce(avg(week_return) FILTER (WHERE call = 1), 0) AS strategy_return, coalesce(avg(week_return), 0) AS market_return
  FROM backtest GROUP BY week_start),
growth AS (
  SELECT *, product(1 + strategy_return) OVER w AS strategy_growth, product(1 + market_return) OVER w AS market_growth
  FROM weekly WINDOW w AS (ORDER BY week_start))
SELECT *, strategy_growth / greatest(1, max(strategy_growth) OVER (ORDER BY week_start)) - 1 AS drawdown FROM growth"""
