"""Symbols whose daily returns move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.features import by_date

BLOCK_SYMBOLS = 200
PAIRS = "symbol string, peer string, common_days long, correlation double, rounded double"


def daily_returns(current: DataFrame) -> DataFrame:
    """(symbol, date, return) against the symbol's previous row, where both closes allow one."""
    before = F.lag("close").over(by_date())
    change = F.when(before != 0, F.col("close") / before - 1)
    return current.select("symbol", "date", change.alias("return")).where("return is not null")


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of every column of ``left`` with every column of ``right``.

    Rows are days, NaN where a symbol has no return. The correlation is NaN for pairs with
    fewer than ``min_days`` common days or a side that never changes on them.
    """
    has_l, has_r = (~np.isnan(side) for side in (left, right))
    # Values near zero keep the sums of squares exact.
    x, y = (np.nan_to_num(side - np.nansum(side, axis=0) / np.maximum(has.sum(axis=0), 1)) for side, has in ((left, has_l), (right, has_r)))
    in_l, in_r = has_l.astype(float), has_r.astype(float)
    days = in_l.T @ in_r
    count = np.maximum(days, 1)
    sum_x, sum_y = x.T @ in_r, in_l.T @ y
    var_x, var_y = (x * x).T @ in_r - sum_x**2 / count, in_l.T @ (y * y) - sum_y**2 / count
    largest_x, largest_y = (np.max(np.abs(np.nan_to_num(side)), axis=0, initial=0) ** 2 for side in (left, right))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip((x.T @ y - sum_x * sum_y / count) / np.sqrt(var_x * var_y), -1, 1)
    found[days < min_days] = np.nan
    # Sums can't tell a constant side from one that hardly moves: such pairs are computed from their values.
    doubtful = (var_x <= 1e-9 * count * largest_x[:, None]) | (var_y <= 1e-9 * count * largest_y[None, :])
    for i, j in zip(*np.nonzero(doubtful & (days >= min_days))):
        both = has_l[:, i] & has_r[:, j]
        a, b = left[both, i], right[both, j]
        found[i, j] = np.corrcoef(a, b)[0, 1] if len(a) and np.ptp(a) and np.ptp(b) else np.nan
    return days.astype(int), found


def closest_peers(current: DataFrame, top: int = 5, min_days: int = 250) -> DataFrame:
    """Each symbol's ``top`` highest correlations of daily returns with other symbols.

    Symbols are split into blocks of about ``BLOCK_SYMBOLS``. A task compares two blocks by matrix products and
    keeps only the best pairs of each symbol, so neither all pairs nor all series ever meet in one place.
    """
    series = (daily_returns(current).groupBy("symbol")
              .agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return")).alias("series"))
              .select("symbol", F.col("series.day").alias("days"), F.col("series.return").alias("returns")).checkpoint())
    blocks = series.count() // BLOCK_SYMBOLS + 1
    own, other = F.col("block"), F.col("other")
    placed = (series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumns({"low": F.least(own, other), "high": F.greatest(own, other)}).drop("other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        axis = np.unique(np.concatenate(rows["days"].tolist()))

        def matrix(part: pd.DataFrame) -> np.ndarray:
            values = np.full((len(axis), len(part)), np.nan)
            for column, (days, returns) in enumerate(zip(part["days"], part["returns"])):
                values[np.searchsorted(axis, days), column] = returns
            return values

        first, second = (rows[rows["block"] == rows[side].iat[0]] for side in ("low", "high"))
        days, found = correlations(matrix(first), matrix(second), min_days)
        names, peers = first["symbol"].to_numpy(), second["symbol"].to_numpy()
        sides = [(names, peers, days, found)]
        if rows["low"].iat[0] == rows["high"].iat[0]:
            np.fill_diagonal(found, np.nan)
        else:
            sides.append((peers, names, days.T, found.T))
        best = []
        for symbols, partners, shared, values in sides:
            rounded = np.round(values, 9)
            by_name = np.argsort(partners)
            for i, symbol in enumerate(symbols):
                order = by_name[np.argsort(-rounded[i, by_name], kind="stable")][:top]
                best += [(symbol, partners[j], shared[i, j], values[i, j], rounded[i, j]) for j in order if not np.isnan(values[i, j])]
        return pd.DataFrame(best, columns=["symbol", "peer", "common_days", "correlation", "rounded"])

    pairs = placed.groupBy("low", "high").applyInPandas(compare, PAIRS)
    highest = Window.partitionBy("symbol").orderBy(F.desc("rounded"), "peer")
    return (pairs.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= top)
            .select("symbol", "rank", "peer", "common_days", "correlation"))
