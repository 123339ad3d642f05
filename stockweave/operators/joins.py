"""Join helpers with a checked broadcast.

``join_small`` is for stored dimension tables (macro series, evaluation
folds, the watchlist): counting at most ``max_rows + 1`` of their rows is a
cheap scan, and a side within the bound is broadcast explicitly. Small frames
*derived* inside a job (thresholds, quantile edges, model rows) are joined
plainly instead: adaptive execution measures their shuffle output at run time
and converts to a broadcast join only when it is small, keeping the sort-merge
join otherwise -- counting them up front would recompute their whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only after checking its size; otherwise a
    regular shuffle join that adaptive execution may still convert."""
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def expand_days(ranges: DataFrame, start_exclusive: str, end_inclusive: str, day: str = "day") -> DataFrame:
    """One row per calendar day d of each range, start_exclusive < d <= end_inclusive.

    Turns a date-range join into an equi-join on the day: a hash join (broadcast
    or shuffled on the day) instead of a nested loop that compares every row with
    every range. A range yields as many rows as it has days, so the expansion is
    bounded by the calendar, not by the data. Empty, reversed or NULL ranges
    yield no days, as they match no row in the range condition.
    """
    lo = F.date_add(F.col(start_exclusive), 1)
    hi = F.col(end_inclusive)
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    return ranges.select("*", F.explode(days).alias(day))
