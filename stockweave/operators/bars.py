"""Current-version bars from the append log.

The bar log has no key: the same (symbol, date) arrives again unchanged,
later with a corrected close or volume, and retried inserts repeat whole
rows. ``current_bars`` keeps one row per (symbol, date).

Plan shape: two pre-aggregated exchanges. Exact repeats are removed by a
distinct over all columns, partially aggregated on the map side and shuffled
by all columns, which spreads even a single hot (symbol, date) over many
tasks. The per-key winner and version count are then partially aggregated
per task before the exchange on (symbol, date), so each task ships at most one
partial row per key however many times the key was re-delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.schemas import BAR_COLUMNS, BAR_VALUES, PRICES

#: Order in which competing versions of one (symbol, date) are ranked, greatest
#: first: load time, then close, then volume, then the remaining values (NULL lowest).
WINNER_ORDER = ["loaded_at", "close", "volume"] + [c for c in BAR_VALUES if c not in ("close", "volume")]


def current_bars(log: DataFrame) -> DataFrame:
    """One row per (symbol, date): the latest loaded version, plus ``versions``.

    ``versions`` counts distinct rows over all columns. The result does not
    depend on row order or partitioning of the log.
    """
    distinct = log.select(*BAR_COLUMNS).dropDuplicates()
    best = F.max(F.struct(*WINNER_ORDER)).alias("best")
    grouped = distinct.groupBy("symbol", "date").agg(best, F.count(F.lit(1)).alias("versions"))
    return grouped.select("symbol", "date", *[F.col(f"best.{c}").alias(c) for c in BAR_VALUES],
                          F.col("best.loaded_at").alias("loaded_at"), "versions")


def price_series(current: DataFrame) -> DataFrame:
    """Rows usable for indicators: all four prices present. Adds ``rn``, the 1-based row
    number within the symbol by date."""
    ok = current
    for c in PRICES:
        ok = ok.filter(F.col(c).isNotNull())
    w = Window.partitionBy("symbol").orderBy("date")
    return ok.withColumn("rn", F.row_number().over(w))


def union_symbols(tables: dict[str, DataFrame]) -> DataFrame:
    """One long table from per-symbol tables ``{symbol: df}``, each tagged with its symbol."""
    out = None
    for symbol, df in tables.items():
        tagged = df.withColumn("symbol", F.lit(symbol))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
