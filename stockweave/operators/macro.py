"""Macro series attached to bars as of each bar's date.

Exact-date joins leave most trading days without macro values, because the
series are monthly and lag. ``macro_asof`` gives every bar, per series, the
latest observation dated on or before the bar (and that observation's date).

Plan: the stored macro table is reduced to one value per (series, date) and
expanded into a small dense table keyed by (series, month) that holds the
month's observations plus the value carried in from earlier months. Bars join
it on their month -- an equi-join with a broadcast, size-checked side -- and
array functions pick the latest observation not after the bar's date. No range
or cross join is needed, and bars are never sorted or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.joins import join_small
from stockweave.schemas import MACRO_COLUMNS


def observations(macro: DataFrame) -> DataFrame:
    """(series, date, value) from the wide stored table: non-NULL values only. The table
    carries no load order, so when sparse rows disagree on a date the greatest value is used."""
    parts = [macro.filter(F.col(c).isNotNull()).groupBy("date").agg(F.max(c).alias("value"))
             .withColumn("series", F.lit(c)) for c in MACRO_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("date").isNotNull())


def month_table(obs: DataFrame, last_month) -> DataFrame:
    """Dense (series, month) rows from each series' first month to ``last_month`` with the
    month's observations (sorted) and the latest observation of any earlier month."""
    span = obs.groupBy("series").agg(F.trunc(F.min("date"), "month").alias("_lo"))
    months = span.select("series", F.explode(F.sequence(
        "_lo", F.greatest("_lo", F.lit(last_month).cast("date")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    in_month = obs.groupBy("series", F.trunc("date", "month").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("obs"))
    dense = months.join(in_month, ["series", "month"], "left")
    before = Window.partitionBy("series").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last(F.element_at("obs", -1), ignorenulls=True).over(before)
    return dense.withColumn("carry", carry)


def macro_asof(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """Add, per series, the latest value on or before each bar's date and its observation date."""
    obs = observations(macro)
    last_bar = bars.agg(F.max("date")).first()[0]
    table = month_table(obs, last_bar)
    wide = table.groupBy("month").pivot("series", MACRO_COLUMNS).agg(
        F.first(F.struct("obs", "carry")))
    out = join_small(bars.withColumn("_month", F.trunc("date", "month")),
                     wide.withColumnRenamed("month", "_month"), "_month", "left")
    picked = {}
    for c in MACRO_COLUMNS:
        same_month = F.filter(F.col(f"{c}.obs"), lambda o: o["date"] <= F.col("date"))
        best = F.coalesce(F.element_at(same_month, -1), F.col(f"{c}.carry"))
        picked[c] = best
    cols = [F.col(c) for c in bars.columns]
    for c in MACRO_COLUMNS:
        cols += [picked[c]["value"].alias(c), picked[c]["date"].alias(f"{c}_date")]
    return out.select(*cols)
