"""Landed monthly macro responses: one payload per series per fetch.

A body is ``{"name", "interval", "unit", "data": [{"date", "value"}, ...]}``
with the newest first and every value as text; ``"."`` marks a missing value
and dates may be junk. Notice objects carry no ``data`` list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions.columns import number_or_null, strict_iso_date
from stockweave.schemas import MACRO_COLUMNS

#: Vendor series codes and the stored macro column each one fills.
SERIES_COLUMNS = {
    "CPI": "consumer_price_index",
    "UNEMPLOYMENT": "unemployment_rate",
    "FEDERAL_FUNDS_RATE": "federal_funds_rate",
}


def column_of(indicator) -> F.Column:
    m = F.create_map(*[x for k, v in SERIES_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(indicator) if isinstance(indicator, str) else indicator)


def unnest(payloads: DataFrame) -> DataFrame:
    """One row per element of each body's ``data`` list, with parsed date and value."""
    v = F.try_parse_json(F.col("body"))
    data = F.try_variant_get(v, "$.data", "array<variant>")
    rows = payloads.select("payload_id", "indicator", "fetched_at",
                           F.posexplode(data).alias("position", "_e"))
    raw_date = F.try_variant_get(F.col("_e"), "$.date", "string")
    raw_value = F.try_variant_get(F.col("_e"), "$.value", "string")
    return rows.select("payload_id", "indicator", "fetched_at", column_of("indicator").alias("column"),
                       F.col("position").cast("int").alias("position"), strict_iso_date(raw_date).alias("date"),
                       raw_value.alias("raw_value"), number_or_null(raw_value).alias("value"))


def latest_observations(observations: DataFrame) -> DataFrame:
    """Rows at the newest valid date of their payload (ties kept). Selection comes
    before coercion, so a newest '.' gives a NULL value rather than an older number."""
    dated = observations.filter(F.col("date").isNotNull())
    newest = F.max("date").over(Window.partitionBy("payload_id"))
    return dated.withColumn("_newest", newest).filter(F.col("date") == F.col("_newest")).drop("_newest")


def latest_payload_per_series(payloads: DataFrame) -> DataFrame:
    """Each indicator's payload with the greatest fetched_at (then payload_id)."""
    w = Window.partitionBy("indicator").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return payloads.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def wide_merge(latest: DataFrame, keys: tuple[str, ...] = ("date",)) -> DataFrame:
    """Full outer join of the series on date (and further ``keys``): one row per combination of
    observations sharing a date; a series absent on a date leaves its column NULL."""
    out = None
    for code, name in SERIES_COLUMNS.items():
        part = latest.filter(F.col("indicator") == code).select(*keys, F.col("value").alias(name))
        out = part if out is None else out.join(part, list(keys), "full")
    return out.select(*keys, *MACRO_COLUMNS)


def backfill(observations: DataFrame) -> DataFrame:
    """One row per reported date; each series' value from the latest-fetched payload
    reporting that date (last position within it); ``sources`` counts reporting series."""
    dated = observations.filter(F.col("date").isNotNull() & F.col("column").isNotNull())
    best = dated.groupBy("column", "date").agg(
        F.max(F.struct("fetched_at", "payload_id", "position", "value")).alias("b"))
    return best.groupBy("date").agg(
        *[F.max(F.when(F.col("column") == c, F.col("b.value"))).alias(c) for c in MACRO_COLUMNS],
        F.count(F.lit(1)).cast("int").alias("sources"))
