"""Decoding of landed bar payloads.

A payload holds one fetch of one symbol: eight JSON texts, each a
column-oriented frame ``{column: {epoch-millis: value}}``. Each text is parsed
once into a VARIANT on the executors; frame columns are then read as
``map<string,double>``. Nothing is parsed on the driver or in Python.

A field is usable when it is present, is valid JSON, and is an object that
holds every frame column of that field as an object. A payload is *good* when
all eight fields are usable; other payloads are quarantined with the first
failing field and the reason.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.functions.columns import date_of_epoch_millis

#: Vendor frame columns of each payload field and the stored column they map to,
#: in the order fields are checked.
FRAMES = {
    "price": {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close", "5. volume": "volume"},
    "rsi": {"RSI": "rsi"},
    "macd": {"MACD": "macd", "MACD_Signal": "macd_signal", "MACD_Hist": "macd_histogram"},
    "stoch": {"SlowK": "stochastic_k", "SlowD": "stochastic_d"},
    "atr": {"ATR": "atr"},
    "bbands": {"Real Lower Band": "lower_band", "Real Middle Band": "middle_band", "Real Upper Band": "upper_band"},
    "sma": {"SMA": "sma"},
    "ema": {"EMA": "ema"},
}
FIELDS = list(FRAMES)
INDICATOR_FIELDS = [f for f in FIELDS if f != "price"]


def _path(column: str) -> str:
    return "$['" + column.replace("'", "\\'") + "']"


def frame_column(variant: Column, column: str) -> Column:
    """One frame column as map<epoch-millis text, double>, NULL unless it is an object."""
    return F.try_variant_get(variant, _path(column), "map<string,double>")


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows with each field parsed: ``<field>_v`` (variant) and, per frame
    column, ``<field>__<stored name>`` (map), plus ``<field>_ok``."""
    cols = [F.col(c) for c in ["payload_id", "symbol", "fetched_at"]]
    for f in FIELDS:
        cols.append(F.try_parse_json(F.col(f)).alias(f"{f}_v"))
    out = payloads.select(*cols, *[F.col(f).isNull().alias(f"{f}_missing") for f in FIELDS])
    maps = {}
    for f, columns in FRAMES.items():
        for vendor, name in columns.items():
            maps[f"{f}__{name}"] = frame_column(F.col(f"{f}_v"), vendor)
    out = out.withColumns(maps)
    oks = {}
    for f, columns in FRAMES.items():
        ok = F.lit(True)
        for name in columns.values():
            ok = ok & F.col(f"{f}__{name}").isNotNull()
        oks[f"{f}_ok"] = ok
    return out.withColumns(oks)


def _reason(f: str) -> Column:
    return (F.when(F.col(f"{f}_missing"), F.lit("missing"))
            .when(F.col(f"{f}_v").isNull(), F.lit("unparseable"))
            .when(~F.col(f"{f}_ok"), F.lit("no_frame")))


def quarantine(payloads: DataFrame) -> DataFrame:
    """(payload_id, symbol, fetched_at, field, reason) for every payload that is not good."""
    p = parsed(payloads)
    field = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for f in reversed(FIELDS):
        bad = _reason(f)
        field = F.when(bad.isNotNull(), F.lit(f)).otherwise(field)
        reason = F.when(bad.isNotNull(), bad).otherwise(reason)
    return (p.select("payload_id", "symbol", "fetched_at", field.alias("field"), reason.alias("reason"))
            .filter(F.col("field").isNotNull()))


def _last_of_each_day(rows: Column) -> Column:
    """Of sorted rows with a ``day``, the last one of every day."""
    following = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    kept = F.zip_with(rows, following, lambda row, after: F.when(after.isNull() | ~row["day"].eqNullSafe(after["day"]), row))
    return F.filter(kept, lambda row: row.isNotNull())


def _days(payloads: DataFrame, fields: list[str], usable: Column) -> DataFrame:
    """One row per usable payload and day (in UTC) of any of its frames, with a struct (day, here, value) per stored column.

    The frames are aligned inside their row, without a shuffle: every column gets a blank entry
    for each day that any column has, is sorted, and keeps the last entry of each day. All
    columns then hold the same days in the same order. The work grows with the days that a
    payload spans, not with their square.
    """
    names = {name: f"{f}__{name}" for f in fields for name in FRAMES[f].values()}

    def entry(day: Column, here: bool, value: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(here).alias("here"), value.alias("value"))

    rows = parsed(payloads).filter(usable).select("payload_id", "symbol", "fetched_at", *(
        F.transform(F.map_entries(column), lambda e: entry(date_of_epoch_millis(e["key"]), True, e["value"])).alias(name)
        for name, column in names.items()))
    days = F.array_distinct(F.flatten(F.array(*(F.col(f"{name}.day") for name in names))))
    rows = rows.withColumn("blanks", F.transform(days, lambda day: entry(day, False, F.lit(None).cast("double"))))
    aligned = rows.select("payload_id", "symbol", "fetched_at", *(F.sort_array(F.concat(name, "blanks")).alias(name) for name in names))
    return aligned.select("payload_id", "symbol", "fetched_at", F.inline(F.arrays_zip(
        *(_last_of_each_day(F.col(name)).alias(name) for name in names))))


def _values(fields: list[str]) -> list[Column]:
    names = [name for f in fields for name in FRAMES[f].values()]
    return [F.col(f"{name}.value").cast("long" if name == "volume" else "double").alias(name) for name in names]


def decode_price_frames(payloads: DataFrame) -> DataFrame:
    """One row per payload with a usable price field and day in any price column."""
    return _days(payloads, ["price"], F.col("price_ok")).select("payload_id", "symbol", F.col("open.day").alias("date"), *_values(["price"]))


def decode_indicator_frames(payloads: DataFrame) -> DataFrame:
    """Long rows (payload_id, symbol, frame, field, date, value) of every usable indicator frame."""
    p = parsed(payloads)
    entries = []
    for f in INDICATOR_FIELDS:
        for name in FRAMES[f].values():
            entries.append(F.when(F.col(f"{f}_ok"), F.struct(
                F.lit(f).alias("frame"), F.lit(name).alias("field"), F.col(f"{f}__{name}").alias("m"))))
    s = p.select("payload_id", "symbol", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    kv = s.select("payload_id", "symbol", "e.frame", "e.field", F.explode("e.m").alias("_key", "value"))
    return kv.select("payload_id", "symbol", "frame", "field", date_of_epoch_millis("_key").alias("date"), "value")


def _good() -> Column:
    return reduce(and_, (F.col(f"{f}_ok") for f in FIELDS))


def latest_good_payloads(payloads: DataFrame) -> DataFrame:
    """Each symbol's good payload with the latest fetch, then the highest id."""
    latest = parsed(payloads).where(_good()).groupBy("symbol").agg(F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))
    return payloads.join(latest.select("payload_id"), "payload_id", "left_semi")


def decode_good_bars(payloads: DataFrame, priced: bool = False) -> DataFrame:
    """Aligned rows of good payloads: days (in UTC) present in the price frame and in every
    indicator frame, with all 17 values (JSON null -> NULL).

    With ``priced``, the price frame alone decides, and indicators that lack the day are NULL.
    """
    held = [reduce(or_, (F.col(f"{name}.here") for name in FRAMES[f].values())) for f in (["price"] if priced else FIELDS)]
    return _days(payloads, FIELDS, _good()).where(reduce(and_, held)).select(
        "payload_id", "symbol", "fetched_at", F.col("open.day").alias("date"), *_values(FIELDS))
