"""Hand-worked cases: table writes, threshold ties, number texts and long payloads."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from stockweave.functions.columns import finite_number
from stockweave.operators.evaluation import roc_curve, youden_thresholds
from stockweave.sinks.tables import append_absent, ensure_table, replace_partitions, table_exists
from stockweave.sources.bar_payloads import FRAMES, decode_good_bars

DAY = 86_400_000


def test_repeated_appends_keep_earlier_days(spark, scratch):
    path = f"file://{scratch}/bars"
    rows = spark.createDataFrame([("A", dt.date(2026, 1, 1)), ("A", dt.date(2026, 1, 2))], "symbol string, date date")
    for day in (1, 2, 2):
        append_absent(rows.where(F.dayofmonth("date") == day), path, ["symbol", "date"], rows.schema, "date")
    ensure_table(spark, path, rows.schema)
    assert table_exists(spark, path) and spark.read.parquet(path).count() == 2


def test_rows_without_a_date_are_stored_once(spark, scratch):
    rows = spark.createDataFrame([("A", None)], "symbol string, date date")
    for _ in range(2):
        append_absent(rows, f"{scratch}/t", ["symbol", "date"], rows.schema, "date")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_partition_files_are_sorted_by_date(spark, scratch):
    rows = spark.range(4000).select(F.concat(F.lit("S"), F.col("id") % 40).alias("symbol"), (-F.col("id")).alias("date"))
    replace_partitions(rows, f"{scratch}/t", ["symbol"], ["date"])
    stored = [r.date for r in spark.read.parquet(f"{scratch}/t/symbol=S7").coalesce(1).collect()]
    assert len(stored) == 100 and stored == sorted(stored)


def test_threshold_ties_go_to_the_highest(spark):
    # J is 1/3 at 0.9 and again at 0.5.
    scored = spark.createDataFrame([("A", 0.9, 1), ("A", 0.7, -1), ("A", 0.5, 1), ("A", 0.3, -1), ("A", 0.2, -1), ("A", 0.1, 1)],
                                   "symbol string, prob_up double, actual int")
    assert youden_thresholds(roc_curve(scored)).first().threshold == 0.9


def test_only_numbers_are_read_as_numbers(spark):
    texts = spark.createDataFrame([(t,) for t in ("5d", "0x1p3", "1.5", "-2e-3", "")], "t string")
    assert [r[0] for r in texts.select(finite_number("t")).collect()] == [None, None, 1.5, -0.002, None]


def test_long_histories_align_by_day(spark):
    days = 5000
    price = json.dumps({c: {str(k * DAY): k for k in range(days)} for c in FRAMES["price"]})
    # Indicators are stamped five hours later on the same day.
    others = [json.dumps({c: {str(k * DAY + DAY // 5): k for k in range(days)} for c in FRAMES[f]}) for f in FRAMES if f != "price"]
    payloads = spark.createDataFrame([(1, "A", dt.datetime(2026, 1, 1), price, *others)],
                                     "payload_id long, symbol string, fetched_at timestamp, " + ", ".join(f"{f} string" for f in FRAMES))
    began = time.time()
    found = decode_good_bars(payloads).agg(F.count("*"), F.sum("ema")).first()
    assert found[0] == days and found[1] == days * (days - 1) / 2 and time.time() - began < 60
