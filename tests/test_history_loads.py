"""Whole histories and missed runs, against plain recomputations and day-by-day loads."""

import datetime as dt
import json
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from table_paths import data_dir

from stockweave import schemas
from stockweave.plans import ingest as G
from stockweave.sources import bar_payloads as BP
from stockweave.sources import tables as src


def plain_histories(folder):
    """(symbol, date) -> values of the good payloads, later fetches first."""
    found = {}
    payloads = pd.read_parquet(f"{folder}/history_payloads.parquet").sort_values(["fetched_at", "payload_id"], ascending=False)
    for row in payloads.to_dict("records"):
        columns = {}
        for field, names in BP.FRAMES.items():
            try:
                frame = json.loads(row[field])
                columns.update({name: frame[vendor] for vendor, name in names.items()})
            except (TypeError, ValueError, KeyError):
                columns = None
                break
        if columns is None:
            continue
        for day in set.intersection(*(set().union(*(columns[n] for n in names.values())) for names in BP.FRAMES.values())):
            date = dt.datetime.fromtimestamp(int(day) / 1000, dt.UTC).date()
            found.setdefault((row["symbol"], date), tuple(columns[name].get(day) for name in schemas.BAR_VALUES))
    return found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_histories_fill_only_what_is_missing(spark, scratch, folder):
    folder = data_dir(folder)
    stored = {tuple(r) for r in src.bar_history(spark, folder).select("symbol", "date").distinct().collect()}
    expected = {key: values for key, values in plain_histories(folder).items() if key not in stored}
    added = G.load_full_histories(spark, folder, scratch)
    assert {(r.symbol, r.date): tuple(r[2:-1]) for r in added.collect()} == expected and expected
    assert G.load_full_histories(spark, folder, scratch).count() == 0
    report = spark.read.parquet(f"{scratch}/bar_load_report")
    assert report.where("rows_loaded > 0").count() == 0 and report.agg(F.sum("rows_found")).first()[0] > len(expected)


def test_long_histories_take_time_in_proportion_to_their_days(spark):
    # Made-up frames with a value for every day.
    def payload(days):
        frames = [json.dumps({vendor: {str(86_400_000 * k): float(k) for k in range(days)} for vendor in names})
                  for names in BP.FRAMES.values()]
        return spark.createDataFrame([(1, "A", dt.datetime(2027, 1, 2), *frames)], schemas.BAR_PAYLOADS)

    def seconds(days):
        rows, start = payload(days), time.perf_counter()
        assert BP.decode_good_bars(rows).agg(F.sum("ema"), F.count("*")).first() == (days * (days - 1) / 2, days)
        return time.perf_counter() - start

    seconds(2_000)
    assert seconds(32_000) < 40 * seconds(4_000)


def test_frames_out_of_order_and_with_gaps_are_aligned(spark):
    day, frames = 86_400_000, []
    for k, names in enumerate(BP.FRAMES.values()):
        days = [3, 1, 2, 0][k % 3:] + ([9] if k == 2 else [])
        frames.append(json.dumps({vendor: {str(day * d): None if d == 2 else d + k / 10 for d in days} for vendor in names}))
    rows = BP.decode_good_bars(spark.createDataFrame([(1, "A", dt.datetime(2027, 1, 2), *frames)], schemas.BAR_PAYLOADS))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {r.date.isoformat(): (r.close, r.volume, r.rsi, r.ema) for r in rows.collect()} == {
        "1970-01-01": (0.0, 0, 0.1, 0.7), "1970-01-03": (None, None, None, None)}
