"""Streaming loads: arbitrary file order and batching, restart from checkpoint,
and agreement with the batch jobs over the whole table."""

import datetime
import os

import pytest
from table_paths import data_dir
from oracle import assert_same
from pyspark.sql import functions as F

from stockweave import schemas
from stockweave.operators.model import load_models
from stockweave.plans import models as P
from stockweave.sources import tables
from stockweave.streaming.alerts import stream_signal_alerts
from stockweave.streaming.calls import recent_days, stream_weekly_calls


def land(spark, src_path, schema, landing, n_files, seed):
    """Split a stored table into ``n_files`` Parquet files in a random order of arrival."""
    df = spark.read.schema(schema).parquet(src_path)
    parts = df.withColumn("_f", (F.abs(F.xxhash64(*df.columns, F.lit(seed))) % n_files).cast("int"))
    order = list(range(n_files))
    order.reverse() if seed % 2 else None
    paths = []
    for i in order:
        p = os.path.join(landing, f"part-{len(paths):03d}")
        parts.filter(F.col("_f") == i).drop("_f").write.parquet(p)
        paths.append(p)
    return paths


def run_in_two_phases(spark, scratch, table, schema, job, folder="odd", n_files=6):
    d = data_dir(folder)
    staged = os.path.join(scratch, "staged")
    files = land(spark, f"{d}/{table}.parquet", schema, staged, n_files, seed=3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    half = len(files) // 2
    for p in files[:half]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    job(spark, landing + "/*/*.parquet", out, 1)
    for p in files[half:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    result = job(spark, landing + "/*/*.parquet", out, 2)
    before = result.toPandas()
    again = job(spark, landing + "/*/*.parquet", out, 1).toPandas()
    assert len(before) == len(again)
    return d, result


def test_a_corrected_bar_withdraws_its_alert_and_the_next_one(spark, scratch):
    def land_bar(day, rsi, loaded):
        row = {"symbol": "A", "date": datetime.date(2026, 1, day), "rsi": rsi, "loaded_at": datetime.datetime(2026, 2, loaded)}
        rows = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.BAR_HISTORY)], schemas.BAR_HISTORY)
        rows.write.mode("append").parquet(f"{scratch}/log")
        found = stream_signal_alerts(spark, f"{scratch}/log", f"{scratch}/out")
        return {(r.date.day, r.previous_value, r.value) for r in found.collect()}

    assert land_bar(5, 50.0, 1) == set()
    assert land_bar(7, 80.0, 1) == {(7, 0, 1)}
    assert land_bar(6, 80.0, 2) == {(6, 0, 1)}
    assert land_bar(6, 20.0, 3) == {(6, 0, -1), (7, -1, 1)}
    assert land_bar(6, 90.0, 1) == {(6, 0, -1), (7, -1, 1)}
    assert land_bar(7, 10.0, 4) == {(6, 0, -1)}
    assert land_bar(6, None, 5) == {(7, 0, -1)}


def test_calls_follow_both_streams_in_any_order(spark, scratch):
    d = data_dir("odd")
    P.train_direction_models(spark, d, target=f"{scratch}/models")
    bars = land(spark, f"{d}/bar_history.parquet", schemas.BAR_HISTORY, f"{scratch}/staged/bars", 3, seed=3)
    news = land(spark, f"{d}/news_sentiment.parquet", schemas.NEWS_SENTIMENT, f"{scratch}/staged/news", 2, seed=2)
    watchlist = tables.watchlist(spark, d).select("symbol").union(spark.createDataFrame([("NEW",)], "symbol string"))

    def run(*arrived):
        for path in arrived:
            target = path.replace("/staged/", "/landed/")
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.rename(path, target)
        found = stream_weekly_calls(spark, f"{scratch}/landed/bars/*/*.parquet", f"{scratch}/landed/news/*/*.parquet",
                                    load_models(spark, f"{scratch}/models"), watchlist, "2027-01-01", f"{scratch}/out")
        return found.toPandas().sort_values("symbol", ignore_index=True)

    assert (run()["predicted_weekly_direction"] == -1).all()
    assert (run(*news)["scored_rows"] == 0).all()
    run(bars[2])
    last = run(*bars[:2])
    assert last.equals(run())
    expected = P.forecast_from_stored_models(spark, d, f"{scratch}/models").toPandas()
    assert_same(spark.createDataFrame(last[last["symbol"] != "NEW"]).replace(float("nan"), None), expected, key=["symbol"])
    assert last.set_index("symbol").loc["NEW", ["scored_rows", "predicted_weekly_direction"]].tolist() == [0, -1]


def test_old_sentiment_reaches_the_days_that_scores_rest_on(spark):
    day = datetime.date(2026, 1, 1)
    days = spark.range(60).select(F.lit("A").alias("symbol"), F.date_add(F.lit(day), F.col("id").cast("int")).alias("date"))
    sentiment = spark.createDataFrame([("A", day + datetime.timedelta(n), score, 2) for n, score in ((3, 0.5), (40, None), (58, -0.25), (70, 0.9))],
                                      "symbol string, date date, sentiment_score double, news_count long")
    found = sorted((r.date - day).days for r in recent_days(days, sentiment).collect())
    assert found == list(range(24, 60))
    scores = {(r.date - day).days: (r.sentiment_score, r.news_count) for r in recent_days(days, sentiment).collect()}
    assert [scores[n] for n in (24, 40, 57, 58, 59)] == [(0.5, None), (0.5, 2), (0.5, None), (-0.25, 2), (-0.25, None)]
