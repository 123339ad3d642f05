"""Hand-worked edge cases on small frames built by the tests.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockweave import schemas
from stockweave.functions.columns import strip_exchange, week_after
from stockweave.operators import evaluation as E
from stockweave.operators import features as FT
from stockweave.operators import model as MD
from stockweave.operators import quality as Q
from stockweave.operators.bars import current_bars
from stockweave.operators.calls import weekly_vote
from stockweave.sources import bar_payloads as BP
from stockweave.sources import macro_payloads as MP

D0 = dt.date(2025, 1, 6)


def bars(spark, closes, symbol="AAA", **cols):
    """Current-bar rows on consecutive days with the given closes; other columns NULL unless given."""
    rows = []
    for i, c in enumerate(closes):
        r = {k: None for k in schemas.BAR_VALUES}
        c = float(c)
        r.update(open=c, high=c, low=c, close=c)
        for k, vals in cols.items():
            r[k] = None if vals[i] is None else float(vals[i])
        rows.append({"symbol": symbol, "date": D0 + dt.timedelta(days=i), **r,
                     "loaded_at": dt.datetime(2025, 1, 1), "versions": 1})
    schema = schemas.T.StructType(schemas.BAR_HISTORY.fields + [schemas.T.StructField("versions", schemas.T.LongType())])
    return spark.createDataFrame(rows, schema)


def no_sentiment(spark):
    return spark.createDataFrame([], "symbol string, date date, sentiment_score double, news_count long, rows long")


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_price_direction_moving_average_and_trend(spark):
    f = FT.build_features(bars(spark, [10.0, 11, 11, 9]), no_sentiment(spark))
    assert col(f, "price_direction") == [-1, 1, 1, -1]
    f = FT.build_features(bars(spark, [10.0, 11, 12]), no_sentiment(spark))
    assert col(f, "moving_avg_7_day") == [10, 10.5, 11]
    f = FT.build_features(bars(spark, [1.0, 2, 3, 0, 5]), no_sentiment(spark))
    assert col(f, "trend_3_day") == [-1, -1, -1, 1, -1]


def test_sentiment_fill(spark):
    b = bars(spark, [1.0, 2, 3, 4, 5])
    news = spark.createDataFrame(
        [("AAA.US", D0 + dt.timedelta(days=i), 3, s) for i, s in enumerate([None, "0.5", "", "None", "-0.2"])
         if s is not None],
        "ticker string, date date, news_count long, sentiment_score string")
    from stockweave.operators.sentiment import daily_sentiment_by_symbol
    f = FT.build_features(b, daily_sentiment_by_symbol(news))
    assert col(f, "sentiment_score") == [0, 0.5, 0.5, 0.5, -0.2]
    assert col(f, "news_count") == [0, 3, 3, 3, 3]


def test_crossover_band_and_rsi_signals(spark):
    b = bars(spark, [1.0] * 5, ema=[1.0, 2, 3, 2, 1], sma=[2.0] * 5,
             rsi=[70, 70.01, 30, 29.99, None],
             lower_band=[1.0, 0.5, 0.5, 0.5, 0.5], upper_band=[1.0, 2, 2, 2, 2], middle_band=[1.0, 1, 1, 1, 1])
    s = FT.rule_signals(b)
    assert col(s, "ma_crossover") == [0, 0, 1, 0, -1]
    assert col(s, "rsi_signal") == [0, 1, 0, -1, 0]
    assert col(s, "band_position")[0] is None
    assert col(s, "band_position")[1] == 0.0


def test_strip_exchange_and_week(spark):
    df = spark.createDataFrame([("BUS.US",), ("AB.US.US",), ("bus.us",)], "t string")
    assert [r[0] for r in df.select(strip_exchange("t")).collect()] == ["BUS", "AB", "bus.us"]
    days = spark.createDataFrame([(dt.date(2025, 3, 2),), (dt.date(2025, 3, 3),)], "d date")
    start, end = week_after(F.col("d"))
    got = [(r[0].isoformat(), r[1].isoformat()) for r in days.select(start, end).orderBy(F.col("d")).collect()]
    assert got == [("2025-03-03", "2025-03-07"), ("2025-03-10", "2025-03-14")]


def test_temporal_split_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 30),), (dt.date(2025, 1, 31),), (dt.date(2025, 2, 28),),
                                (dt.date(2025, 3, 1),)], "date date")
    assert [r[0] for r in df.select(MD.split_label()).collect()] == ["train", "eval", "eval", "unused"]


def _macro(spark, rows):
    return spark.createDataFrame(rows, schemas.MACRO_PAYLOADS)


def test_latest_observation_selected_before_coercion(spark):
    body = ('{"data": [{"date": "2025-02-01", "value": "."}, {"date": "2025-01-01", "value": "4.1"},'
            ' {"date": "junk", "value": "9"}]}')
    obs = MP.latest_observations(MP.unnest(_macro(spark, [(1, "CPI", dt.datetime(2025, 3, 1), body)]))).collect()
    assert [(r["date"], r["value"]) for r in obs] == [(dt.date(2025, 2, 1), None)]


def test_wide_merge_keeps_sparse_rows(spark):
    cpi = '{"data": [{"date": "2025-02-01", "value": "300"}]}'
    unemp = '{"data": [{"date": "2025-03-01", "value": "4.0"}]}'
    p = _macro(spark, [(1, "CPI", dt.datetime(2025, 4, 1), cpi), (2, "UNEMPLOYMENT", dt.datetime(2025, 4, 1), unemp)])
    from stockweave.plans.ingest import macro_wide
    rows = sorted(macro_wide(p).collect(), key=lambda r: r["date"])
    assert [(r["date"].isoformat(), r["consumer_price_index"], r["unemployment_rate"]) for r in rows] == [
        ("2025-02-01", 300.0, None), ("2025-03-01", None, 4.0)]


def test_panel_fans_out_and_macro_needs_exact_date(spark):
    b = bars(spark, [10.0, 11.0])
    news = spark.createDataFrame([("AAA.US", D0, 1, "0.1"), ("AAA.US", D0, 2, "0.2")],
                                 "ticker string, date date, news_count long, sentiment_score string")
    macro = spark.createDataFrame([(D0 - dt.timedelta(days=2), 1.0, 2.0, 3.0)], schemas.MACRO_INDICATORS)
    panel = FT.build_panel(b, news, macro)
    assert panel.filter(F.col("date") == D0).count() == 2
    assert panel.filter(F.col("consumer_price_index").isNotNull()).count() == 0


def test_majority_vote(spark):
    scored = spark.createDataFrame(
        [("A", D0 + dt.timedelta(days=i), p) for i, p in enumerate([1, 1, -1])]
        + [("B", D0 + dt.timedelta(days=i), p) for i, p in enumerate([1, -1])],
        "symbol string, date date, predicted long")
    symbols = spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string")
    got = {r["symbol"]: r["predicted_weekly_direction"] for r in weekly_vote(scored, symbols, "2025-03-05").collect()}
    assert got == {"A": 1, "B": -1, "C": -1}


def test_class_weights(spark):
    train = spark.createDataFrame([("A", 1), ("A", 1), ("A", 1), ("A", -1)], "symbol string, price_direction long")
    got = {r["price_direction"]: r["weight"] for r in MD.class_weights(train).collect()}
    assert got[1] == pytest.approx(2 / 3) and got[-1] == pytest.approx(2.0)


def test_current_bars_tie_rule_and_versions(spark):
    t = dt.datetime(2025, 1, 2, 8)
    rows = [("A", D0, 1.0, 1.0, 1.0, 10.0, 5) + (None,) * 12 + (t,),
            ("A", D0, 1.0, 1.0, 1.0, 12.0, None) + (None,) * 12 + (t,),
            ("A", D0, 1.0, 1.0, 1.0, 12.0, None) + (None,) * 12 + (t,),
            ("A", D0, 1.0, 1.0, 1.0, 9.0, 7) + (None,) * 12 + (t - dt.timedelta(days=1),)]
    log = spark.createDataFrame(rows, schemas.BAR_HISTORY)
    r = current_bars(log).collect()[0]
    assert r["close"] == 12.0 and r["volume"] is None and r["versions"] == 3


def test_payload_quarantine_reasons(spark):
    ok = {f: "{" + ", ".join(f'"{c}": {{"1735776000000": 1.0}}' for c in BP.FRAMES[f]) + "}" for f in BP.FIELDS}
    # Made-up payloads with deliberately broken fields.
    bad_json = dict(ok, rsi='{"RSI": {"1735776000000": 1.')
    notice = dict(ok, macd='{"Information": "limit"}')
    missing = dict(ok, price=None)
    rows = [(i, "A", dt.datetime(2025, 1, 3)) + tuple(p[f] for f in BP.FIELDS)
            for i, p in enumerate([ok, bad_json, notice, missing])]
    df = spark.createDataFrame(rows, schemas.BAR_PAYLOADS)
    got = {r["payload_id"]: (r["field"], r["reason"]) for r in BP.quarantine(df).collect()}
    assert got == {1: ("rsi", "unparseable"), 2: ("macd", "no_frame"), 3: ("price", "missing")}
    good = BP.decode_good_bars(df).collect()
    assert len(good) == 1 and good[0]["date"] == dt.date(2025, 1, 2) and good[0]["volume"] == 1


def test_trading_day_gaps_skip_weekends_and_holidays(spark):
    days = [dt.date(2025, 7, 1), dt.date(2025, 7, 7), dt.date(2025, 7, 9)]
    rows = [("A", d) + (1.0,) * 4 + (1,) + (None,) * 12 + (dt.datetime(2025, 7, 10),) for d in days]
    log = spark.createDataFrame(rows, schemas.BAR_HISTORY)
    got = [(r["missing_date"].isoformat(), r["gap_days"]) for r in Q.trading_day_gaps(log).orderBy("missing_date").collect()]
    assert got == [("2025-07-02", 2), ("2025-07-03", 2), ("2025-07-08", 1)]


def test_auc_ties_count_half(spark):
    s = spark.createDataFrame([("A", 1, 0.5), ("A", -1, 0.5), ("A", 1, 0.9), ("A", -1, 0.1)],
                              "symbol string, actual long, prob_up double")
    assert E.roc_auc(s, ["symbol"]).collect()[0]["roc_auc"] == pytest.approx((1 + 1 + 0.5 + 1) / 4)


def test_macro_asof_carries_forward(spark):
    from stockweave.operators.macro import macro_asof
    macro = spark.createDataFrame([
        (dt.date(2025, 1, 1), 100.0, None, 1.0),
        (dt.date(2025, 1, 15), 101.0, None, None),
        (dt.date(2025, 3, 1), 103.0, 4.0, None),
        (dt.date(2025, 3, 1), None, 4.1, None),
    ], schemas.MACRO_INDICATORS)
    bars = spark.createDataFrame([("A", dt.date(2024, 12, 31)), ("A", dt.date(2025, 1, 10)),
                                  ("A", dt.date(2025, 2, 3)), ("A", dt.date(2025, 3, 3)),
                                  ("A", dt.date(2025, 6, 2))], "symbol string, date date")
    got = {r["date"].isoformat(): (r["consumer_price_index"], r["unemployment_rate"], r["federal_funds_rate"])
           for r in macro_asof(bars, macro).collect()}
    assert got == {"2024-12-31": (None, None, None), "2025-01-10": (100.0, None, 1.0),
                   "2025-02-03": (101.0, None, 1.0), "2025-03-03": (103.0, 4.1, 1.0),
                   "2025-06-02": (103.0, 4.1, 1.0)}
