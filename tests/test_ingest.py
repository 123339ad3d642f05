"""Payload decoding and loads: reference SQL, rerun safety and edge cases."""

import pytest
from table_paths import data_dir
from oracle import assert_same, run_sql

from stockweave.plans import ingest as G

CASES = [
    ("quarantine_bar_payloads", G.quarantine_bar_payloads, G.QUARANTINE_SQL, ["payload_id"]),
    ("decode_price_frames", G.decode_price_frames, G.DECODE_PRICE_SQL, ["payload_id", "date"]),
    ("decode_indicator_frames", G.decode_indicator_frames, G.DECODE_INDICATOR_SQL, ["payload_id", "field", "date"]),
    ("classify_sentiment_payloads", G.classify_sentiment_payloads, G.CLASSIFY_SENTIMENT_SQL, ["payload_id"]),
    ("flatten_sentiment_records", G.flatten_sentiment_records, G.FLATTEN_SENTIMENT_SQL,
     ["payload_id", "ticker", "position"]),
    ("ingest_sentiment_payloads", G.ingest_sentiment_payloads, G.INGEST_SENTIMENT_SQL, ["ticker", "date"]),
    ("unnest_macro_series", G.unnest_macro_series, G.UNNEST_MACRO_SQL, ["payload_id", "position"]),
    ("latest_macro_observation", G.latest_macro_observation, G.LATEST_MACRO_SQL, ["payload_id", "position"]),
    ("macro_wide_merge", G.macro_wide_merge, G.MACRO_WIDE_MERGE_SQL, None),
    ("macro_backfill", G.macro_backfill, G.MACRO_BACKFILL_SQL, ["date"]),
    ("ingest_macro_payloads", G.ingest_macro_payloads, G.INGEST_MACRO_SQL, None),
    ("daily_ingest_run", G.daily_ingest_run, G.DAILY_RUN_SQL, ["source"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), run_sql(d, sql), key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bar_backfill_rows_and_rerun(spark, scratch, folder):
    d = data_dir(folder)
    first = G.ingest_bar_payloads(spark, d, backfill=True, out_dir=scratch)
    loaded = first.drop("loaded_at")
    sql = G.BACKFILL_BARS_SQL
    assert_same(loaded, run_sql(d, sql), key=["symbol", "date"])
    again = G.ingest_bar_payloads(spark, d, backfill=True, out_dir=scratch)
    assert again.count() == 0
    table = spark.read.parquet(f"{scratch}/bars")
    assert table.count() == first.count()
    assert table.select("symbol", "date").distinct().count() == table.count()


def test_daily_run_is_rerun_safe(spark, scratch):
    d = data_dir("odd")
    a = {r["source"]: r for r in G.daily_ingest_run(spark, d, out_dir=scratch).collect()}
    assert set(a) == {"bars", "sentiment", "macro"}
    b = {r["source"]: r for r in G.daily_ingest_run(spark, d, out_dir=scratch).collect()}
    assert all(b[s]["rows_loaded"] == 0 for s in b)


def test_macro_fails_without_data(spark, scratch):
    d = data_dir("sf0.01")
    with pytest.raises(G.NoMacroData):
        G.ingest_macro_payloads(spark, d, run_date="2000-01-01", target=scratch + "/macro")
