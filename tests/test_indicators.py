"""Indicators: reference SQL, hand-worked examples and properties."""

import numpy as np
import pytest
from table_paths import data_dir
from oracle import assert_same, run_sql

from stockweave.operators import indicators as I
from stockweave.plans import indicators as P

CASES = [
    ("sma_50", P.sma_50, P.SMA_50_SQL),
    ("bollinger_20", P.bollinger_20, P.BOLLINGER_20_SQL),
    ("stochastic_5_3_3", P.stochastic_5_3_3, P.STOCHASTIC_SQL),
    ("ema_50", P.ema_50, P.EMA_50_SQL),
    ("rsi_14", P.rsi_14, P.RSI_14_SQL),
    ("atr_14", P.atr_14, P.ATR_14_SQL),
    ("macd_12_26_9", P.macd_12_26_9, P.MACD_SQL),
    ("indicators_from_bars", P.indicators_from_bars, P.INDICATORS_FROM_BARS_SQL),
    ("vendor_indicator_drift", P.vendor_indicator_drift, P.VENDOR_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    key = ["symbol", "indicator"] if name == "vendor_indicator_drift" else ["symbol", "date"]
    assert_same(job(spark, d), run_sql(d, sql), key=key, rel=1e-8, abs_=1e-8)


def test_ema_example():
    out = I.ema_array(np.array([1.0, 2, 3, 6, 2]), 3)
    assert np.isnan(out[:2]).all()
    assert np.allclose(out[2:], [2, 4, 3])


def test_rsi_example():
    out = I.rsi_array(np.array([10.0, 11, 10, 12]), 2)
    assert np.isnan(out[:2]).all()
    assert np.allclose(out[2:], [50, 83.333333], atol=1e-6)


def test_oscillators_stay_in_range(spark):
    d = data_dir("sf0.001")
    pdf = P.indicators_from_bars(spark, d).toPandas()
    for c in ["rsi", "stochastic_k", "stochastic_d"]:
        v = pdf[c].dropna()
        assert ((v >= -1e-9) & (v <= 100 + 1e-9)).all(), c
    assert (pdf["atr"].dropna() >= 0).all()


def test_future_rows_do_not_change_past_values():
    rng = np.random.default_rng(7)
    close = 100 + np.cumsum(rng.normal(size=300))
    full = I.rsi_array(close)
    head = I.rsi_array(close[:200])
    assert np.allclose(full[:200], head, equal_nan=True)
