"""Refetch plans, calibrated probabilities, peers and changed features against reference SQL and plain versions."""

import datetime as dt

import numpy as np
import pytest
from oracle import assert_same, run_sql
from table_paths import data_dir

from stockweave.operators import calibration, peers, refetch
from stockweave.operators.bars import current_bars
from stockweave.operators.features import build_features
from stockweave.plans import diagnostics as D


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (D.calibrate_probabilities, D.CALIBRATE_SQL, ["symbol", "date"]),
    (D.closest_peers, D.CLOSEST_PEERS_SQL, ["symbol", "rank"]),
])
def test_job_matches_reference_sql(spark, job, sql, key, folder):
    found = job(spark, data_dir(folder))
    assert found.count()
    assert_same(found, run_sql(data_dir(folder), sql), key=key, rel=1e-8, abs_=1e-8)


def test_open_days_form_the_longest_ranges(spark):
    day = dt.date
    watch = spark.createDataFrame([("A", day(2026, 12, 23), None), ("A", day(2026, 12, 23), None), ("B", day(2026, 12, 30), day(2026, 12, 30)),
                                   ("C", day(2027, 2, 1), None), ("", day(2026, 12, 1), None)], "symbol string, listed_on date, delisted_on date")
    held = spark.createDataFrame([("A", day(2026, 12, 29)), ("A", day(2026, 12, 29))], "symbol string, date date")
    asked = spark.createDataFrame([
        ("X,Y,,x", day(2026, 12, 1), day(2026, 12, 3), "error"), ("Y", day(2026, 12, 2), day(2026, 12, 2), "no_data"),
        ("X", day(2026, 12, 4), day(2026, 12, 5), "error"), ("X", day(2026, 12, 9), day(2026, 12, 8), "error"),
    ], "requested_tickers string, requested_from date, requested_to date, status string")
    found = refetch.plan_refetches(watch, held, asked, "2027-01-01").collect()
    # Christmas and the weekend do not interrupt a range of trading days.
    assert sorted((r.source, r.name, r.from_date.isoformat()[5:], r.to_date.isoformat()[5:], r.days) for r in found) == [
        ("bars", "A", "12-23", "12-28", 3), ("bars", "A", "12-30", "12-31", 2), ("bars", "B", "12-30", "12-30", 1),
        ("sentiment", "X", "12-01", "12-05", 5), ("sentiment", "Y", "12-01", "12-01", 1), ("sentiment", "Y", "12-03", "12-03", 1),
        ("sentiment", "x", "12-01", "12-03", 3)]


def test_curves_are_the_best_rising_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        rows = rng.integers(1, 5, 12)
        ups = rng.binomial(rows, np.linspace(0.2, 0.8, 12))
        steps = calibration.rising_steps(range(12), ups.tolist(), rows.tolist())
        value = [[v for start, v in steps if start <= i][-1] for i in range(12)]
        best = [max(min(ups[j:k + 1].sum() / rows[j:k + 1].sum() for k in range(i, 12)) for j in range(i + 1)) for i in range(12)]
        assert np.allclose(value, best) and np.isclose(np.dot(value, rows), ups.sum())
        assert all(a[1] < b[1] for a, b in zip(steps, steps[1:]))


def test_peers_over_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    common = rng.normal(0, 0.01, 60)
    close = {f"S{k:02}": 100 * np.cumprod(1 + common * (k % 5) + rng.normal(0, 0.01, 60)) for k in range(23)}
    close["S05"] = close["S04"]
    close["FLAT"] = np.full(60, 7.0)
    rows = [(s, dt.date(2026, 1, 1) + dt.timedelta(days=d), float(c)) for s, values in close.items() for d, c in enumerate(values)
            if (d + len(s) + ord(s[-1])) % 11]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", 6)
    found = peers.closest_peers(bars, top=4, min_days=40).toPandas()
    returns = peers.daily_returns(bars).toPandas().pivot(index="date", columns="symbol", values="return")
    expected = returns.corr(min_periods=40)
    assert "FLAT" not in set(found["symbol"]) | set(found["peer"]) and found.groupby("symbol").size().eq(4).all()
    for symbol, group in found.sort_values("rank").groupby("symbol"):
        best = expected[symbol].drop([symbol, "FLAT"]).dropna().sort_values(ascending=False)[:4]
        assert np.allclose(group["correlation"], best, atol=1e-9) and list(group["rank"]) == [1, 2, 3, 4]
        assert all(np.isclose(expected.loc[symbol, r.peer], r.correlation) for r in group.itertuples())
        assert (group["common_days"] == [returns[[symbol, p]].dropna().shape[0] for p in group["peer"]]).all()
    assert not peers.closest_peers(bars.limit(0)).count()
