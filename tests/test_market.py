"""Current bars, panel, features and the reports built on them, against reference SQL."""

import pytest
from table_paths import data_dir
from oracle import assert_same, run_sql

from stockweave.plans import market as M

CASES = [
    ("current_bars", M.current_bars, M.CURRENT_BARS_SQL, ["symbol", "date"]),
    ("daily_sentiment", M.daily_sentiment, M.DAILY_SENTIMENT_SQL, ["symbol", "date"]),
    ("rule_signals", M.rule_signals, M.RULE_SIGNALS_SQL, ["symbol", "date"]),
    ("build_features", M.build_features, M.FEATURES_SQL, ["symbol", "date"]),
    ("recent_trend_snapshot", M.recent_trend_snapshot, M.RECENT_TREND_SNAPSHOT_SQL, ["symbol", "date"]),
    ("build_panel", M.build_panel, M.PANEL_SQL, None),
    ("forward_direction_labels", M.forward_direction_labels, M.FORWARD_LABELS_SQL, ["symbol", "date"]),
    ("ma_crossover_events", M.ma_crossover_events, M.MA_CROSSOVER_EVENTS_SQL, ["symbol", "date"]),
    ("market_breadth_daily", M.market_breadth_daily, M.MARKET_BREADTH_SQL, ["date"]),
    ("signal_hit_rates", M.signal_hit_rates, M.SIGNAL_HIT_RATES_SQL, ["symbol", "signal"]),
    ("sentiment_coverage", M.sentiment_coverage, M.SENTIMENT_COVERAGE_SQL, ["symbol"]),
    ("sector_breadth_daily", M.sector_breadth_daily, M.SECTOR_BREADTH_SQL, ["date", "sector"]),
    ("macro_asof_panel", M.macro_asof_panel, M.MACRO_ASOF_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), run_sql(d, sql), key=key)


def test_current_bars_rerun_is_stable(spark, scratch):
    d = data_dir("odd")
    first = M.current_bars(spark, d, target=scratch + "/cur").toPandas()
    again = M.current_bars(spark, d, target=scratch + "/cur").toPandas()
    key = ["symbol", "date"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_current_bars_ignores_input_order(spark):
    from stockweave.operators.bars import current_bars
    from stockweave.sources.tables import bar_history
    log = bar_history(spark, data_dir("odd"))
    a = current_bars(log).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    shuffled = log.repartition(13).sortWithinPartitions("close")
    b = current_bars(shuffled).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    assert a.equals(b)
