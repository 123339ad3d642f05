"""Signal alerts kept right while late and corrected bars arrive.

Two streams follow each other. The first keeps the current bars (``stream_current_bars``) and
only ever adds rows to their table. The second reads those rows as a stream and remembers,
per symbol, the signals of every trading day in order of date. When a day is new or changes,
that day and the next one are compared with their predecessors again, and both results are
written under a higher step. Reading takes each day's latest step, so an alert that no longer
holds is gone. A symbol's memory is about 30 bytes per trading day, however often its bars
are delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from stockweave.functions import signals as S
from stockweave.sinks.tables import read_partitioned, table_exists
from stockweave.streaming.loaders import BY_YEAR, file_stream, stream_current_bars
from stockweave.streaming.merge import add_rows, latest_rows, run_available

ALERT_SIGNALS = ["band_signal", "macd_trend", "rsi_signal", "stoch_signal"]
ALERTS = "symbol string, date date, signal string, previous_value bigint, value bigint, close double"
CHANGES = "symbol string, day int, step long, close double, previous int, current int"
#: One day of a symbol's memory: days since 1970, version of its bar, close, and the signals as one number.
DAY = np.dtype([("day", "<i4"), ("version", "<i8"), ("close", "<f8"), ("signals", "<i4")])
#: All signals neutral, which is what a symbol's first day is compared with.
NEUTRAL = sum(3 ** k for k in range(len(ALERT_SIGNALS)))


def packed_signals() -> Column:
    """The four signals as one number: a digit to base 3 for each, one higher than its value."""
    c = F.col
    values = [S.band_signal(c("close"), c("lower_band"), c("upper_band")), S.macd_trend(c("macd"), c("macd_signal")),
              S.rsi_signal(c("rsi")), S.stoch_signal(c("stochastic_k"), c("stochastic_d"))]
    return sum((3 ** k * (value + 1) for k, value in enumerate(values)), F.lit(0)).cast("int")


def unpacked(number: str, k: int) -> Column:
    return (F.floor(F.col(number) / 3 ** k) % 3 - 1).cast("long")


def follow_symbol(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the new versions of a symbol's days into its memory, and yield the days whose comparison may have changed."""
    step, stored = state.get if state.exists else (0, b"")
    known = np.frombuffer(stored, DAY)
    new = [known]
    for batch in batches:
        rows = np.empty(len(batch), DAY)
        for name in DAY.names:
            rows[name] = batch[name]
        new.append(rows)
    days = np.concatenate(new)
    # Of each day, the highest version stays; known days come first, so the same version is no change.
    order = np.lexsort((-np.arange(len(days)), days["version"], days["day"]))
    last = np.append(np.diff(days["day"][order]) != 0, True)
    changed = order[last] >= len(known)
    days = days[order[last]]
    state.update((step + 1, days.tobytes()))
    before = np.concatenate(([NEUTRAL], days["signals"][:-1]))
    touched = np.flatnonzero(changed | np.concatenate(([False], changed[:-1])))
    yield pd.DataFrame({"symbol": key[0], "day": days["day"][touched], "step": step + 1, "close": days["close"][touched],
                        "previous": before[touched], "current": days["signals"][touched]})


def stream_signal_alerts(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the alert table over a stream of bar log files; returns the alerts that hold now.

    An alert says that a rule signal differs from its value on the symbol's previous trading
    row; a first row is compared with 0. The result depends on the bars that have arrived, not
    on their order or batches.
    """
    stream_current_bars(spark, source, f"{out_dir}/bars", max_files_per_trigger)
    bars, table = f"{out_dir}/bars/table", f"{out_dir}/table"
    if not table_exists(spark, bars):
        return spark.createDataFrame([], ALERTS)
    days = file_stream(spark, bars, read_partitioned(spark, bars, BY_YEAR).schema).select(
        "symbol", F.unix_date("date").alias("day"), F.col("versions").alias("version"), "close", packed_signals().alias("signals"))
    changes = days.groupBy("symbol").applyInPandasWithState(
        follow_symbol, CHANGES, "step long, days binary", "update", "NoTimeout")

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("date", F.date_from_unix_date("day")).drop("day")
        add_rows(dated.withColumn("year", F.year("date")), table, "year", "symbol")

    run_available(changes, store, f"{out_dir}/_checkpoints/alerts")
    return read_alerts(spark, table)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that hold by each day's latest comparison."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], ALERTS)
    compared = latest_rows(read_partitioned(spark, table, BY_YEAR), ["symbol", "date"], ["step"]).where("previous != current")
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("signal"), unpacked("previous", k).alias("previous_value"),
                                       unpacked("current", k).alias("value")) for k, name in enumerate(ALERT_SIGNALS))))
    return (compared.select("symbol", "date", "close", each).where("previous_value != value")
            .select("symbol", "date", "signal", "previous_value", "value", "close"))
