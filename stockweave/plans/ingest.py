"""Loading landed payloads into the stored tables.

Loads are safe to rerun: each one ensures its table exists, deduplicates the
batch by key, and appends only keys the table lacks (``sinks.append_absent``).
Targets default to fresh folders under the session's checkpoint location;
pass ``target`` (or ``out_dir``) to load into a real table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockweave import schemas
from stockweave.functions.columns import utc_date
from stockweave.session import work_dir
from stockweave.sinks.tables import append_absent, replace_table, table_exists
from stockweave.sources import bar_payloads as BP
from stockweave.sources import macro_payloads as MP
from stockweave.sources import sentiment_payloads as SP
from stockweave.sources import tables as src

BAR_KEY = ["symbol", "date"]
SENTIMENT_KEY = ["ticker", "date"]
SENTIMENT_SCHEMA = schemas.NEWS_SENTIMENT
BAR_SCHEMA = schemas.BAR_HISTORY


class NoMacroData(RuntimeError):
    """Raised when no macro series yields an observation."""


def _day_before(run_date: str) -> str:
    return (dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=1)).isoformat()


# ----------------------------------------------------------------------- bars

def candidate_bars(payloads: DataFrame, run_date: str | None, backfill: bool = False) -> DataFrame:
    """Good payloads' aligned rows for the day before ``run_date`` (every day with
    ``backfill``), one per (symbol, date): latest fetched_at, then highest payload_id."""
    rows = BP.decode_good_bars(payloads)
    if not backfill:
        rows = rows.filter(F.col("date") == F.lit(_day_before(run_date)).cast("date"))
    values = schemas.BAR_VALUES
    best = rows.groupBy("symbol", "date").agg(F.max(F.struct("fetched_at", "payload_id", *values)).alias("b"))
    return best.select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in values])


def load_report(found: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Rows found in the batch and rows appended, per ``key``."""
    f = found.groupBy(key).agg(F.count(F.lit(1)).alias("rows_found"))
    lo = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return f.join(lo, key, "full").na.fill(0, ["rows_found", "rows_loaded"])


def ingest_bars(payloads: DataFrame, target: str, run_date: str | None = None, backfill: bool = False,
                quarantine_target: str | None = None, report_target: str | None = None) -> DataFrame:
    """Decode, align, keep the day (or all days), append new (symbol, date) pairs; returns rows appended."""
    found = candidate_bars(payloads, run_date, backfill).withColumn("loaded_at", F.current_timestamp())
    found = found.checkpoint(eager=True)
    if quarantine_target:
        replace_table(BP.quarantine(payloads), quarantine_target)
    loaded = append_absent(found, target, BAR_KEY, BAR_SCHEMA, prune_on="date")
    if report_target:
        replace_table(load_report(found, loaded, "symbol"), report_target)
    return loaded


def ingest_bar_payloads(spark: SparkSession, data_dir: str, run_date: str = "2027-01-01",
                        backfill: bool = False, out_dir: str | None = None) -> DataFrame:
    """Daily bar load from landed payloads into a bar table under ``out_dir`` (appending only
    new (symbol, date) pairs); also writes the quarantine and the per-symbol load report. Returns
    the rows appended."""
    out = out_dir or work_dir(spark, "bar_load")
    return ingest_bars(src.bar_payloads(spark, data_dir), f"{out}/bars", run_date, backfill,
                       f"{out}/bar_quarantine", f"{out}/bar_load_report")


def load_full_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the days of landed whole histories that the bar table lacks, for new symbols and holes of known ones.

    The table is the stored bar log together with what earlier runs added under ``out_dir``;
    stored days never change. Failing payloads go to the quarantine table, and the load report
    counts the days found and added per symbol. Returns the rows added by this run.
    """
    out = out_dir or work_dir(spark, "history_load")
    payloads = src.read_table(spark, data_dir, "history_payloads")
    found = candidate_bars(payloads, None, backfill=True).withColumn("loaded_at", F.current_timestamp()).checkpoint()
    replace_table(BP.quarantine(payloads), f"{out}/bar_quarantine")
    # Only the log of symbols with a landed history is compared.
    symbols = found.select("symbol").distinct()
    stored = src.bar_history(spark, data_dir).select(*BAR_KEY).join(symbols, "symbol", "left_semi")
    added = append_absent(found.join(stored, BAR_KEY, "left_anti"), f"{out}/bars", BAR_KEY, BAR_SCHEMA, prune_on="date")
    replace_table(load_report(found, added, "symbol"), f"{out}/bar_load_report")
    return added


def quarantine_bar_payloads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed bar payloads that cannot be loaded, with the first failing field and the reason,
    written as the quarantine table."""
    q = BP.quarantine(src.bar_payloads(spark, data_dir))
    return replace_table(q, target or work_dir(spark, "bar_quarantine"))


def decode_price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payload and trading day of each usable price frame."""
    return BP.decode_price_frames(src.bar_payloads(spark, data_dir))


def decode_indicator_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (frame, field, date, value) rows of every usable indicator frame."""
    return BP.decode_indicator_frames(src.bar_payloads(spark, data_dir))


# ------------------------------------------------------------------ sentiment

def classify_sentiment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status ('data', 'no_data', 'error') and ticker and record counts of each landed response."""
    return SP.classify(src.sentiment_payloads(spark, data_dir))


def flatten_sentiment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every data response as a ticker row, telling absent fields from nulls."""
    return SP.flatten(src.sentiment_payloads(spark, data_dir)).select(
        "payload_id", "ticker", "position", "date", "news_count", "sentiment_score", "in_request")


def sentiment_rows(records: DataFrame) -> DataFrame:
    """Requested, dated records reduced to one per (ticker, date): latest fetched_at, then later position."""
    ok = records.filter(F.col("in_request") & F.col("date").isNotNull())
    best = ok.groupBy("ticker", "date").agg(
        F.max(F.struct("fetched_at", "payload_id", "position", "news_count", "sentiment_score")).alias("b"))
    return best.select("ticker", "date", "b.news_count", "b.sentiment_score")


def ingest_sentiment(payloads: DataFrame, target: str, run_date: str,
                     errors_target: str | None = None, report_target: str | None = None) -> DataFrame:
    """Validate the run date's responses, flatten, keep requested records, append new pairs."""
    day = payloads.filter(F.col("requested_to") == F.lit(run_date).cast("date"))
    status = SP.with_status(day)
    if errors_target:
        replace_table(status.filter(F.col("status") == "error").select("payload_id", "fetched_at", "status"),
                      errors_target)
    rows = sentiment_rows(SP.flatten(day)).checkpoint(eager=True)
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], SENTIMENT_SCHEMA)
    loaded = append_absent(rows, target, SENTIMENT_KEY, SENTIMENT_SCHEMA, prune_on="date")
    if report_target:
        replace_table(load_report(rows, loaded, "ticker"), report_target)
    return loaded


def ingest_sentiment_payloads(spark: SparkSession, data_dir: str, run_date: str = "2026-12-31",
                              out_dir: str | None = None) -> DataFrame:
    """Daily sentiment load for the responses requested up to ``run_date``; appends only new
    (ticker, date) pairs and records error responses. Returns the rows appended."""
    out = out_dir or work_dir(spark, "sentiment_load")
    return ingest_sentiment(src.sentiment_payloads(spark, data_dir), f"{out}/sentiment", run_date,
                            f"{out}/sentiment_errors", f"{out}/sentiment_load_report")


# ---------------------------------------------------------------------- macro

def unnest_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation of every landed macro response, with parsed date and value."""
    return MP.unnest(src.macro_payloads(spark, data_dir)).select(
        "payload_id", "indicator", "column", "position", "date", "raw_value", "value")


def latest_macro_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each macro response's observations at its newest valid date (ties kept)."""
    obs = MP.latest_observations(MP.unnest(src.macro_payloads(spark, data_dir)))
    return obs.select("payload_id", "indicator", "position", "date", "value")


def macro_wide(payloads: DataFrame) -> DataFrame:
    """Newest observations of each series' latest response, widened by date."""
    chosen = MP.latest_payload_per_series(payloads)
    return MP.wide_merge(MP.latest_observations(MP.unnest(chosen)))


def macro_wide_merge(spark: SparkSession, data_dir: str, fetch_month: str = "2027-01") -> DataFrame:
    """The series' newest observations from their latest fetch in ``fetch_month``, widened by date."""
    p = src.macro_payloads(spark, data_dir)
    month = F.date_format(utc_date("fetched_at"), "yyyy-MM")
    return macro_wide(p.filter(month == F.lit(fetch_month)))


def macro_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The complete monthly macro history rebuilt from every landed response (latest report wins),
    written as the macro table."""
    out = MP.backfill(MP.unnest(src.macro_payloads(spark, data_dir)))
    return replace_table(out.select("date", *schemas.MACRO_COLUMNS, "sources"),
                         target or work_dir(spark, "macro_history"))


def ingest_macro(payloads: DataFrame, target: str, run_date: str) -> DataFrame:
    """Latest fetch per series on or before ``run_date``, newest observations, widened;
    append rows whose date the table lacks. Raises ``NoMacroData`` when nothing is found."""
    eligible = payloads.filter(utc_date("fetched_at") <= F.lit(run_date).cast("date"))
    wide = macro_wide(eligible).checkpoint(eager=True)
    if wide.isEmpty():
        raise NoMacroData(f"no macro series has an observation on or before {run_date}")
    return append_absent(wide, target, ["date"], schemas.MACRO_INDICATORS, prune_on="date")


def _seed_macro_table(spark: SparkSession, data_dir: str, target: str) -> None:
    replace_table(src.macro_indicators(spark, data_dir), target)


def ingest_macro_payloads(spark: SparkSession, data_dir: str, run_date: str = "2027-01-02",
                          target: str | None = None) -> DataFrame:
    """Monthly macro load against the stored macro table (copied to ``target`` when not given)."""
    if target is None:
        target = work_dir(spark, "macro") + "/macro_indicators"
        _seed_macro_table(spark, data_dir, target)
    return ingest_macro(src.macro_payloads(spark, data_dir), target, run_date)


# ------------------------------------------------------------------ daily run

def daily_ingest_run(spark: SparkSession, data_dir: str, run_date: str = "2027-01-01",
                     out_dir: str | None = None) -> DataFrame:
    """Bars and sentiment for the day before ``run_date`` (empty targets), then macro
    against the stored macro table; one report row per source."""
    out = out_dir or work_dir(spark, "daily_run")
    bar_payloads = src.bar_payloads(spark, data_dir)
    bars = ingest_bars(bar_payloads, f"{out}/bars", run_date, False, f"{out}/bar_quarantine",
                       f"{out}/bar_load_report")
    sent_day = _day_before(run_date)
    sent_payloads = src.sentiment_payloads(spark, data_dir)
    sentiment = ingest_sentiment(sent_payloads, f"{out}/sentiment", sent_day, f"{out}/sentiment_errors",
                                 f"{out}/sentiment_load_report")
    _seed_macro_table(spark, data_dir, f"{out}/macro_indicators")
    macro = ingest_macro(src.macro_payloads(spark, data_dir), f"{out}/macro_indicators", run_date)
    day = F.lit(run_date).cast("date")
    bar_rejects = BP.quarantine(bar_payloads).filter(utc_date("fetched_at") == day).count()
    sent_rejects = (SP.with_status(sent_payloads.filter(F.col("requested_to") == F.lit(sent_day).cast("date")))
                    .filter(F.col("status") == "error").count())
    report = [("bars", bars.count(), bar_rejects), ("sentiment", sentiment.count(), sent_rejects),
              ("macro", macro.count(), 0)]
    df = spark.createDataFrame(report, "source string, rows_loaded long, rejected long")
    return replace_table(df, f"{out}/load_reports")


# ------------------------------------------------------------------ missed runs

def macro_of_runs(payloads: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """What the macro load of every run date finds: (run_date, date, series...).

    A series' fetch serves the runs from its own day until the next fetch.
    """
    day = utc_date("fetched_at")
    following = F.lead(day).over(Window.partitionBy("indicator").orderBy("fetched_at", "payload_id"))
    serves_from = F.greatest(day, F.lit(first_run).cast("date"))
    serves_to = F.least(F.date_sub(following, 1), F.lit(last_run).cast("date"))
    served = (payloads.select("payload_id", serves_from.alias("start"), serves_to.alias("end")).where("start <= end")
              .select("payload_id", F.explode(F.sequence("start", "end")).alias("run_date")))
    return MP.wide_merge(MP.latest_observations(MP.unnest(payloads)).join(served, "payload_id"), ("run_date", "date"))


def catch_up_runs(spark: SparkSession, data_dir: str, first_run: str = "2026-12-14", last_run: str = "2027-01-03",
                  out_dir: str | None = None) -> DataFrame:
    """Make up for every daily run from ``first_run`` to ``last_run`` in one go, as if each had run on its day.

    Each key goes to the first run that would have stored it, so the payloads are read once and
    not once per day. Returns and writes one report row per run and source, empty runs
    included. A second run on the same ``out_dir`` loads nothing.
    """
    out = out_dir or work_dir(spark, "catch_up")
    first, last = (F.lit(day).cast("date") for day in (first_run, last_run))
    runs = spark.range(1).select(F.explode(F.sequence(first, last)).alias("run_date"))

    def in_period(rows: DataFrame, run_date: Column) -> DataFrame:
        return rows.withColumn("run_date", run_date).where(F.col("run_date").between(first, last))

    def per_run(rows: DataFrame, count: str) -> DataFrame:
        return rows.groupBy("run_date").agg(F.count("*").alias(count))

    # A day's bars belong to the run of the next day.
    payloads = src.bar_payloads(spark, data_dir)
    found = in_period(candidate_bars(payloads, None, backfill=True), F.date_add("date", 1)).drop("run_date")
    bars = append_absent(found.withColumn("loaded_at", F.current_timestamp()), f"{out}/bars", BAR_KEY, BAR_SCHEMA, prune_on="date")
    bars = bars.withColumn("run_date", F.date_add("date", 1))
    bad_bars = in_period(BP.quarantine(payloads), utc_date("fetched_at"))

    responses = in_period(src.sentiment_payloads(spark, data_dir), F.date_add("requested_to", 1))
    records = SP.flatten(responses).where("in_request and date is not null").join(
        responses.select("payload_id", "run_date"), "payload_id")
    values = ["fetched_at", "payload_id", "position", "news_count", "sentiment_score"]
    # The earliest run wins; within it, the latest response.
    best = records.groupBy("ticker", "date").agg(F.max(F.struct(F.datediff(last, "run_date").alias("age"), *values)).alias("b"))
    best = best.select("ticker", "date", "b.news_count", "b.sentiment_score", F.date_sub(last, F.col("b.age")).alias("run_date")).checkpoint()
    sentiment = append_absent(best, f"{out}/sentiment", SENTIMENT_KEY, SENTIMENT_SCHEMA, prune_on="date").join(
        best.select(*SENTIMENT_KEY, "run_date"), SENTIMENT_KEY)
    bad_responses = SP.with_status(responses).where("status = 'error'")

    if not table_exists(spark, f"{out}/macro_indicators"):
        _seed_macro_table(spark, data_dir, f"{out}/macro_indicators")
    macro = macro_of_runs(src.macro_payloads(spark, data_dir), first_run, last_run)
    macro = macro.withColumn("first", F.min("run_date").over(Window.partitionBy("date"))).where("run_date = first").checkpoint()
    added = append_absent(macro, f"{out}/macro_indicators", ["date"], schemas.MACRO_INDICATORS, prune_on="date")
    macro = macro.join(added.select("date").distinct(), "date", "left_semi")

    report = None
    for source, loaded, rejected in (("bars", bars, bad_bars), ("sentiment", sentiment, bad_responses), ("macro", macro, macro.limit(0))):
        part = (runs.join(per_run(loaded, "rows_loaded"), "run_date", "left").join(per_run(rejected, "rejected"), "run_date", "left")
                .select("run_date", F.lit(source).alias("source"), "rows_loaded", "rejected"))
        report = part if report is None else report.union(part)
    return replace_table(report.na.fill(0), f"{out}/load_reports")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic decoders and loads.
# ---------------------------------------------------------------------------

def _q(key: str) -> str:
    return '"' + key + '"'


def _frame_ok(field: str) -> str:
    cols = BP.FRAMES[field]
    checks = " AND ".join(f"coalesce(json_type({field}, '$.{_q(c)}') = 'OBJECT', false)" for c in cols)
    return f"({field} IS NOT NULL AND json_valid({field}) AND json_type({field}) = 'OBJECT' AND {checks})"


def _keys_sql(field: str) -> str:
    parts = ", ".join(f"coalesce(json_keys({field}, '$.{_q(c)}'), [])" for c in BP.FRAMES[field])
    return f"list_distinct(flatten([{parts}]))"


def _value_sql(field: str, vendor: str, key: str = "k") -> str:
    return f"TRY_CAST(json_extract_string({field}, '$.{_q(vendor)}.\"' || {key} || '\"') AS DOUBLE)"


_EPOCH_DATE = "(DATE '1970-01-01' + CAST(floor(CAST({k} AS BIGINT) / 86400000) AS INTEGER))"

_REASONS = []
for _f in BP.FIELDS:
    _REASONS.append(
        f"WHEN {_f} IS NULL THEN ['{_f}', 'missing'] WHEN NOT json_valid({_f}) THEN ['{_f}', 'unparseable'] "
        f"WHEN NOT {_frame_ok(_f)} THEN ['{_f}', 'no_frame']")

QUARANTINE_SQL = """
WITH r AS (SELECT payload_id, symbol, fetched_at, CASE """ + " ".join(_REASONS) + """ END AS fr FROM bar_payloads)
SELECT payload_id, symbol, fetched_at, fr[1] AS field, fr[2] AS reason FROM r WHERE fr IS NOT NULL"""

DECODE_PRICE_SQL = f"""
WITH ok AS (SELECT payload_id, symbol, price FROM bar_payloads WHERE {_frame_ok('price')}),
k AS (SELECT payload_id, symbol, price, unnest({_keys_sql('price')}) AS k FROM ok)
SELECT payload_id, symbol, {_EPOCH_DATE.format(k='k')} AS date,
       {_value_sql('price', '1. open')} AS open, {_value_sql('price', '2. high')} AS high,
       {_value_sql('price', '3. low')} AS low, {_value_sql('price', '4. close')} AS close,
       CAST(trunc({_value_sql('price', '5. volume')}) AS BIGINT) AS volume
FROM k"""

_IND_PARTS = []
for _f in BP.INDICATOR_FIELDS:
    for _vendor, _name in BP.FRAMES[_f].items():
        _IND_PARTS.append(f"""
  SELECT payload_id, symbol, '{_f}' AS frame, '{_name}' AS field, k,
         {_value_sql(_f, _vendor)} AS value
  FROM (SELECT payload_id, symbol, {_f}, unnest(json_keys({_f}, '$.{_q(_vendor)}')) AS k
        FROM bar_payloads WHERE {_frame_ok(_f)}) AS t""")

DECODE_INDICATOR_SQL = "WITH x AS (" + " UNION ALL ".join(_IND_PARTS) + f""")
SELECT payload_id, symbol, frame, field, {_EPOCH_DATE.format(k='k')} AS date, value FROM x"""

SENTIMENT_STATUS_CTE = """
parsed AS (SELECT *, json_valid(body) AS _valid FROM sentiment_payloads),
obj AS (SELECT payload_id, unnest(json_keys(body)) AS ticker FROM parsed
        WHERE _valid AND json_type(body) = 'OBJECT'),
obj_stats AS (
  SELECT o.payload_id, count(*) AS tickers,
         bool_and(json_type(json_extract(p.body, '$."' || o.ticker || '"')) = 'ARRAY') AS all_lists,
         sum(CASE WHEN json_type(json_extract(p.body, '$."' || o.ticker || '"')) = 'ARRAY'
                  THEN json_array_length(json_extract(p.body, '$."' || o.ticker || '"')) END) AS records
  FROM obj AS o JOIN parsed AS p USING (payload_id) GROUP BY o.payload_id),
status AS (
  SELECT p.*, CASE WHEN p._valid AND json_type(p.body) = 'OBJECT' AND coalesce(s.all_lists, true) THEN 'data'
                   WHEN p._valid AND json_type(p.body) = 'ARRAY' THEN 'no_data' ELSE 'error' END AS status,
         s.tickers AS _t, s.records AS _r
  FROM parsed AS p LEFT JOIN obj_stats AS s USING (payload_id))"""

CLASSIFY_SENTIMENT_SQL = "WITH" + SENTIMENT_STATUS_CTE + """
SELECT payload_id, fetched_at, status,
       CASE WHEN status = 'data' THEN coalesce(_t, 0) END AS tickers,
       CASE WHEN status = 'data' THEN CAST(coalesce(_r, 0) AS BIGINT) END AS records
FROM status"""

FLATTEN_CTE = SENTIMENT_STATUS_CTE + """,
kv AS (SELECT s.payload_id, s.fetched_at, s.requested_tickers, s.requested_from, s.requested_to, o.ticker,
              json_extract(s.body, '$."' || o.ticker || '"') AS arr
       FROM status AS s JOIN obj AS o USING (payload_id) WHERE s.status = 'data'),
recs AS (SELECT kv.*, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position FROM kv),
rec AS (SELECT *, json_extract(arr, '$[' || position || ']') AS r FROM recs),
flat AS (
  SELECT payload_id, fetched_at, ticker, CAST(position AS INTEGER) AS position,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.date'), '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN json_extract(r, '$.count') IS NULL THEN 0
              WHEN json_type(r, '$.count') = 'NULL' THEN NULL
              ELSE TRY_CAST(json_extract_string(r, '$.count') AS BIGINT) END AS news_count,
         CASE WHEN json_extract(r, '$.normalized') IS NULL THEN ''
              WHEN json_type(r, '$.normalized') = 'NULL' THEN 'None'
              ELSE json_extract_string(r, '$.normalized') END AS sentiment_score,
         requested_tickers, requested_from, requested_to
  FROM rec),
flat_req AS (
  SELECT *, coalesce(list_contains(string_split(requested_tickers, ','), ticker)
                     AND date >= requested_from AND date <= requested_to, false) AS in_request
  FROM flat)"""

FLATTEN_SENTIMENT_SQL = "WITH" + FLATTEN_CTE + """
SELECT payload_id, ticker, position, date, news_count, sentiment_score, in_request FROM flat_req"""

INGEST_SENTIMENT_SQL = "WITH" + FLATTEN_CTE.replace(
    "FROM sentiment_payloads),", "FROM sentiment_payloads WHERE requested_to = DATE '2026-12-31'),", 1) + """
SELECT ticker, date, news_count, sentiment_score FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS _r
  FROM flat_req WHERE in_request AND date IS NOT NULL) AS t
WHERE _r = 1"""

MACRO_UNNEST_CTE = """
mp AS (SELECT * FROM macro_payloads
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
elems AS (SELECT payload_id, indicator, fetched_at, body,
                 unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position FROM mp),
obs AS (
  SELECT payload_id, indicator, fetched_at,
         CASE indicator WHEN 'CPI' THEN 'consumer_price_index' WHEN 'UNEMPLOYMENT' THEN 'unemployment_rate'
                        WHEN 'FEDERAL_FUNDS_RATE' THEN 'federal_funds_rate' END AS "column",
         CAST(position AS INTEGER) AS position,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.data[' || position || '].date'),
                                     '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(try_strptime(json_extract_string(body, '$.data[' || position || '].date'), '%Y-%m-%d')
                            AS DATE) END AS date,
         json_extract_string(body, '$.data[' || position || '].value') AS raw_value
  FROM elems),
obs_v AS (SELECT *, CASE WHEN isnan(TRY_CAST(raw_value AS DOUBLE)) THEN NULL ELSE TRY_CAST(raw_value AS DOUBLE) END
                      AS value FROM obs),
latest_obs AS (SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY payload_id) AS _newest
                              FROM obs_v WHERE date IS NOT NULL) AS t WHERE date = _newest)"""

UNNEST_MACRO_SQL = "WITH" + MACRO_UNNEST_CTE + """
SELECT payload_id, indicator, "column", position, date, raw_value, value FROM obs_v"""

LATEST_MACRO_SQL = "WITH" + MACRO_UNNEST_CTE + """
SELECT payload_id, indicator, position, date, value FROM latest_obs"""


def _wide_sql(payload_filter: str) -> str:
    return f""",
chosen AS (SELECT payload_id FROM (
             SELECT payload_id, row_number() OVER (PARTITION BY indicator ORDER BY fetched_at DESC, payload_id DESC)
                      AS _r
             FROM macro_payloads WHERE {payload_filter}) AS t WHERE _r = 1),
picked AS (SELECT l.* FROM latest_obs AS l JOIN chosen USING (payload_id)),
cpi AS (SELECT date, value AS consumer_price_index FROM picked WHERE indicator = 'CPI'),
unemp AS (SELECT date, value AS unemployment_rate FROM picked WHERE indicator = 'UNEMPLOYMENT'),
rate AS (SELECT date, value AS federal_funds_rate FROM picked WHERE indicator = 'FEDERAL_FUNDS_RATE'),
wide AS (
  SELECT coalesce(a.date, b.date, r.date) AS date, a.consumer_price_index, b.unemployment_rate, r.federal_funds_rate
  FROM cpi AS a FULL JOIN unemp AS b ON a.date = b.date
  FULL JOIN rate AS r ON coalesce(a.date, b.date) = r.date)"""


MACRO_WIDE_MERGE_SQL = "WITH" + MACRO_UNNEST_CTE + _wide_sql(
    "strftime(timezone('UTC', fetched_at), '%Y-%m') = '2027-01'") + "\nSELECT * FROM wide"

INGEST_MACRO_SQL = "WITH" + MACRO_UNNEST_CTE + _wide_sql(
    "CAST(timezone('UTC', fetched_at) AS DATE) <= DATE '2027-01-02'") + """
SELECT * FROM wide WHERE date NOT IN (SELECT date FROM macro_indicators WHERE date IS NOT NULL)"""

MACRO_BACKFILL_SQL = "WITH" + MACRO_UNNEST_CTE + """,
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY "column", date
                                        ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS _r
           FROM obs_v WHERE date IS NOT NULL AND "column" IS NOT NULL) AS t WHERE _r = 1)
SELECT date, max(value) FILTER (WHERE "column" = 'consumer_price_index') AS consumer_price_index,
       max(value) FILTER (WHERE "column" = 'unemployment_rate') AS unemployment_rate,
       max(value) FILTER (WHERE "column" = 'federal_funds_rate') AS federal_funds_rate,
       CAST(count(*) AS INTEGER) AS sources
FROM best GROUP BY date"""

_GOOD = " AND ".join(_frame_ok(f) for f in BP.FIELDS)
_PRESENT = " AND ".join(f"list_contains({_keys_sql(f)}, k)" for f in BP.INDICATOR_FIELDS)
_ALL_VALUES = ", ".join(
    (f"CAST(trunc({_value_sql(f, v)}) AS BIGINT) AS {n}" if n == "volume" else f"{_value_sql(f, v)} AS {n}")
    for f in BP.FIELDS for v, n in BP.FRAMES[f].items())

BACKFILL_BARS_CTE = f"""
good AS (SELECT * FROM bar_payloads WHERE {_GOOD}),
k AS (SELECT *, unnest({_keys_sql('price')}) AS k FROM good),
decoded_rows AS (SELECT payload_id, symbol, fetched_at, {_EPOCH_DATE.format(k='k')} AS date, {_ALL_VALUES}
                 FROM k WHERE {_PRESENT}),
decoded AS (
  SELECT symbol, date, open, high, low, close, volume, rsi, macd, macd_signal, macd_histogram, stochastic_k,
         stochastic_d, atr, lower_band, middle_band, upper_band, sma, ema
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC) AS _r
        FROM decoded_rows) AS t WHERE _r = 1)"""

BACKFILL_BARS_SQL = "WITH" + BACKFILL_BARS_CTE + "\nSELECT * FROM decoded"

DAILY_RUN_SQL = "WITH" + BACKFILL_BARS_CTE + "," + QUARANTINE_SQL.strip()[len("WITH"):].split("\nSELECT")[0] + """,
quarantined AS (SELECT payload_id, fetched_at FROM r WHERE fr IS NOT NULL),""" + FLATTEN_CTE.replace(
    "FROM sentiment_payloads),", "FROM sentiment_payloads WHERE requested_to = DATE '2026-12-31'),", 1) + """,
sent_rows AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, payload_id DESC, position DESC)
             AS _r FROM flat_req WHERE in_request AND date IS NOT NULL) AS t WHERE _r = 1),""" + \
    MACRO_UNNEST_CTE + _wide_sql("CAST(timezone('UTC', fetched_at) AS DATE) <= DATE '2027-01-01'") + """
SELECT 'bars' AS source, (SELECT count(*) FROM decoded WHERE date = DATE '2026-12-31') AS rows_loaded,
       (SELECT count(*) FROM quarantined WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2027-01-01')
         AS rejected
UNION ALL
SELECT 'sentiment', (SELECT count(*) FROM sent_rows), (SELECT count(*) FROM status WHERE status = 'error')
UNION ALL
SELECT 'macro', (SELECT count(*) FROM wide WHERE date NOT IN (SELECT date FROM macro_indicators
                                                              WHERE date IS NOT NULL)), 0"""
