"""Readers for stored tables.

Every table is read with its declared schema (never inferred), so a renamed or
retyped column fails loudly instead of flowing on as strings. Parquet scans
keep predicate and column pushdown, so callers should filter and select as
early as they like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_history")


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_sentiment")


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_indicators")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def eval_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_folds")


def bar_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_payloads")


def sentiment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_payloads")


def macro_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_payloads")


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream source path for a stored table: a one-entry glob, which matches
    the table whether it is a single Parquet file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
