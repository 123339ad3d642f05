"""Clean a document corpus for language-model training and encode it, stage by stage.

Every stage reads what its predecessor wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.llm.decontamination import without_leaks
from stockweave.llm.language import add_language
from stockweave.llm.near_copies import keep_first_copies
from stockweave.llm.queries import documents, tokenizer_file
from stockweave.llm.secrets import redact_secrets
from stockweave.llm.tokens import add_token_ids
from stockweave.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined."""
    return add_language(docs).where("accepted").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return keep_first_copies(docs, shingle_words=4, distance=4)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars`` follows the new text."""
    return redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return add_token_ids(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmarks", no_benchmarks),
    ("secrets", no_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a Parquet table in the work folder."""
    docs, folder = documents(spark, sf_dir), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
