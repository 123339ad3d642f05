"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockweave.llm import language, tokens
from stockweave.llm.decontamination import leaked_passages
from stockweave.llm.filter_audit import text_filter_audit
from stockweave.llm.language import add_language
from stockweave.llm.licences import licence_lines
from stockweave.llm.line_repeats import shared_line_report
from stockweave.llm.main_text import add_main_text
from stockweave.llm.near_copies import near_copy_groups
from stockweave.llm.quality import quality_verdicts
from stockweave.llm.repeats import repeat_report
from stockweave.llm.secrets import secret_report
from stockweave.llm.source_divergence import source_divergence
from stockweave.llm.toxicity import toxicity_scores


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again."""
    return tokens.token_digests(documents(spark, folder), tokenizer_file())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in at most four bits."""
    return near_copy_groups(documents(spark, folder), shingle_words=4, distance=4)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document."""
    return secret_report(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document from its text, its declared language and its source."""
    found = add_language(documents(spark, folder), declared="lang", host="source")
    return found.select("doc_id", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every web page from its article, its markup and its host."""
    return language.page_languages(spark.read.parquet(f"{folder}/pages.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold passages of benchmark items."""
    return leaked_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the lines of documents that name a licence."""
    return licence_lines(documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity."""
    return toxicity_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    return add_main_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document."""
    return quality_verdicts(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from every document the passages of 100 bytes or more that occur earlier in the corpus."""
    return repeat_report(documents(spark, folder))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tell what each text filter removes from every source, for every order of the filters."""
    return text_filter_audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the vocabularies of the sources of every language."""
    return source_divergence(documents(spark, folder))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop from every document the long lines that five documents or more share."""
    return shared_line_report(documents(spark, folder))
