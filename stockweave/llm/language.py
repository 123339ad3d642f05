"""Name the language of a text by fusing independent evidence with Bayes' rule.

log P(language | everything) = log P(text | language) + log P(declared | language)
                             + log P(language | host) + constant

- The text likelihood is a byte-trigram model, trained on rows that declare a language.
- How far a declared language can be trusted is counted over all rows.
- The prior of a host is smoothed towards that of its address suffix, and that towards the
  prior of all rows, so a host with few rows says little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.main_text import add_main_text
from stockweave.llm.storage import join_side, saved

#: Trigrams share this many counters.
CELLS = 1 << 15
#: Neighbouring trigrams repeat one another: a text counts as this many at most.
EVIDENCE = 200.0
#: Rows with the average mix that are added to each host, suffix and declared language.
SMOOTHING = 20.0
#: A declared language is modelled if as many rows declare it, however few that is of all rows.
LEAST_ROWS = 20
UNDETERMINED = "und"

LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_cells(text: str | None) -> np.ndarray:
    """The counter of every byte trigram that holds a letter; other ASCII characters count as spaces."""
    codes = np.frombuffer((text or "").lower().encode().translate(LETTERS), np.uint8).astype(np.uint32)
    if len(codes) < 3:
        codes = np.pad(codes, 1, constant_values=32)
    values = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (values[values != 0x202020] * np.uint32(2654435761)) >> np.uint32(17)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(label, cell, n) over all texts of (label, text); every task adds up its own rows first."""
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                sums.setdefault(label.as_py(), np.zeros(CELLS, np.int64))
                sums[label.as_py()] += np.bincount(trigram_cells(text.as_py()), minlength=CELLS)
        for label, n in sums.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(cells), pa.string()), pa.array(cells), pa.array(n[cells])],
                                             ["label", "cell", "n"])

    return (labelled.mapInArrow(count, "label string, cell long, n long")
            .groupBy("label", "cell").agg(F.sum("n").alias("n")))


class TextModel:
    """log P(trigram | language) for the languages that enough training rows declare."""

    def __init__(self, docs: DataFrame, text: str, declared: str, key: str, training_rows: int) -> None:
        labelled = docs.where(F.col(declared).isNotNull())
        sizes = {r[0]: r[1] for r in labelled.groupBy(declared).count().where(F.col("count") >= LEAST_ROWS).collect()}
        self.languages = sorted(sizes)
        # The same hash picks the rows in every run and on every cluster; each language gets as many as another.
        shares = F.coalesce(*[F.when(F.col(declared) == name, min(1_000_000, 1_000_000 * training_rows // n))
                              for name, n in sizes.items()], F.lit(0))
        picked = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < shares)
        counts = np.full((len(self.languages), CELLS), 0.5)
        for row in trigram_counts(picked.select(declared, text)).collect():
            counts[self.languages.index(row.label), row.cell] += row.n
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def likelihoods(self, text: Column | str) -> Column:
        """Per language log P(text | language), best 0; null for a text without letters."""
        table = np.ascontiguousarray(self.scores.T)

        @F.arrow_udf("array<double>")
        def likelihoods(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts:
                cells = trigram_cells(text.as_py())
                if not len(cells):
                    rows.append(None)
                    continue
                mean = np.bincount(cells, minlength=CELLS) @ table / len(cells) if len(cells) > CELLS else table[cells].mean(axis=0)
                rows.append(((mean - mean.max()) * min(len(cells), EVIDENCE)).tolist())
            return pa.array(rows, pa.list_(pa.float64()))

        # Spark copies deterministic functions into filters, and would run this one twice.
        return likelihoods.asNondeterministic()(text)


def add_language(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source",
                 key: str = "doc_id", training_rows: int = 5_000) -> DataFrame:
    """Add ``language``, ``confidence`` (its posterior) and ``accepted``, or replace them; all rows stay, repeated ones too.

    A text without letters is undetermined (``und``) with confidence 0. A row is accepted if
    one language is likelier than all others together. Unknown hosts and missing
    declarations leave the decision to the other evidence; so does a declared language that
    too few rows share. ``training_rows`` bounds the rows of each language that train the text
    model; hosts, suffixes and declarations are counted over all rows. Without any declared language there
    is nothing to learn from, and every text is undetermined.
    """
    model = TextModel(docs, text, declared, key, training_rows)
    columns = [c for c in docs.columns if c not in ("language", "confidence", "accepted")]
    if not model.languages:
        return docs.select(*columns, F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(False).alias("accepted"))
    names = F.array(*map(F.lit, model.languages))
    clues = [F.coalesce(F.col(declared), F.lit("")).alias("_declared"), F.coalesce(F.col(host), F.lit("")).alias("_host")]
    likely = model.likelihoods(text).alias("_likely")

    # By the text alone: how often does each host, suffix and declaration go with each language?
    by_text = F.element_at(names, F.array_position("_likely", F.lit(0.0)).cast("int"))
    counted = saved(docs.select(*clues, likely).where("_likely is not null")
                    .groupBy("_host", "_declared", by_text.alias("language")).agg(F.count("*").alias("n")))
    suffix = F.regexp_extract("_host", r"\.([^.:/]+)$", 1)

    def mix(by: Column) -> DataFrame:
        """Rows per language, in the order of the model, for each value of ``by``."""
        sums = [F.sum(F.when(F.col("language") == name, F.col("n")).otherwise(0)).cast("double") for name in model.languages]
        return counted.groupBy(by).agg(F.array(*sums).alias("n"))

    every = next((r.n for r in mix(F.lit(0).alias("all")).collect()), [0.0] * len(model.languages))
    prior = F.array(*[F.lit((n + 1) / (sum(every) + len(every))) for n in every])

    def smoothed(n: Column, towards: Column) -> Column:
        total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(n, towards, lambda a, p: (a + SMOOTHING * p) / (total + SMOOTHING))

    suffixes = mix(suffix.alias("_suffix")).select("_suffix", smoothed(F.col("n"), prior).alias("mix"))
    hosts = (mix(F.col("_host")).withColumn("_suffix", suffix).join(suffixes, "_suffix")
             .select("_host", smoothed(F.col("n"), F.col("mix")).alias("_prior")))
    # P(declared | language) is P(language | declared) / P(language), up to a factor that all languages share.
    trust = mix(F.col("_declared")).select("_declared", F.when(F.col("_declared") == "", F.transform(prior, lambda p: F.lit(1.0)))
                                           .otherwise(F.zip_with(smoothed(F.col("n"), prior), prior, lambda a, p: a / p)).alias("_trust"))

    row = 100 + 8 * len(model.languages)
    joined = docs.select(F.struct(*columns).alias("_row"), *clues, likely).join(join_side(hosts, row), "_host", "left").join(
        join_side(trust, row), "_declared", "left")
    even = F.transform(prior, lambda p: F.lit(1.0))
    odds = F.zip_with(F.zip_with(F.coalesce("_prior", prior), F.coalesce("_trust", even), lambda a, b: a * b), "_likely",
                      lambda a, b: a * F.exp(b))
    scored = joined.withColumn("_odds", odds).withColumn("_best", F.array_max("_odds"))
    return scored.select(
        "_row.*",
        # Spark takes an element of an array without nulls for never null, even at a null place.
        F.when(F.col("_best").isNull(), UNDETERMINED).otherwise(
            F.element_at(names, F.array_position("_odds", F.col("_best")).cast("int"))).alias("language"),
        F.coalesce(F.col("_best") / F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b), F.lit(0.0)).alias("confidence"),
    ).withColumn("accepted", F.col("confidence") > 0.5)


def page_languages(pages: DataFrame) -> DataFrame:
    """Name the language of web pages from their article, the ``lang`` of their markup and their host.

    Per row ``page_id``, ``url``, ``declared`` (the main language of ``<html lang>``, null
    without one), ``language``, ``confidence`` and ``accepted``. A page without an article is
    undetermined; one without an address has no host to judge by.
    """
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    # Read three times below, so the articles are extracted once.
    texts = saved(add_main_text(pages.select("page_id", "url", "html", F.nullif(declared, F.lit("")).alias("declared"),
                                             F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))).drop("html"))
    return add_language(texts, declared="declared", host="host", key="page_id").select(
        "page_id", "url", "declared", "language", "confidence", "accepted")
