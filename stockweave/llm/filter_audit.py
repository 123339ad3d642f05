"""Audit how filters interact: what each one removes, in every order in which they could run.

A row is described by the set of filters that it fails. What a filter removes at some step
depends only on the set of filters before it, so the orders are paths through the lattice of
those sets. Counting the paths that reach a set and the paths that leave it tells how many
orders share a step. The steps are priced once; weighted by their orders they give each
filter's Shapley value, and every single order reads its steps from the same table.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.storage import saved

#: Conditions under which a text fails, by the letter that stands for the filter in an order.
FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = TEXT_FILTERS = "ABCDE"
FAILURES = pa.struct({"digest": pa.binary(), **dict.fromkeys(TEXT_FILTERS[:4], pa.bool_())})
UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))


def lattice_steps(filters: str) -> list[tuple[int, str, int]]:
    """Every step (filters before it as bits, filter, orders that take the step)."""
    size, full = len(filters), (1 << len(filters)) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    edges = [(before, k) for before in range(full) for k in range(size) if not before >> k & 1]
    for before, k in edges:
        reach[before | 1 << k] += reach[before]
    for before, k in reversed(edges):
        leave[before] += leave[before | 1 << k]
    return [(before, filters[k], reach[before] * leave[before | 1 << k]) for before, k in edges]


def order_audit(rows: DataFrame, filters: str, part: str, lost: dict[str, Column]) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes, in rows.

    ``rows`` has one boolean column per letter of ``filters``, true where the row fails;
    null counts as passed. ``lost`` names conditions whose removed rows are counted apart.
    The result has one row per part, order and step, so few filters are meant: five have 120
    orders. A part without failures gets zeros; a table without rows has no parts.
    """
    spark, bits = rows.sparkSession, {name: 1 << k for k, name in enumerate(filters)}
    failed = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    counted = rows.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *(F.count_if(condition).alias(name) for name, condition in lost.items()))

    steps = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(name).alias("filter"), F.lit(bits[name]).alias("bit"),
                               F.lit(orders).alias("orders")) for before, name, orders in lattice_steps(filters)))
    fails, gone = F.expr("failed & bit != 0"), F.expr("failed & before != 0")

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    priced = (counted.select("*", F.inline(steps)).groupBy("part", "before", "filter", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.expr("failed = bit")).alias("unique_fails"), *(total(fails & ~gone, name).alias(name) for name in lost)))
    # Each filter has 2 ** (filters - 1) steps per part.
    shapley = priced.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))

    orders = spark.createDataFrame(
        [("".join(order), k + 1, sum(bits[name] for name in order[:k]), order[k])
         for order in permutations(filters) for k in range(len(filters))],
        "filter_order string, step int, before int, filter string")
    # The orders follow from the filters alone: 600 rows for five filters.
    return (priced.join(shapley, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"))


def text_failures(data: bytes) -> dict:
    """Digest of a text and the filters that it fails by itself."""
    words = data.split()
    return {"digest": blake2b(data, digest_size=16).digest(),
            FEW_WORDS: len(words) < 50,
            REPETITIVE: 100 * len(set(words)) < 65 * len(words),
            CAPITALS: 100 * (len(data) - len(data.translate(None, UPPER))) > 5 * len(data.translate(None, CONTINUED)),
            SYMBOLS: len(data) != len(data.translate(None, b"#$%&*|"))}


def failed_filters(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """Per document: ``key``, ``part`` and, by letter, whether it fails each text filter.

    A document is a copy if a document with a smaller key has the same text. Null texts and
    parts count as empty. Rows that share their key and text are judged alike; rows without
    a key come after all others.
    """
    @F.arrow_udf("digest binary, A boolean, B boolean, C boolean, D boolean")
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([text_failures((t.as_py() or "").encode()) for t in texts], FAILURES)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), judged(text).alias("found"))
    rows = saved(rows.select("key", "part", "found.*"))
    first = rows.groupBy(F.col("digest").alias("of")).agg(F.min("key").alias("first"), F.lit(True).alias("is_first"))
    # The key is part of the condition, so the copies of one text are spread over all tasks.
    found = rows.join(first, (rows.digest == first.of) & rows.key.eqNullSafe(first["first"]), "left")
    return found.select("key", "part", *TEXT_FILTERS[:4], F.isnull("is_first").alias(COPY))


def text_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The order audit of the text filters per source, with the good and the toxic documents lost.

    Labels may cover some documents only; of repeated ones, any that says 1 counts.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("harmful"))
    failed = failed_filters(docs)
    rows = failed.join(known, failed.key == known.labelled, "left")
    return order_audit(rows, TEXT_FILTERS, "part", {"good_lost": F.col("good"), "toxic_lost": F.col("harmful")})
