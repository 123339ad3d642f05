"""Measure how far the vocabularies of a language's sources lie apart.

Each source has a sorted list of (term id, occurrences). Two sources are compared in one
merge: the ids of the shorter list are looked up in the longer one, each from where the last
one was found, which prices the shared terms; terms of one source only and terms of neither
follow from counts. The merge serves both directions. Long lists are cut into blocks of
terms and many sources into buckets, so a task holds a bounded part of both at any size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.llm.storage import join_side, saved

#: Shares of terms are whole parts of this number; every term counts as seen SMOOTHING times more.
PARTS = 1_000_000_000
SMOOTHING = 5
#: Terms and sources that one task compares at once.
BLOCK_TERMS = 1 << 16
BUCKET_SOURCES = 16
#: Terms that a task counts before it hands them on.
MOST_COUNTED = 200_000
#: Letters and all bytes beyond ASCII make terms; A-Z become a-z, everything else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def count_terms(docs: DataFrame, group: list[str], text: str) -> DataFrame:
    """Occurrences and documents of each term per group: (*group, term, n, docs).

    Tasks add up before the shuffle, so a common term or a large group costs no more than others.
    """
    names = [*group, "term", "n", "docs"]

    def add_up(batches):
        counts, held = defaultdict(Counter), defaultdict(Counter)

        def rows():
            for of, terms in counts.items():
                columns = [pa.array([value] * len(terms), pa.string()) for value in of]
                columns += [pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                            pa.array(map(held[of].__getitem__, terms), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            counts.clear()
            held.clear()

        for batch in batches:
            for *of, value in zip(*batch.columns):
                of, terms = tuple(v.as_py() for v in of), value.as_py().encode().translate(LETTERS).split()
                counts[of].update(terms)
                held[of].update(set(terms))
            if sum(map(len, counts.values())) > MOST_COUNTED:
                yield from rows()
        yield from rows()

    schema = "".join(f"`{name}` string, " for name in group) + "term string, n long, docs long"
    return (docs.where(F.length(text) > 0).select(*group, text).mapInArrow(add_up, schema)
            .groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column | str, scale: Column | str) -> Column:
    """The smoothed share of a term as whole parts of PARTS, rounded down, plus one; exact for any count."""
    count, scale = (F.col(c) if isinstance(c, str) else c for c in (count, scale))
    raised = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", raised, scale.cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, scale: int) -> np.ndarray:
    """The same as ``share``; dividing in three steps keeps every number below 2 ** 63."""
    rest, result = counts + SMOOTHING, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, scale)
        result = result * 1000 + digits
    return result + 1


def distance(a: tuple, b: tuple, terms: int) -> int:
    """Sum of the differences in share over a block of terms.

    Each side is (sorted ids, shares of these terms, share of a term that it lacks).
    """
    (few, few_shares, few_lack), (many, many_shares, many_lack) = sorted((a, b), key=lambda side: len(side[0]))
    at = np.searchsorted(many, few)
    shared = np.zeros(len(few), bool)
    inside = at < len(many)
    shared[inside] = many[at[inside]] == few[inside]
    at = at[shared]
    only_many = np.abs(many_shares - few_lack).sum() - np.abs(many_shares[at] - few_lack).sum()
    only_few = np.abs(few_shares[~shared] - many_lack).sum()
    neither = (terms - len(few) - len(many) + len(at)) * abs(few_lack - many_lack)
    return int(np.abs(few_shares[shared] - many_shares[at]).sum() + only_many + only_few + neither)


def compare_buckets(rows: pa.Table) -> pa.Table:
    """Distances between all sources of two buckets over one block of terms, in both directions."""
    first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
    sides, found = defaultdict(list), []
    for row in rows.select(["bucket", "source", "scale"]).to_pylist():
        k = sum(map(len, sides.values()))
        ids, counts = (np.asarray(rows[name][k].values, np.int64) if rows[name][k].is_valid else np.empty(0, np.int64)
                       for name in ("ids", "counts"))
        scale = max(row["scale"], 1)
        sides[row["bucket"]].append((row["source"], (ids, shares(counts, scale), int(shares(np.zeros(1, np.int64), scale)[0]))))
    terms = rows["terms"][0].as_py()
    for k, (source, a) in enumerate(sides[first]):
        for item, b in sides[first][:k] if first == second else sides[second]:
            value = distance(a, b, terms)
            found += [(source, item, value), (item, source, value)]
    lang = rows["lang"][0].as_py()
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "source": pa.array(columns[0], pa.string()),
                     "item": pa.array(columns[1], pa.string()), "value": pa.array(columns[2], pa.int64())})


def source_distances(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language and ordered pair of its sources: (lang, source, item, value).

    ``groups`` has (lang, source, scale, blocks), ``terms`` (lang, source, block, id, n, of_block).
    """
    lists = terms.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("list"))
    sizes = terms.groupBy("lang", "block").agg(F.countDistinct("id").alias("terms"))
    numbered = groups.withColumn("bucket", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                                                   / BUCKET_SOURCES).cast("int"))
    buckets = groups.groupBy("lang").agg(F.ceil(F.count("*") / BUCKET_SOURCES).cast("int").alias("buckets"))
    whole = (numbered.join(buckets, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(sizes, ["lang", "block"], "left").join(lists, ["lang", "source", "block"], "left"))
    other = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    tasks = whole.withColumn("other", other).select(
        "lang", "block", F.least("bucket", "other").alias("first"), F.greatest("bucket", "other").alias("second"), "bucket",
        "source", "scale", F.coalesce("terms", F.lit(0)).alias("terms"), F.col("list.id").alias("ids"), F.col("list.n").alias("counts"))
    parts = tasks.groupBy("lang", "block", "first", "second").applyInArrow(
        compare_buckets, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    A language's terms are those that at least ``least_documents`` of its documents hold.
    Rows of part ``pair`` give a source's distance to every other source of the language;
    those of part ``term`` its ``top`` terms that are commoner there than in the language.
    Null texts, languages and sources count as empty; every row is a document. A source
    without terms still has its pairs.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = saved(count_terms(docs, ["lang", "source"], "text"))
    terms = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
             .where(F.col("docs") >= least_documents).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")))
    terms = saved(terms)
    langs = terms.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("lang_total"))
    # One row per language, and a language may hold most terms: joined without a shuffle if small enough.
    langs = join_side(langs.withColumn("lang_scale", F.col("lang_total") + SMOOTHING * F.col("size"))
                      .withColumn("blocks", F.ceil(F.col("size") / BLOCK_TERMS).cast("int")), 128)
    kept = saved(counts.drop("docs").join(terms, ["lang", "term"]))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", "lang_scale", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        (F.coalesce("total", F.lit(0)) + SMOOTHING * F.coalesce("size", F.lit(0))).alias("scale")))

    in_blocks = kept.join(langs, "lang").select(
        "lang", "source", "id", "n", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    pairs = source_distances(groups.select("lang", "source", "scale", "blocks"), in_blocks)
    above = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), (share("n", "scale") - share("lang_n", "lang_scale")).alias("value"))
             .where("value > 0"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", place).select(columns)
            .union(above.withColumn("part", F.lit("term")).withColumn("rank", place).where(F.col("rank") <= top).select(columns)))
