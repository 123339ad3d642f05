"""Find secrets in texts: a trigram inverted index picks the texts that each rule must read.

The index holds a posting (trigram, row key) for every trigram that some rule requires. The
postings of a rule's trigrams are intersected to find its candidates, and only those are
searched with its regular expression. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.storage import join_side
from stockweave.llm.trigram_terms import trigram_query


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: In the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: A private key up to its END line or, where that is missing, up to the last line that can belong to it.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\\,:\s-]*?-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:[\s\\nr]{0,4}[A-Za-z0-9+/=]{32,}){0,500}(?:\s{1,4}[A-Za-z0-9+/=]+(?=\s*(?:\n|$)))?)")
#: Credentials with a fixed format that the base rules would miss or cut short.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES


def postings(docs: DataFrame, trigrams: list[str], text: str, key: str) -> DataFrame:
    """The inverted index: one row (trigram, key) per text that holds the trigram in either case."""
    lowered = docs.select(F.col(key).alias("key"), F.lower(F.col(text)).alias("lowered"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], text: str, key: str) -> DataFrame:
    """Per key, the kinds of secret whose trigram query it satisfies: (key, kinds)."""
    spark, terms = docs.sparkSession, []
    for rule in rules:
        for part, options in enumerate(query := trigram_query(rule.pattern)):
            for option, needed in enumerate(options):
                terms += [(t, rule.kind, len(query), part, option, 1 << k, (1 << len(needed)) - 1)
                          for k, t in enumerate(sorted(needed))]
    table = spark.createDataFrame(terms, "trigram string, kind string, parts int, part int, option int, bit long, "
                                         "all_bits long")
    index = postings(docs, sorted({t[0] for t in terms}), text, key)
    # The terms follow from the rules alone: a few dozen rows at any corpus size.
    met = (index.join(F.broadcast(table), "trigram")
           .groupBy("key", "kind", "parts", "part", "option", "all_bits").agg(F.bit_or("bit").alias("bits"))
           .where("bits = all_bits"))
    return (met.groupBy("key", "kind", "parts").agg(F.countDistinct("part").alias("n")).where("n = parts")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, rank, end, kind), in code points.

    The texts between the matches and the matches themselves alternate, so their lengths add
    up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), measured.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.length(piece["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def add_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id",
                name: str = "secrets") -> DataFrame:
    """Add a column ``name``, or replace it: every match of every rule as (start, rank, end, kind), ordered by start and rule.

    Every row comes out once, with its other columns as they were. Null texts hold no
    secrets. Rows that share a key, or have none, are candidates together and searched one
    by one. Candidates are broadcast if they fit Spark's own limit, and joined by a shuffle
    otherwise.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != name)).alias("row"), F.col(key).alias("id"),
                       F.coalesce(text, F.lit("")).alias("whole"))
    listed = join_side(candidates(docs, rules, text, key), 48)
    joined = rows.join(listed, rows["id"].eqNullSafe(listed["key"]), "left")
    whole = F.col("whole")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for rank, rule in enumerate(rules):
        spans = matches(whole, rule, rank)
        indexed = trigram_query(rule.pattern)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none) if indexed else spans)
    return joined.select("row.*", F.array_sort(F.concat(*found)).alias(name))


def listing(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: base matches by kind, the digest of their listing, and the listing of all spans."""
    found = add_secrets(docs)
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listing(base), 256).alias("base_sha256"),
                        listing(F.col("secrets")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """The same rows with every secret replaced by ``mark``; overlapping secrets give one mark.

    A column ``n_chars`` follows the length of a changed text.
    """
    # A name that no column has.
    spans = max(docs.columns, key=len) + "_"
    found = add_secrets(docs, text=text, name=spans)

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        clean = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), clean.alias("out"))

    rest = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda state: F.concat(
        state["out"], F.substring(F.col(text), state["at"] + 1, F.length(text))))
    clean = found.withColumn(text, F.when(F.size(spans) > 0, rest).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.length(text)).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)
