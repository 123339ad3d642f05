"""Find byte strings of a given length that occur earlier in a corpus, and cut them out.

Comparing every position with every other one is out of reach, so positions are grouped by
their content in two steps:

1. Each string is filed under its minimiser, the smallest hash among its short substrings.
   Equal strings have equal minimisers. Neighbouring strings mostly share one and travel as
   one segment, so a corpus gives about one row per 35 bytes. A segment whose bytes all
   occur in an earlier segment repeats it as a whole.
2. Where different segments share a minimiser and the bytes before or after it, part of
   their strings may be equal. These few are compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.llm.storage import saved

#: Length of the repeated strings, and of the substrings that serve as minimisers.
LENGTH = 100
SHORT = 32
#: String starts handled at once; bounds the memory that one long text needs.
BLOCK = 1 << 20
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a minimiser's position; the rest of its key is its hash.
PLACE = np.uint64((1 << 21) - 1)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of a front part and a back part that together cover them."""
    mixed = left * MIX + right
    mixed ^= mixed >> np.uint64(29)
    return mixed * MIX


def hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every position with enough bytes after it: hash of SHORT bytes, hash of LENGTH bytes."""
    codes, size, short = BYTE_CODES[text], 1, None
    while size * 2 <= LENGTH:
        codes = joined(codes[:-size], codes[size:])
        size *= 2
        if size == SHORT:
            short = codes
    return short, joined(codes[:len(text) - LENGTH + 1], codes[LENGTH - size:])


def blocks(data: bytes):
    """(first start, bytes) of blocks that together hold every string once."""
    text = np.frombuffer(data, np.uint8)
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        yield at, text[at:at + BLOCK + LENGTH - 1]


def segments(data: bytes):
    """Of each segment: first start, number of strings, and hashes of the minimiser, of all bytes, and of the
    SHORT bytes before and after the minimiser (0 where the text ends).

    A string has room for SHORT more bytes on one side of its minimiser at least.
    """
    for at, text in blocks(data):
        short, whole = hashes(text)
        keys = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64)
        size, span = 1, LENGTH - SHORT + 1
        while size * 2 <= span:
            keys = np.minimum(keys[:-size], keys[size:])
            size *= 2
        keys = np.minimum(keys[:len(whole)], keys[span - size:])
        first = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1))
        last = np.append(first[1:], len(keys)) - 1
        count = last - first + 1
        place = (keys[first] & PLACE).astype(np.int64)
        around = np.pad(short, SHORT)
        yield (first + at, count.astype(np.int32), short[place].view(np.int64),
               (joined(whole[first], whole[last]) + count.astype(np.uint64)).view(np.int64),
               around[place].astype(np.uint32).view(np.int32), around[place + 2 * SHORT].astype(np.uint32).view(np.int32))


def segment_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    def find(batches):
        for batch in batches:
            found = [(np.full(len(columns[0]), doc.as_py()), *columns)
                     for doc, data in zip(batch.column(0), batch.column(1))
                     for columns in segments((data.as_py() or "").encode())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                                 ["doc", "start", "strings", "minimiser", "content", "before", "after"])

    return (docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= LENGTH)).select(F.col(key).cast("long"), text)
            .mapInArrow(find, "doc long, start long, strings int, minimiser long, content long, before int, after int"))


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document with repeats: (doc, runs), the stretches (start, end) that earlier strings cover.

    Earlier means a smaller key, or the same document and an earlier start. Runs may overlap.
    """
    by_content = Window.partitionBy("minimiser", "content").orderBy("doc", "start")

    def differs(side: str) -> Column:
        """Whether another segment with the same minimiser and the same bytes on this side has other content."""
        alike = Window.partitionBy("minimiser", side)
        return F.min("content").over(alike) != F.max("content").over(alike)

    judged = (segment_table(docs, key, text).repartition("minimiser")
              .withColumn("copy", F.rank().over(by_content) > 1)
              .withColumn("mixed", differs("before") | differs("after"))
              .where("copy or mixed").select("doc", "start", "strings", "copy"))
    judged = saved(judged)
    whole = judged.where("copy").select("doc", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    @F.arrow_udf("array<struct<start:long,code:long>>")
    def strings(texts: pa.Array, parts: pa.Array) -> pa.Array:
        starts, codes, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
        for data, part in zip(texts, parts):
            wanted = [(p["start"], p["strings"]) for p in part.as_py() or ()]
            for at, block in blocks(data.as_py().encode()) if wanted else ():
                found = hashes(block)[1].view(np.int64)
                for start, count in wanted:
                    if at <= start < at + BLOCK:
                        starts.append(np.arange(start, start + count))
                        codes.append(found[start - at:start - at + count])
            ends.append(ends[-1] + sum(count for _, count in wanted))
        fields = [pa.array(np.concatenate(column)) for column in (starts, codes)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "code"]))

    unsure = judged.where("not copy").groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("parts"))
    # A left join like the one that cuts the texts: Spark then shuffles the texts once for both.
    single = (docs.join(unsure, F.col(key) == F.col("doc"), "left").select("doc", F.explode(strings(text, "parts")).alias("s"))
              .select("doc", "s.*"))
    # Copies never hold the first occurrence of a string, so comparing the first segments is enough.
    later = (single.withColumn("n", F.rank().over(Window.partitionBy("code").orderBy("doc", "start"))).where("n > 1")
             .select("doc", "start", (F.col("start") + LENGTH).alias("end")))
    return whole.union(later).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def merged(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal covered stretches; runs that touch become one."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Every byte in a string that occurs earlier goes; the strings are judged on the input.
    ``kept`` is binary, since a cut may fall inside a character. Null texts count as empty.
    Rows with the same key are one document and don't repeat one another; rows without one
    are neither searched nor cut. Other columns of ``docs`` play no part.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fields = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, runs):
            data, spans = (value.as_py() or "").encode(), merged(found.as_py())
            borders = [0, *(b for span in spans for b in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(spans), "kept": kept})
        return pa.array(rows, pa.struct(fields))

    joined_rows = docs.join(repeated_runs(docs, "text", "key"), F.col("key") == F.col("doc"), "left")
    return joined_rows.select(F.col("key").alias(key), cut("text", "runs").alias("cut")).select(key, "cut.*")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document, how much of it repeats and the digest of the rest."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
