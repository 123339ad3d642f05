"""Drop lines that many documents share, keeping each in one document.

Most lines of a corpus occur once and need not leave their task. Two Bloom filters sort them
out: one holds the lines seen at all, the other those seen again. Partial filters merge, as a
line in two of them was seen twice. Only lines that the second filter holds are shuffled, as
digests, and counted exactly. A filter that is small for its corpus lets more lines through
and costs time, never a result.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stockweave.llm.storage import join_side, saved

#: Bits of a filter per line that the corpus can hold, and the most that a filter may have (16 MiB).
BITS_A_LINE = 8
MOST_BITS = 1 << 27
#: Bytes of a filter that travel in one row.
SLICE = 1 << 16
#: Bits that a line sets.
MARKS = 3


def line_keys(data: bytes, least: int) -> list[bytes | None]:
    """What makes two lines equal, per line: outer white space and the case of A-Z don't count.

    None for lines with fewer than ``least`` characters.
    """
    keys = [line.strip().lower() for line in data.split(b"\n")]
    return [key if len(key) >= least and len(key.decode("utf-8", "replace")) >= least else None for key in keys]


def digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


class RepeatFilter:
    """Bloom filters of the hashes added once at least, and of those added twice."""

    def __init__(self, bits: int) -> None:
        self.once, self.twice = np.zeros((2, bits // 8), np.uint8)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of each mark; the number of bits is a power of two."""
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        marks = (hashes + np.arange(MARKS, dtype=np.uint64)[:, None] * step) & np.uint64(8 * len(self.twice) - 1)
        return (marks >> np.uint64(3)).astype(np.int64), np.uint8(1) << (marks & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        hashes, times = np.unique(hashes, return_counts=True)
        at, bit = self.places(hashes)
        again = (times > 1) | (self.once[at] & bit != 0).all(axis=0)
        np.bitwise_or.at(self.twice, at[:, again], bit[:, again])
        np.bitwise_or.at(self.once, at, bit)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may have been added twice; those that were are always among them."""
        at, bit = self.places(hashes)
        return (self.twice[at] & bit != 0).all(axis=0)


def hashed(keys: set[bytes | None]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeat_filter(docs: DataFrame, text: str, least: int) -> RepeatFilter:
    """The filters over the lines of all texts, merged slice by slice; each document adds a line once."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(MOST_BITS, max(8 * SLICE, 1 << (BITS_A_LINE * size // least).bit_length()))
    names, schema = ["slice", "once", "twice"], "slice int, once binary, twice binary"

    def partial(batches):
        found = RepeatFilter(bits)
        for batch in batches:
            keys = [hashed({*line_keys(t.as_py().encode(), least)} - {None}) for t in batch.column(0)]
            found.add(np.concatenate([np.empty(0, np.uint64), *keys]))
        for at in range(0, bits // 8, SLICE):
            once, twice = (part[at:at + SLICE].tobytes() for part in (found.once, found.twice))
            if any(once):
                yield pa.RecordBatch.from_arrays([pa.array([at // SLICE], pa.int32()), pa.array([once]), pa.array([twice])], names)

    def merge(batches):
        merged = {}
        for batch in batches:
            for at, *parts in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (np.frombuffer(part, np.uint8) for part in parts)
                seen, again = merged.get(at, (np.uint8(0), np.uint8(0)))
                merged[at] = seen | once, again | twice | seen & once
        for at, (once, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])], names)

    parts = docs.where(F.octet_length(text) >= least).select(text).mapInArrow(partial, schema)
    # Two steps, so that no task reads a slice from every task before it.
    spread = parts.withColumn("spread", F.spark_partition_id() % 64).repartition("slice", "spread")
    parts = spread.select(names).mapInArrow(merge, schema)
    whole = RepeatFilter(bits)
    for row in parts.repartition("slice").mapInArrow(merge, schema).select("slice", "twice").toLocalIterator():
        whole.twice[row.slice * SLICE:(row.slice + 1) * SLICE] = np.frombuffer(row.twice, np.uint8)
    return whole


def without_shared_lines(docs: DataFrame, least: int = 40, documents: int = 5, text: str = "text",
                         key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``n_lines``, ``n_dropped`` and ``kept``, the text without the dropped lines.

    Lines of at least ``least`` characters that ``documents`` documents hold are dropped from
    all but the one with the largest key. A null or empty text is one empty line. Rows with
    the same key count as one document; rows without a key neither count nor lose lines.
    """
    known = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, text, least))

    @F.arrow_udf("array<binary>")
    def suspected(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            keys = sorted({*line_keys((value.as_py() or "").encode(), least)} - {None})
            rows.append([digest(key) for key, again in zip(keys, known.value.repeated(hashed(keys))) if again])
        return pa.array(rows, pa.list_(pa.binary()))

    @F.arrow_udf("n_lines long, n_dropped long, kept string")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for value, gone in zip(texts, dropped):
            data, gone = (value.as_py() or "").encode(), {*(gone.as_py() or ())}
            lines = data.split(b"\n")
            kept = [line for line, k in zip(lines, line_keys(data, least)) if k is None or digest(k) not in gone] if gone else lines
            rows.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept": b"\n".join(kept).decode("utf-8", "replace")})
        return pa.array(rows, pa.struct({"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept": pa.string()}))

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    lines = saved(docs.where("key is not null").select("key", F.explode(suspected("text")).alias("line")))
    shared = (lines.groupBy("line").agg(F.countDistinct("key").alias("n"), F.max("key").alias("keeper"))
              .where(F.col("n") >= documents).drop("n"))
    dropped = (lines.join(join_side(shared, 48), "line").where("key != keeper")
               .groupBy(F.col("key").alias("of")).agg(F.collect_set("line").alias("dropped")))
    # Texts without a suspected line stay where they are.
    suspect = F.size(suspected("text")) > 0
    rows = docs.where(~suspect).withColumn("dropped", F.lit(None).cast("array<binary>")).union(
        docs.where(suspect).join(dropped, F.col("key") == F.col("of"), "left").select("key", "text", "dropped"))
    return rows.select(F.col("key").alias(key), cut("text", "dropped").alias("cut")).select(key, "cut.*")


def shared_line_report(docs: DataFrame) -> DataFrame:
    """Per document, how many of its lines are dropped and the digest of the rest."""
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
