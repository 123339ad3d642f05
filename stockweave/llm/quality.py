"""Judge the quality of texts: fixed rules first, then an isolation forest on the rules' statistics.

Random splits isolate an unusual text after few steps. The path length that still counts as
usual is calibrated from all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Odd multipliers that mix the hashes of three words into one.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
LEAST_WORDS = 50
#: Highest percentage of words in repeated three-word windows.
MOST_REPEATED = 50
TREES = 100
#: Rows that each tree isolates, as in the original method.
TREE_ROWS = 256
#: Share of the good labelled rows that the calibrated threshold keeps at least.
KEPT_GOOD = 0.98
#: Scores are told apart in so many steps when the threshold is chosen; a power of two keeps the steps exact.
STEPS = 2 ** 14

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = pa.struct([*((c, pa.int64()) for c in COUNTS), ("upper", pa.float64()), ("distinct", pa.float64())])


def statistics(text: str | None) -> dict[str, float]:
    """The counts behind the rules, and the shares of upper-case characters and of distinct words."""
    text = text or ""
    words = text.encode().split()               # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return {
        "n_words": len(words), "word_chars": chars, "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words),
        "upper": sum(map(text.count, ascii_uppercase)) / max(chars, 1), "distinct": len(set(words)) / max(len(words), 1),
    }


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds more than once."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (codes[:-2] * MIX[0] + codes[1:-1]) * MIX[1] + codes[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    repeated = np.zeros(len(words) + 2, bool)
    for shift in range(3):
        repeated[order[1:][same] + shift] = repeated[order[:-1][same] + shift] = True
    return int(repeated.sum())


def features(found: pa.StructArray) -> np.ndarray:
    """One line per text: shares that don't grow with its length, and the length itself."""
    words, chars, symbols, lines, repeated, upper, distinct = (
        found.field(f.name).to_numpy(zero_copy_only=False).astype(float) for f in STATISTICS)
    some = np.maximum(words, 1)
    return np.stack([np.log1p(words), chars / some, symbols / np.maximum(chars, 1), lines / some, repeated / some, upper, distinct], axis=1)


def usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of this many rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


class IsolationForest:
    """Trees of random splits; ``scores`` runs from 0 (usual) to 1 (isolated at once).

    Each tree draws its splits from its own few rows, as the method has it. ``weigh`` then takes
    in how many of all rows end in each leaf: the more there are, the more steps would isolate one.
    """

    def __init__(self, rows: np.ndarray, seed: int = 11) -> None:
        draw = np.random.default_rng(seed)
        self.size = min(TREE_ROWS, len(rows))
        self.depth = int(np.ceil(np.log2(max(self.size, 2))))
        self.depths: list[int] = []
        self.trees = [self.grow(rows[draw.choice(len(rows), self.size, replace=False)], 0, draw) for _ in range(TREES)]
        self.paths = np.array(self.depths, float)

    def grow(self, rows: np.ndarray, depth: int, draw: np.random.Generator):
        low, high = rows.min(axis=0), rows.max(axis=0)
        columns = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(columns):
            self.depths.append(depth)
            return len(self.depths) - 1
        column = int(draw.choice(columns))
        cut = draw.uniform(low[column], high[column])
        left = rows[:, column] <= cut
        return column, cut, self.grow(rows[left], depth + 1, draw), self.grow(rows[~left], depth + 1, draw)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf in which each row ends, in every tree."""
        found = np.zeros((len(rows), TREES), np.int32)

        def follow(node, tree: int, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, tuple):
                column, cut, left, right = node
                below = rows[at, column] <= cut
                follow(left, tree, at[below])
                follow(right, tree, at[~below])
            else:
                found[at, tree] = node

        for tree, root in enumerate(self.trees):
            follow(root, tree, np.arange(len(rows)))
        return found

    def weigh(self, counts: np.ndarray) -> None:
        """Set the path length of every leaf from the number of all rows that end in it."""
        sizes = np.arange(1, self.size + 1)
        share = counts * (self.size * TREES / counts.sum())
        self.paths = np.array(self.depths) + np.interp(share, sizes, [usual_path(n) for n in sizes])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 2 ** (-self.paths[self.leaves(rows)].mean(axis=1) / max(usual_path(self.size), 1.0))


def fitted_forest(texts: DataFrame) -> IsolationForest | None:
    """A forest whose splits are drawn from all rows of ``texts`` and whose leaves have counted all of them."""
    found = F.struct(*STATISTICS.names).alias("s")
    drawn = texts.select(found).orderBy(F.xxhash64("s"), "s").limit(TREES * TREE_ROWS).toArrow()["s"].combine_chunks()
    if len(drawn) < 2:
        return None
    forest = IsolationForest(features(drawn))
    sent = texts.sparkSession.sparkContext.broadcast(forest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sent.value.depths), np.int64)
        for batch in batches:
            counts += np.bincount(sent.value.leaves(features(batch.to_struct_array())).ravel(), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["leaf", "n"])

    counted = texts.select(*STATISTICS.names).mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    forest.weigh(np.array([r.n for r in sorted(counted.collect())]))
    return forest


def calibrated_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The score from which a text is dropped: best at telling the labels apart while nearly all good rows stay.

    ``good`` and ``bad`` count the labelled rows by score, in ``STEPS`` equal steps from 0 to 1.
    """
    if not good.sum() or not bad.sum():
        return float("inf")
    good_dropped, bad_dropped = (np.cumsum(n[::-1])[::-1] / n.sum() for n in (good, bad))
    gain = np.where(good_dropped <= 1 - KEPT_GOOD, bad_dropped - good_dropped, 0)
    return int(np.argmax(gain)) / STEPS if gain.max() > 0 else float("inf")


def quality_verdicts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row the counts, ``base_failed``, the anomaly ``score`` and ``kept``.

    The forest learns from all texts that pass the fixed rules, the threshold from all labelled
    ones among them. Null texts count as empty and fail. Without labels of both kinds, the fixed
    rules decide alone. A repeated row comes out as often as it went in; other columns of
    ``docs`` play no part.
    """
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, upper double, distinct double")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], STATISTICS)

    # A few numbers per text: they are read several times, the texts only once.
    texts = docs.select(F.col(key).alias("_key"), counted(text).alias("s")).select("_key", "s.*").withColumn(
        "base_failed", failed(F.col("n_words"), F.col("n_repeat_words"))).checkpoint()
    passed = texts.where("not base_failed")
    sent = docs.sparkSession.sparkContext.broadcast(fitted_forest(passed))

    @F.arrow_udf("double")
    def judged(found: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(features(found)) if sent.value else np.zeros(len(found)))

    score = judged(F.struct(*STATISTICS.names))
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_key"), "quality")
    steps = (passed.join(marks, "_key").select("quality", score.alias("score")).groupBy(F.floor(F.col("score") * STEPS).alias("step"))
             .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).collect())
    by_step = np.zeros((2, STEPS + 1), np.int64)
    for r in steps:
        by_step[:, r.step] = r.good, r.bad
    kept = ~F.col("base_failed") & (F.col("score") < F.lit(calibrated_threshold(*by_step)))
    return texts.select(F.col("_key").alias(key), *COUNTS, score.alias("score"), "base_failed").withColumn("kept", kept)


def failed(words: Column | int, repeated: Column | int) -> Column | bool:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)
