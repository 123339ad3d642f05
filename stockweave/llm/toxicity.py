"""Score the toxicity of texts by how well two zstandard dictionaries compress them.

Both dictionaries hold the commonest wording of ordinary texts; one also holds the wording
that sets toxic texts apart. A window of text that compresses shorter with the second one
reads like toxic text. The windows are a few words long: long enough for the fixed parts of a
compressed block not to matter, short enough for one toxic word to stand out.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.storage import saved

#: How many standard errors more often a word occurs in toxic texts to be typical of them.
TYPICAL = 7.0
TOXIC_WORDS = 2_000
ORDINARY_WORDS = 4_000
LEVEL = 9
WINDOW_WORDS = 16
#: Bytes saved per window up to which a difference counts as noise in the second measure.
NOISE = 2


def window_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class CompressionDistance:
    """Two compressors, made anew in every process; only their wording is sent."""

    def __init__(self, toxic: list[str], ordinary: list[str]) -> None:
        self.toxic, self.ordinary = toxic, ordinary

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        common = window_bytes(self.ordinary)
        made = []
        for content in (common, window_bytes(self.toxic) + common):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
        return made

    def saved_bytes(self, words: list[str]) -> int:
        """How much shorter the words get with the toxic wording."""
        window = window_bytes(words)
        plain, toxic = (len(c.compress(window)) for c in self.compressors)
        return plain - toxic

    def measures(self, text: str | None) -> list[float]:
        """Mean bytes saved per window, mean beyond the noise, and the most that one window saves."""
        words = (text or "").lower().split()
        if not words:
            return [0.0, 0.0, 0.0]
        saved = np.array([self.saved_bytes(words[k:k + WINDOW_WORDS]) for k in range(0, len(words), WINDOW_WORDS)])
        return [float(saved.mean()), float(np.maximum(saved - NOISE, 0).mean()), float(saved.max())]


def typical_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts and common ordinary words of (text, toxic), each strongest last."""
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not ordinary:
        return [], []
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    counts = (labelled.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")))
    error = F.sqrt((F.col("t") + F.col("o") + 1) / (toxic + ordinary) * (1 / toxic + 1 / ordinary))
    scored = saved(counts.withColumn("z", (F.col("t") / toxic - F.col("o") / ordinary) / error))
    typical = scored.where(F.col("z") >= TYPICAL).orderBy(F.desc("z"), "word").limit(TOXIC_WORDS).collect()
    common = scored.where("z < 1").orderBy(F.desc("o"), "word").limit(ORDINARY_WORDS).collect()
    return [r.word for r in reversed(typical)], [r.word for r in reversed(common)]


def logistic_fit(measures: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the intercept last, moved so that 0.5 gives the best F1 score."""
    x, weights = np.column_stack([measures, np.ones(len(measures))]), np.zeros(measures.shape[1] + 1)
    ridge = np.diag([penalty] * measures.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    order = np.argsort(-(x @ weights), kind="stable")
    hits = np.cumsum(labels[order])
    if hits[-1]:
        best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
        margins = (x @ weights)[order]
        weights[-1] -= (margins[best] + margins[min(best + 1, len(margins) - 1)]) / 2
    return weights


def held_out(key: str = "doc_id") -> Column:
    """One row in five, by a hash of its key; the models never learn from these."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                    training_rows: int = 20_000) -> DataFrame:
    """Per row (key, held_out, score, predicted); a score of 0.5 or more predicts a toxic text.

    The dictionaries and the calibration learn from labelled rows that are not held out.
    ``training_rows`` bounds their number; a hash of the key picks them. Null and empty texts are
    scored like texts without typical words. Without labels of both kinds every score is 0. A
    repeated row comes out as often as it went in; other columns of ``docs`` play no part.
    """
    docs = docs.select(key, text)
    labels = labels.where("toxic in (0, 1)").where(~held_out()).select(F.col("doc_id").alias("_key"), F.col("toxic").cast("int"))
    picked = labels.orderBy(F.xxhash64("_key"), "_key", "toxic").limit(training_rows)
    # At most training_rows keys and labels: small at any corpus size.
    rows = docs.join(F.broadcast(picked), docs[key] == F.col("_key")).select("_key", "toxic", F.col(text).alias("text"))
    distance = CompressionDistance(*typical_words(rows))
    sent = docs.sparkSession.sparkContext.broadcast(distance)

    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = rows.select("_key", "toxic", measures("text").alias("x")).collect()
    sample.sort(key=lambda r: (r._key, r.toxic, r.x))
    kinds = {r.toxic for r in sample}
    weights = logistic_fit(np.array([r.x for r in sample]), np.array([r.toxic for r in sample], float)) if len(kinds) == 2 else None
    measured = docs.select(F.col(key), held_out(key).alias("held_out"), measures(text).alias("x"))
    if weights is None:
        score = F.lit(0.0)
    else:
        margin = sum((F.col("x")[k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
        score = 1 / (1 + F.exp(-margin))
    return (measured.select(key, "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
