"""Find passages of benchmark items in documents, also where a few words were changed.

Edit distance is hard to index, Hamming distance is not. The CGK random walk copies a word
sequence into a longer one and, by a coin that depends on the step and the word, moves on to
the next word or repeats the current one. Two sequences that differ by few edits fall back
into step after each edit, so their copies differ in few places. Locality-sensitive hashing
compares a few sampled places of an item-sized window with those of the item, several times
over, and an exact edit distance decides about every pair that agrees once.

Windows are taken where a document shares a run of words with an item. By the pigeonhole
principle, a window within the edit bound always shares such a run.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.storage import saved

#: An item with fewer words and fewer characters is no evidence of a leak and matches nothing.
LEAST_WORDS = 5
LEAST_CHARS = 20
#: Longest run of words that is looked up.
MOST_RUN = 3
#: Places sampled per comparison, and the share of places in which a pair within the edit
#: bound may differ; with the wanted recall they give the number of comparisons.
PLACES = 2
DIFFERING = 0.5
#: Characters of items that a task holds at once, about 130 MB as an index; more items take one pass over the documents per block.
BLOCK_CHARS = 2_000_000

#: Scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Chinese characters): each of their characters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
LEAKS = "array<struct<item_id:long,edits:int,item_words:int>>"
LEAKS_ARROW = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "item_words": pa.int32()}))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@lru_cache(maxsize=100_000)
def coins(word: str, size: int) -> int:
    """``size`` fair coins of a word, as the bits of a number."""
    return int.from_bytes(shake_128(word.encode()).digest(size // 8 + 1), "little")


def cgk_embedding(words: list[str], size: int) -> list[str]:
    """The random-walk copy of a word sequence, three times ``size`` long; "" follows its end."""
    copy, step = [], 0
    for word in words:
        tossed = coins(word, 3 * size) >> step
        # The word repeats until its first coin that says to move on.
        stay = (tossed & -tossed).bit_length() or 3 * size
        copy += [word] * stay
        step += stay
        if step >= 3 * size:
            break
    return copy[:3 * size] + [""] * (3 * size - len(copy))


def fewest_edits(item: list[str], words: list[str]) -> int:
    """Word edits that turn the item into its most similar passage within ``words``."""
    numbers: dict[str, int] = {}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(item, start=1):
        changed = row[:-1] + (text != numbers.get(word, -1))
        row = np.concatenate(([k], np.minimum(changed, row[1:] + 1)))
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


class ItemIndex:
    """Runs of words and sampled embeddings of a block of items."""

    def __init__(self, items: list[tuple[int | None, str]], similarity: float, recall: float) -> None:
        comparisons = math.ceil(math.log(1 - recall) / math.log(1 - (1 - DIFFERING) ** PLACES))
        self.items, self.runs = [], defaultdict(lambda: defaultdict(list))
        draw = np.random.default_rng(7)
        for item_id, text in items:
            words = words_of(text)
            if len(words) < LEAST_WORDS and sum(map(len, words)) < LEAST_CHARS:
                continue
            edits = int(len(words) * (1 - similarity) + 1e-9)
            run = min(MOST_RUN, -(-(len(words) - edits) // (edits + 1)))
            for at in range(len(words) - run + 1):
                self.runs[run][tuple(words[at:at + run])].append((len(self.items), at))
            places = draw.integers(0, 3 * len(words), (comparisons, PLACES))
            self.items.append((item_id, words, edits, places, np.array(cgk_embedding(words, len(words)), object)[places]))
        self.runs = {run: dict(table) for run, table in self.runs.items()}

    def windows(self, words: list[str]) -> set[tuple[int, int]]:
        """(item, start) of the item-sized windows that share a run with the item."""
        found = set()
        for run, table in self.runs.items():
            if table.keys().isdisjoint(zip(*(words[k:] for k in range(run)))):
                continue
            held = [at for at, shared in enumerate(zip(*(words[k:] for k in range(run)))) if shared in table]
            found.update((item, max(0, at - offset)) for at in held for item, offset in table[tuple(words[at:at + run])])
        return found

    def leaks(self, text: str | None) -> list[dict]:
        words, best = words_of(text), {}
        for item, start in sorted(self.windows(words)):
            item_id, wanted, edits, places, sampled = self.items[item]
            if best.get(item, edits + 1) == 0:
                continue
            window = cgk_embedding(words[start:start + len(wanted)], len(wanted))
            if not (np.array(window, object)[places] == sampled).all(axis=1).any():
                continue
            around = words[max(0, start - edits):start + len(wanted) + edits]
            # Every word of the item that is missing costs an edit.
            if sum(map(set(around).isdisjoint, ((w,) for w in wanted))) > edits:
                continue
            distance = fewest_edits(wanted, around)
            if distance <= edits:
                best[item] = min(distance, best.get(item, distance))
        return [{"item_id": self.items[k][0], "edits": n, "item_words": len(self.items[k][1])} for k, n in best.items()]


def item_blocks(items: DataFrame, text: str, key: str) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, each read when it is needed."""
    items = items.select(F.col(key).cast("long").alias("item_id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        yield sorted((tuple(r) for r in items.where(part == k).collect()), key=str)


def leak_columns(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_key: str = "item_id",
                 similarity: float = 0.8, recall: float = 0.999) -> Iterator[Column]:
    """Per block of items, a column with those of which a text holds a passage: (item_id, edits, item_words).

    A passage counts if at most ``1 - similarity`` of the item's words must be inserted,
    deleted or replaced; case, punctuation and white space don't matter. Null and empty texts
    hold none; null and repeated items add nothing. Documents are read where they lie,
    without a shuffle. Columns of different blocks belong in different passes, so that a task
    holds one block.
    """
    def of_block(block: list[tuple[int | None, str]]) -> Column:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, similarity, recall))

        @F.arrow_udf(LEAKS)
        def found(texts: pa.Array) -> pa.Array:
            return pa.array([index.value.leaks(t.as_py()) for t in texts], LEAKS_ARROW)

        return found(text)

    return map(of_block, item_blocks(items, item_text, item_key))


def leaked_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item it leaks."""
    blocks = [docs.select("doc_id", F.explode(found).alias("leak")) for found in leak_columns(docs, items)]
    return reduce(DataFrame.union, blocks).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of any item, all columns as they were."""
    clean = None
    for found in leak_columns(docs, items):
        # What a further block leaves over is stored first, so that no task holds two blocks.
        clean = docs.where(F.size(found) == 0) if clean is None else saved(clean).where(F.size(found) == 0)
    return clean
