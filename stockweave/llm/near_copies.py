"""Near-duplicate groups: texts whose fingerprints differ in few bits, directly or through others.

The 64 bits are cut into parts. By the general pigeonhole principle, two fingerprints within
``distance`` bits of each other differ in at most t_i bits in at least one part i, whenever
the thresholds t_i of m parts add up to ``distance - m + 1`` (t_i = -1 leaves a part out).
Every fingerprint is stored under its value in each part, and looked up under all values
within t_i bits. Correlated bits share a part, and the thresholds are those with the
smallest estimated cost, so parts that hold many equal values get the small thresholds.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.components import connected_components
from stockweave.llm.fingerprints import BITS, simhash
from stockweave.llm.storage import saved

#: Cost of comparing one candidate pair, in shuffled look-ups.
PAIR_COST = 0.3


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits the share that has both set.

    Every task sends one row of 64 x 64 counts per partition, summed in Spark.
    """
    def count(batches):
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1 << 16):
                block = np.ascontiguousarray(values[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(block, axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
            rows += len(values)
        cells = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(both.ravel(), rows))], ["cell", "n"])

    sums = {r.cell: r.n for r in fingerprints.select("fingerprint").mapInArrow(count, "cell long, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    rows = sums.pop(BITS * BITS, 0.0)
    both = np.array([sums.get(k, 0.0) for k in range(BITS * BITS)]).reshape(BITS, BITS)
    return int(rows), both / max(rows, 1)


def correlated_parts(both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each grown from the bits that correlate most."""
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for k in range(parts):
        size = (len(left) + parts - k - 1) // (parts - k)
        part = [left.pop(int(np.argmin(share[left])))]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(alike[np.ix_(part, left)].sum(axis=0)))))
        dealt.append(sorted(part))
    return dealt


def part_costs(rows: int, both: np.ndarray, part: list[int], most: int) -> list[float]:
    """Estimated cost of the thresholds -1, 0, ... ``most`` for one part: look-ups and candidate pairs."""
    share = np.diag(both)[part]
    equal = share ** 2 + (1 - share) ** 2
    within = np.zeros(len(part) + 1)            # chance that two fingerprints differ in k bits of the part
    within[0] = 1
    for p in equal:
        within[1:] = within[1:] * p + within[:-1] * (1 - p)
        within[0] *= p
    costs, flips = [0.0], 0
    for t in range(min(most, len(part)) + 1):
        flips += len(list(combinations(part, t)))
        costs.append(rows * (1 + flips) + PAIR_COST * rows ** 2 / 2 * float(within[:t + 1].sum()))
    return costs


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per part, that add up to ``total``, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for choices in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for added, (cost, picked) in best.items():
            for t, more in enumerate(choices, start=-1):
                if added + t not in step or cost + more < step[added + t][0]:
                    step[added + t] = (cost + more, [*picked, t])
        best = step
    return best.get(total, (float("inf"), []))


def probing_plan(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the smallest estimated cost, over every number of parts."""
    plans = []
    for parts in range(max(1, distance // 3 + 1), distance + 2):
        dealt = correlated_parts(both, parts)
        cost, thresholds = allocate([part_costs(rows, both, part, min(distance, 2)) for part in dealt],
                                    distance - parts + 1)
        plans.append((cost, [(part, t) for part, t in zip(dealt, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def signed(bits: Iterable[int]) -> int:
    """The 64-bit integer with these bits set, as Spark's signed long."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """All links (a, b) between different fingerprints at most ``distance`` bits apart.

    ``fingerprints`` holds each value once. A pair may come out more than once.
    """
    rows, both = bit_statistics(fingerprints)
    plan = probing_plan(rows, both, distance)
    def keyed(name: str, most: list[int]) -> DataFrame:
        """Each fingerprint under its value in every part, with up to ``most`` bits flipped."""
        looks = [F.struct(F.lit(k).alias("part"), F.lit(signed(bits)).alias("mask"), F.lit(signed(flip)).alias("flip"))
                 for k, (bits, _) in enumerate(plan) for t in range(most[k] + 1) for flip in combinations(bits, t)]
        exploded = fingerprints.select(F.col("fingerprint").alias(name), F.explode(F.array(*looks)).alias("look"))
        value = F.col(name).bitwiseAND(F.col("look.mask")).bitwiseXOR(F.col("look.flip"))
        return exploded.select(name, "look.part", value.alias("value"))

    stored, looked_up = keyed("a", [0] * len(plan)), keyed("b", [t for _, t in plan])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return stored.join(looked_up, ["part", "value"]).where(
        (F.col("a") < F.col("b")) & near).select("a", "b")


def near_copy_groups(docs: DataFrame, shingle_words: int, distance: int, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """Per row: its key, fingerprint and component_id, the smallest key of its group.

    Rows with equal fingerprints always share a group, so copies are never paired with one
    another: the join sees each fingerprint once. Null and blank texts have fingerprint 0
    and form a group like any other. Null keys come out as null and never name a group.
    """
    marked = saved(docs.select(F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")))
    values = saved(marked.groupBy("fingerprint").agg(F.min("key").alias("first_key")))
    roots = connected_components(fingerprint_links(values.select("fingerprint"), distance))
    joined = values.join(roots, values.fingerprint == roots.node, "left").select(
        "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root"))
    named = joined.groupBy("root").agg(F.min("first_key").alias("component_id"))
    groups = joined.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame, shingle_words: int, distance: int, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """The rows that name their group of near copies; all columns as they were.

    Rows with the same key are one document and stay or go together; rows without a key stay.
    """
    groups = near_copy_groups(docs, shingle_words, distance, text, key)
    later = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(later, key, "left_anti").select(docs.columns)
