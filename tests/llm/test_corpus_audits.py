"""Filter audit, source vocabularies and shared lines against plain recomputations on small rows."""

import itertools
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from stockweave.llm import line_repeats, source_divergence as vocabularies
from stockweave.llm.filter_audit import TEXT_FILTERS, text_filter_audit
from stockweave.llm.line_repeats import shared_line_report
from stockweave.llm.source_divergence import source_divergence

#: Columns with names that the operators use inside must not disturb them.
CLASHING = ("key", "part", "digest", "failed", "line", "dropped", "term", "n", "docs", "id", "value", "block", "good", "before")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in CLASHING)
SPACE = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return spark.createDataFrame([(*row, *CLASHING) for row in rows], SCHEMA)


def texts(seed: int, n: int, vocabulary: int = 60) -> list[str]:
    draw = random.Random(seed)
    known = ["".join(draw.choices("abcdefgABé中", k=draw.randint(1, 7))) for _ in range(vocabulary)]
    return [draw.choice(" \n\t-").join(draw.choices(known, k=draw.choice([3, 60, 90]))) + draw.choice(["", "", "#", "ABCDEFGHIJKL"])
            for _ in range(n)]


def mixed_rows(n: int = 90) -> list[tuple]:
    draw, made = random.Random(4), texts(1, n)
    made += [None, "", "", " ", *made[:8], made[0], made[0], "x" * 200_000]
    return [(k, text, draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "b", "c", None])) for k, text in enumerate(made)]


def test_every_order_of_filters_matches_filtering_in_that_order(spark):
    rows = mixed_rows()
    labels = [(k, k % 2, k % 3 // 2) for k in range(0, len(rows), 2)]
    known = {k: (good, toxic) for k, good, toxic in labels}
    fails, seen = {}, set()
    for k, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[k] = "".join(name for name, bad in zip(TEXT_FILTERS, (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if bad)
        seen.add(text)
    expected, removed_by = {}, Counter()
    for part, order in itertools.product(("a", "b", "c", ""), itertools.permutations(TEXT_FILTERS)):
        left = [k for k, _, _, source in rows if (source or "") == part]
        every = left
        for step, name in enumerate(order, 1):
            gone = [k for k in left if name in fails[k]]
            left = [k for k in left if name not in fails[k]]
            removed_by[part, name] += len(gone)
            expected[part, "".join(order), step] = [
                len(left), len(gone), sum(name in fails[k] for k in every) - len(gone), sum(fails[k] == name for k in every),
                sum(known.get(k, (0, 0))[0] for k in gone), sum(known.get(k, (0, 0))[1] for k in gone)]
    found = text_filter_audit(table(spark, rows), spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int"))
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in found.collect()} == {
        at: [*values, removed_by[at[0], at[1][at[2] - 1]]] for at, values in expected.items()}
    assert text_filter_audit(table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def plain_divergence(rows, least, top):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(found)
        held[lang].update(set(found))
        sources[lang].add(source)
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        priced, usual = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s in names:
            pairs = [(o, sum(abs(priced[s][t] - priced[o][t]) for t in kept)) for o in names - {s}]
            terms = [(t, priced[s][t] - usual[t]) for t in kept if counts[lang, s][t] and priced[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                result += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 7, "BUCKET_SOURCES": 2, "MOST_COUNTED": 5}])
def test_source_vocabularies_match_plain_arithmetic(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(vocabularies, name, value)
    rows = [*mixed_rows(), (900, "rare words only", "xx", "a"), (901, None, "xx", "b")]
    found = source_divergence(table(spark, rows), least_documents=4, top=6)
    assert sorted(tuple(r) for r in found.collect()) == plain_divergence(rows, 4, 6)
    assert source_divergence(table(spark, [])).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, scale = np.array([0, 7, 3 * 10**14]), 8 * 10**15
    assert vocabularies.shares(counts, scale).tolist() == [1 + 10**9 * (int(c) + 5) // scale for c in counts]


@pytest.mark.parametrize("most_bits", [line_repeats.MOST_BITS, 8 * line_repeats.SLICE])
def test_shared_lines_stay_in_the_last_document(spark, monkeypatch, most_bits):
    monkeypatch.setattr(line_repeats, "MOST_BITS", most_bits)
    draw = random.Random(3)
    lines = [f"{c * 39}{'é' if k % 3 else ''}" for k, c in enumerate("abcdefghijkl")] + ["Shared line with MORE than forty characters in it", ""]
    rows = [(k, draw.choice("\n ").join(draw.choice(["", " ", "\t"]) + draw.choice([str.upper, str])(line) for line in draw.choices(lines, k=8)),
             None, None) for k in range(60)]
    rows += [(60, None, None, None), (61, "", None, None), (62, "\n\n", None, None), (63, "long " * 50_000, None, None)]
    holders = defaultdict(set)

    def key_of(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    for k, text, _, _ in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(k)
    expected = {}
    for k, text, _, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key_of(line)) < 40 or len(holders[key_of(line)]) < 5 or max(holders[key_of(line)]) == k]
        expected[k] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    found = shared_line_report(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected and len(found) == len(rows)
    assert sum(n for _, n, _ in expected.values()) > 20
    assert shared_line_report(table(spark, [])).count() == 0
