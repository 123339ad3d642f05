"""Find licence notices and licence texts in texts by comparing passages with templates.

Passages and templates are compared by the Dice coefficient of their word bigrams. A passage
begins and ends anywhere: inside a sentence, or lines apart. Two sets of a and b bigrams reach
at most 2 min(a, b) / (a + b), so a passage must hold a large part of a template; a text that
holds none of the template's rarer bigrams is passed over.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by which texts name their licence, as (SPDX identifier, wording).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This software is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "This software is licensed under the BSD 3-Clause License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
LEAST_DICE = 0.8


def normal_words(text: Column) -> Column:
    """Lower-case words and numbers in order; everything else separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """A hash of every word with its successor, in order; the last word has none and comes alone."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def only(value: Column, change: Callable[[Column], Column]) -> Column:
    """``change`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), change), 1)


def full_texts() -> tuple[tuple[str, str], ...]:
    """The whole texts of common licences, as (SPDX identifier, wording)."""
    folder = files("stockweave.llm") / "licence_texts"
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")))


def numbers(pairs: list[int]) -> str:
    """The hashes as SQL: thousands of them are parsed much faster than they are made one by one."""
    return ", ".join(f"{pair}L" for pair in pairs)


class Template:
    """The bigrams of one wording, and the passages of a text that resemble it."""

    def __init__(self, licence: str, words: list[str], pairs: list[int], least: float) -> None:
        self.licence, self.least, self.length = licence, least, len(pairs) - 1
        wanted = {pair: len(a) + len(b) for pair, a, b in zip(pairs, words, words[1:])}
        self.wanted = list(wanted)
        # A passage has 2 both >= least (its size + size) and both <= its size, so it lacks few of the
        # wanted bigrams, and holds one of any set that is larger than that. Long words are rare.
        lacking = int(len(wanted) * (1 - least / (2 - least)) + 1e-9)
        self.rarest = sorted(wanted, key=wanted.get, reverse=True)[:lacking + 1]

    def passages(self, pairs: str) -> Column:
        """Structs (order, dice, licence, begin, end) of the passages; positions count from 0."""
        found = F.expr(f"transform({pairs}, (pair, at) -> if(pair in ({numbers(self.wanted)}), at, null))")
        return only(F.filter(found, lambda at: at.isNotNull()), lambda hits: F.when(
            F.size(hits) >= len(self.wanted) * self.least / (2 - self.least), self.measured(F.col(pairs), hits)))

    def measured(self, pairs: Column, hits: Column) -> Column:
        wanted = F.split(F.lit(",".join(map(str, self.wanted))), ",").cast("array<bigint>")

        def measure(begin: Column, end: Column) -> Column:
            return only(F.array_distinct(F.slice(pairs, begin + 1, end - begin + 1)), lambda held: only(
                F.size(F.array_intersect(held, wanted)), lambda both: F.struct(
                    (2 * both / (F.size(held) + len(self.wanted))).alias("dice"), both.alias("both"),
                    begin.alias("begin"), end.alias("end"))))

        def best(span: Column) -> Column:
            # A chance hit just before the passage may have been taken for its beginning.
            begins = F.slice(F.filter(hits, lambda at: at.between(span["begin"], span["end"])), 1, 4)
            return F.array_max(F.transform(begins, lambda begin: measure(begin, span["end"])))

        near = F.filter(F.transform(self.spans(hits), best), lambda m: m["dice"] >= self.least)
        return F.transform(near, lambda m: F.struct((-m["both"]).alias("order"), (-m["dice"]).alias("dice"),
                                                    F.lit(self.licence).alias("licence"), m["begin"], m["end"]))

    def spans(self, hits: Column) -> Column:
        """Where hits are dense enough: 2 both >= least (a + b) says that a passage's hits, at 2 - least
        each, outweigh its other bigrams, at least each, by least times the template's size."""
        gain, cost, size = 2 - self.least, self.least, len(self.wanted)
        none = F.array().cast("array<struct<begin:int,end:int>>")

        def state(begin: Column, last: Column, n: Column, score: Column, top: Column, spans: Column) -> Column:
            return F.struct(begin.cast("int").alias("begin"), last.cast("int").alias("last"), n.cast("int").alias("n"),
                            score.cast("double").alias("score"), top.cast("double").alias("top"), spans.alias("spans"))

        def add(held: Column, at: Column) -> Column:
            gap = at - held["last"] - 1
            left = held["score"] - cost * gap
            # A passage ends with its template, and before a gap that no similar passage can have.
            goes_on = (left > 0) & (held["n"] < self.length) & (gap <= 2 * size * (1 / self.least - 1))
            return only(F.struct(F.when(goes_on, held["begin"]).otherwise(at).alias("begin"),
                                 F.when(goes_on, held["n"] + 1).otherwise(1).alias("n"),
                                 F.when(goes_on, left + gain).otherwise(gain).alias("score"),
                                 F.when(goes_on, held["top"]).otherwise(0.0).alias("top")),
                        lambda new: state(new["begin"], at, new["n"], new["score"], F.greatest(new["score"], new["top"]), F.when(
                            (new["score"] > new["top"]) & (new["score"] >= cost * size - 1e-9),
                            F.concat(F.filter(held["spans"], lambda s: s["begin"] != new["begin"]),
                                     F.array(F.struct(new["begin"].cast("int").alias("begin"), at.cast("int").alias("end")))))
                            .otherwise(held["spans"])))

        start = state(F.lit(-1), F.lit(-1), F.lit(0), F.lit(0.0), F.lit(0.0), none)
        return F.aggregate(hits, start, add, lambda held: held["spans"])


def licence_lines(docs: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, least: float = LEAST_DICE,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per licence notice or text and the line on which it begins: (key, line, licence, dice).

    Lines count from 1. Of passages that overlap, the one that shares most with its template
    counts, then the one with the higher coefficient, then the first licence in the alphabet.
    Without ``templates`` these are the short notices and the full texts. Null and empty texts
    give no rows; a repeated row gives its rows again.
    """
    words = normal_words(F.col("wording"))
    known = docs.sparkSession.createDataFrame(list(templates or TEMPLATES + full_texts()), "licence string, wording string")
    known = [Template(r.licence, r.words, r.pairs, least)
             for r in known.select("licence", words.alias("words"), bigrams(words).alias("pairs")).collect()]
    rarest = sorted({pair for template in known for pair in template.rarest})

    def apart(passages: Column) -> Column:
        """The best passages that don't overlap."""
        none = F.array().cast("array<struct<order:int,dice:double,licence:string,begin:int,end:int>>")
        return F.aggregate(F.array_sort(passages), none, lambda kept, new: F.when(
            F.exists(kept, lambda old: (old["begin"] <= new["end"]) & (new["begin"] <= old["end"])), kept)
            .otherwise(F.concat(kept, F.array(new))))

    every = F.concat(*[F.coalesce(template.passages("_pairs"), F.array()) for template in known])
    found = F.when(F.expr(f"exists(_pairs, pair -> pair in ({numbers(rarest)}))"), apart(every))

    def with_lines(passages: Column) -> Column:
        lines = F.transform(F.split(text, r"\n"), lambda line, at: F.transform(normal_words(line), lambda word: at + 1))
        return F.when(F.size(passages) > 0, only(F.flatten(lines), lambda at: F.transform(passages, lambda p: F.struct(
            F.element_at(at, p["begin"] + 1).alias("line"), p["licence"].alias("licence"), (-p["dice"]).alias("dice")))))

    paired = docs.select(key, text, only(normal_words(F.col(text)), bigrams).alias("_pairs"))
    return (paired.select(key, F.explode(only(found, with_lines)).alias("found"))
            .select(key, "found.line", "found.licence", "found.dice"))
