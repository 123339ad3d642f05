"""Which trigrams a text must hold before a regular expression can match it."""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

#: Largest number of exact strings followed at once; beyond it, the run of literals ends.
MOST_STRINGS = 16

#: All of these must hold: any of these alternatives, each with all its trigrams.
Query = list[list[frozenset[str]]]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[k:k + 3] for k in range(len(text) - 2))


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query of a pattern, in lower case; empty if no trigram is mandatory.

    Literals, alternatives, optional parts and small character sets are followed as sets of
    exact strings. Where the strings can't be followed any further, they become a condition
    if each has three characters or more.
    """
    found: Query = []

    def close(strings: set[str]) -> set[str]:
        if min(map(len, strings)) >= 3:
            found.append([trigrams(s) for s in sorted(strings)])
        return {""}

    def joined(left: set[str], right: set[str] | None) -> set[str]:
        if right is None or len(left) * len(right) > MOST_STRINGS:
            left = close(left)
        return {a + b for a in left for b in right or {""}}

    def exact(nodes) -> set[str] | None:
        """The strings that the nodes match, or None where they are too many."""
        strings = {""}
        for node in nodes:
            more = strings_of(*node)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def strings_of(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.AT:
            return {""}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return exact(value[3])
        if kind is op.BRANCH:
            options = [exact(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is op.MAX_REPEAT and value[1] == 1:
            once = exact(value[2])
            return once and (once | {""} if value[0] == 0 else once)
        return None

    def walk(nodes, strings: set[str]) -> set[str]:
        for kind, value in nodes:
            more = strings_of(kind, value)
            if more is None and kind is op.SUBPATTERN:
                strings = walk(value[3], strings)
            else:
                strings = joined(strings, more)
        return strings

    close(walk(parser.parse(pattern), {""}))
    return found
