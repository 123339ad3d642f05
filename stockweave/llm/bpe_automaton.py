"""Byte-level BPE as a deterministic token automaton.

Every state stands for "the last token emitted", and an arc labelled with a token says
that this token may follow. The automaton starts as one state with a loop per byte. Each
merge (left, right) -> joined applies one gadget, in merge order:

- the state reached by ``left`` is split off and loses its ``right`` arc, since the pair
  is merged from now on;
- every state that still has a ``left`` arc gains a ``joined`` arc, which leads where the
  ``right`` arc led before the split.

After the last merge, the automaton accepts exactly one token sequence per byte string:
its BPE encoding. States with equal arcs and tokens with equal incoming arcs stay shared,
so the arc table is one bit per (token class, state), about 6 MB for a 50k vocabulary.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
from tokenizers import Regex, pre_tokenizers


#: Below this code point ``re`` tests a character class by one table lookup.
NARROW = 0x530


def word_patterns() -> tuple[str, str]:
    """The pre-split of byte-level BPE as patterns for ``re``: for texts below ``NARROW``, and for all.

    Contractions, then letters, numbers or other marks with an optional leading space, then
    white space. The character ranges come from the ``tokenizers`` library's own Unicode
    tables, which may be older or newer than Python's.
    """
    def pattern(codes: list[int]) -> str:
        every = "".join(map(chr, codes))

        def ranges(kind: str) -> str:
            runs = pre_tokenizers.Split(Regex(f"[^{kind}]+"), "removed").pre_tokenize_str(every)
            return "".join(f"{re.escape(text[0])}-{re.escape(text[-1])}" for text, _ in runs)

        letters, numbers, spaces = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
        return (f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")

    return pattern(list(range(NARROW))), pattern([c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000])


def byte_symbols() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class BpeAutomaton:
    """Compiled tables; small enough to send to every task (bounded by the vocabulary)."""

    labels: list[bytes]            # token id -> bytes
    state_of: np.ndarray           # token id -> state reached
    class_of: np.ndarray           # token id -> row of the arc table
    arcs: np.ndarray               # bit (class, state): the token may follow
    added: dict[str, int]          # added tokens, matched in the text before the pre-split
    words: tuple[str, str]         # patterns of the pre-split

    def __post_init__(self) -> None:
        self.ids = {label: k for k, label in enumerate(self.labels) if self.class_of[k] >= 0}
        self._reach: dict[bytes, int] = {}     # longest token that starts with these four bytes
        for label in self.ids:
            self._reach[label[:4]] = max(len(label), self._reach.get(label[:4], 0))
        self._states, self._classes = self.state_of.tolist(), self.class_of.tolist()
        self._rows = [row.tobytes() for row in self.arcs]

    def __reduce__(self):
        return BpeAutomaton, (self.labels, self.state_of, self.class_of, self.arcs, self.added, self.words)

    @cached_property
    def codec(self) -> Codec:
        """The codec of this process; its memory of words lives as long as the tables."""
        return Codec(self)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids along the one accepting path that spells ``word``.

        From each position the longest allowed arc is tried first. A position is reached by
        one path only, so one that leads nowhere is never entered again: the work grows
        linearly with the word.
        """
        ids, reach, rows, classes, states = self.ids, self._reach, self._rows, self._classes, self._states
        end, at, state = len(word), 0, 0
        path: list[int] = []
        starts: list[int] = []
        length = min(reach.get(word[:4], 3), end)
        dead: set[int] = set()
        while at < end:
            while length:
                token = ids.get(word[at:at + length])
                if (token is not None and rows[classes[token]][state >> 3] >> (state & 7) & 1
                        and at + length not in dead):
                    break
                length -= 1
            if length:
                path.append(token)
                starts.append(at)
                at += length
                state = states[token]
                length = min(reach.get(word[at:at + 4], 3), end - at)
            else:
                dead.add(at)
                length = at - starts[-1] - 1
                at = starts.pop()
                path.pop()
                state = states[path[-1]] if path else 0
        return path


@lru_cache(maxsize=4)
def compile_automaton(tokenizer_json: str) -> BpeAutomaton:
    """Build the automaton from the text of a ``tokenizers`` file with a byte-level BPE model."""
    spec = json.loads(tokenizer_json)
    vocab, symbols = spec["model"]["vocab"], byte_symbols()
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    size = 1 + max([*vocab.values(), *added.values()])
    labels = [b""] * size
    for text, token in vocab.items():
        labels[token] = bytes(symbols[c] for c in text)
    for text, token in added.items():
        labels[token] = text.encode()

    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
    arcs = np.zeros((1024, 128), np.uint8)
    arcs[0, 0] = 1
    state_of, class_of = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    class_of[[t for t in vocab.values() if len(labels[t]) == 1]] = 0
    # How many tokens share each state (the start counts for state 0) and each class.
    sharing_state, sharing_class = [257], [256]
    for left, right, joined in merges:
        after_right = state_of[joined] = int(state_of[right])
        sharing_state[after_right] += 1
        old = int(state_of[left])
        if sharing_state[old] > 1:
            new = len(sharing_state)
            if new == arcs.shape[1] * 8:
                arcs = np.pad(arcs, ((0, 0), (0, arcs.shape[1])))
            column = arcs[:, old >> 3] >> (old & 7) & 1
            arcs[:, new >> 3] |= column << (new & 7)
            state_of[left] = new
            sharing_state[old] -= 1
            sharing_state.append(1)
        old = int(class_of[right])
        if sharing_class[old] > 1:
            new = len(sharing_class)
            if new == arcs.shape[0]:
                arcs = np.pad(arcs, ((0, arcs.shape[0]), (0, 0)))
            arcs[new] = arcs[old]
            class_of[right] = new
            sharing_class[old] -= 1
            sharing_class.append(1)
        state = int(state_of[left])
        arcs[class_of[right], state >> 3] &= ~np.uint8(1 << (state & 7))
        class_of[joined] = class_of[left]
        sharing_class[class_of[left]] += 1
    arcs = arcs[:len(sharing_class), :(len(sharing_state) + 7) // 8]
    return BpeAutomaton(labels, state_of, class_of, arcs, added, word_patterns())


class Codec:
    """Encodes and decodes whole texts, remembering the words seen most recently."""

    def __init__(self, automaton: BpeAutomaton, remember: int = 100_000) -> None:
        self.automaton, self.remember = automaton, remember
        self.narrow, self.wide = map(re.compile, automaton.words)
        self.beyond = re.compile(f"[{chr(NARROW)}-{chr(sys.maxunicode)}]")
        marks = sorted(automaton.added, key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None
        self.known: dict[str, list[int]] = {}

    def split(self, text: str) -> list[str]:
        return (self.wide if self.beyond.search(text) else self.narrow).findall(text)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known, encode_word = self.known, self.automaton.encode_word
        for piece in self.added.split(text) if self.added else (text,):
            if piece in self.automaton.added:
                ids.append(self.automaton.added[piece])
                continue
            for word in self.split(piece):
                path = known.get(word)
                if path is None:
                    path = encode_word(word.encode())
                    if len(word) <= 64:
                        if len(known) >= self.remember:
                            known.clear()
                        known[word] = path
                ids += path
        return ids

    def decode(self, ids: list[int]) -> str:
        """Join the labels of the arcs taken; byte sequences that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.automaton.labels.__getitem__, ids)).decode("utf-8", "replace")
