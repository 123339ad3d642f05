"""SimHash fingerprints of texts: one bit pattern per text that changes little when the text does."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that one long text needs.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:], last[at:at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Fingerprints of a text column; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)
