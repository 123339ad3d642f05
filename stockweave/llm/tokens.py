"""Encode text columns to token ids and decode them again, by a compiled BPE automaton."""

from __future__ import annotations

from array import array
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from stockweave.llm.bpe_automaton import Codec, compile_automaton

#: Rows that are encoded at once.
ROWS = 500
DIGESTS = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})


def encoded(codec: Codec, texts: pa.Array) -> pa.ListArray:
    ids, ends = array("i"), [0]
    for text in texts:
        ids.extend(codec.encode(text.as_py() or ""))
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


class BpeColumns:
    """Column functions for one tokenizer.

    The automaton is compiled on the driver and sent to the tasks once; its size is bounded
    by the vocabulary, not by the data. Rows are independent: there is no shuffle.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tables = spark.sparkContext.broadcast(compile_automaton(Path(tokenizer_file).read_text("utf-8")))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoded(tables.value.codec, texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            codec = tables.value.codec
            return pa.array([codec.decode(row.as_py() or []) for row in ids], pa.string())

        @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digests(texts: pa.Array) -> pa.Array:
            codec, rows = tables.value.codec, []
            for text in texts:
                ids = codec.encode(text.as_py() or "")
                rows.append({"n_tokens": len(ids),
                             "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             "decoded_sha256": sha256(codec.decode(ids).encode()).hexdigest()})
            return pa.array(rows, DIGESTS)

        self._encode, self._decode, self._digests = encode, decode, digests

    def encode(self, text: Column | str) -> Column:
        """Token ids of the whole text; a null or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids spell; null ids give an empty text."""
        return self._decode(ids)

    def digests(self, text: Column | str) -> Column:
        """Token count, digest of the comma-joined ids and digest of the decoded text, as a struct.

        Encodes and decodes in one pass, so that the ids of a large corpus need not leave the task.
        """
        return self._digests(text)


def add_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row, or replace a column of that name.

    Rows are neither dropped nor merged, so repeated and null rows come out as often as they
    went in. They leave the task in small batches: the ids of many long texts never lie in
    memory together.
    """
    tables = docs.sparkSession.sparkContext.broadcast(compile_automaton(Path(tokenizer_file).read_text("utf-8")))
    kept = [c for c in docs.columns if c != "token_ids"]
    at_text = kept.index(text)

    def encode(batches):
        codec = tables.value.codec
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*rows.columns, encoded(codec, rows.column(at_text))], [*kept, "token_ids"])

    docs = docs.select(kept)
    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    digests = BpeColumns(docs.sparkSession, tokenizer_file).digests("text")
    return docs.select("doc_id", digests.alias("found")).select("doc_id", "found.*")
