"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Special token of the vocabulary; where it stands in a text, it gets its own id.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: White space in one run that tiktoken's pattern matcher has no stack for.
LONG_BLANK = 50_000
#: Texts whose ids are handed over together.
TEXTS_AT_ONCE = 256


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID})


@lru_cache(maxsize=2)
def _patient_encoding(path: str) -> Tokenizer:
    """The same vocabulary in the slower library, which copes with white space of any length."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encoded(text: str, path: str) -> list[int]:
    """Ids of one text."""
    if len(text) > LONG_BLANK and regex.search(rf"\s{{{LONG_BLANK}}}", text):
        return _patient_encoding(path).encode(text, add_special_tokens=False).ids
    if END_OF_TEXT in text:
        return encoding(path).encode(text, allowed_special="all")
    return encoding(path).encode_ordinary(text)


def with_token_ids(docs: DataFrame, path: str, end_id: int | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: four bytes to an id, little-endian, then ``end_id`` if given.

    A null text counts as empty; a column named ``ids`` is replaced.  Ids leave
    the workers a few texts at a time, as they take more room than the texts.
    """
    end = array("I", [] if end_id is None else [end_id]).tobytes()
    rest = docs.drop(text, "ids")
    names = rest.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = [array("I", encoded(t.as_py() or "", path)).tobytes() + end for t in part.column(text)]
                yield pa.record_batch([*[part.column(c) for c in names], pa.array(ids, pa.binary())], [*names, "ids"])

    schema = StructType([*rest.schema.fields, StructField("ids", BinaryType())])
    return docs.select(*names, text).mapInArrow(encode, schema)


def token_count(text: Column, path: str) -> Column:
    """Number of ids of each text; null counts as an empty text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(encoded(t.as_py() or "", path)) for t in texts], pa.int64())

    return count(text)
