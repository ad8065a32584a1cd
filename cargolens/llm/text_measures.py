"""Counts over whole texts, in one pass of compiled byte operations each.

A word is a longest run of characters other than the space and the control characters
9 to 13, which is how bytes are split in Python.  A null text counts as an empty one.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"


def whole_texts(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def word_count(text: Column) -> Column:
    """Number of words in each text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in whole_texts(texts)], pa.int64())

    return count(text)


def text_measures(text: Column) -> Column:
    """Words, distinct words, capital letters A to Z, symbols (``#$%&*|``) and a SHA-256 digest of each text."""

    @F.arrow_udf("words long, distinct_words long, capitals long, symbols long, digest binary")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for text in whole_texts(texts):
            words = text.split()
            without = [len(text) - len(text.translate(None, found)) for found in (CAPITALS, SYMBOLS)]
            rows.append((len(words), len(set(words)), *without, hashlib.sha256(text).digest()))
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64()] * 4 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["words", "distinct_words", "capitals", "symbols", "digest"])

    return measure(text)
