"""Null-safe natural-key lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def tuple_digest(columns: Sequence[Column]) -> Column:
    """16 bytes that stand for a tuple in shuffles and joins: the start of the SHA-256 of its values' texts.

    Nulls are equal to nulls and to nothing else.  Every text goes in with its length before
    it, so ``("ab", "c")`` and ``("a", "bc")`` differ.
    """
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def key_index(dim: DataFrame, names: Sequence[str], key_col: str) -> DataFrame:
    """The dimension as a lookup table: the digest of each natural key once, with its smallest key.

    Columns are ``__tuple`` (see ``tuple_digest``) and ``key_col``.  Its rows
    are bounded by the dimension, so a caller that looks keys up many times
    (a stream, once per micro-batch) can build it once and persist it.
    """
    return dim.groupBy(tuple_digest([F.col(n) for n in names]).alias("__tuple")).agg(F.min(key_col).alias(key_col))


def lookup_keys(lines: DataFrame, natural_keys: Mapping[str, Sequence[str]], indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Attach each key column of ``natural_keys`` to every line by a null-safe match of the line columns it names.

    Every line is kept (left join); a miss gives a null key.  ``indexes`` holds the
    ``key_index`` of each dimension: when several of its rows share a natural key the
    smallest key is used, so the join never multiplies lines.  All digests are taken before
    the first join, so lines that have to be shuffled leave the texts behind.
    """
    keyed = lines.withColumns({f"__{key}": tuple_digest([F.col(n) for n in names]) for key, names in natural_keys.items()})
    for key in natural_keys:
        keyed = keyed.join(indexes[key].withColumnRenamed("__tuple", f"__{key}"), f"__{key}", "left").drop(f"__{key}")
    return keyed
