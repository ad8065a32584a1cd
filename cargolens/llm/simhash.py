"""Near-duplicate documents by SimHash fingerprints, linked through a general pigeonhole.

If two fingerprints differ in at most ``t`` bits and the bits are split into partitions
with thresholds that sum to ``t`` minus the number of partitions plus one, then at least
one partition differs by no more than its own threshold.  Bits that tend to be set
together share a partition, and a dynamic program deals the thresholds out so that the
estimated number of candidates is smallest; a partition may get none and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.components import connected_components
from cargolens.sinks.files import stored

BITS = 64
# Rows under one key that a task compares with each other; past it keys are refined.
KEY_ROWS = 20_000
# Up to this many rows under a key are compared by array operations over many keys.
SMALL_KEY = 32


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """A bit is one if it is set in more than half of the text's shingle hashes."""
    words = text.encode().lower().split()  # bytes: only A-Z is lowered, only ASCII space splits
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each whole text as a long; of a text without words (or null): zero."""

    @F.arrow_udf("long")
    def find(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or "", shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return find(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have both of any two bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, pairs = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            n, pairs = n + len(values), pairs + bits.T @ bits
        yield pa.RecordBatch.from_pydict({"i": range(-1, BITS * BITS), "n": [float(n), *pairs.ravel()]})

    rows = prints.select("print").mapInArrow(count, "i long, n double").groupBy("i").agg(F.sum("n")).collect()
    sums = dict(map(tuple, rows))
    return int(sums.get(-1, 0)), np.array([sums.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def group_bits(n: int, pairs: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into partitions of even size, correlated bits together."""
    share = np.diag(pairs) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(pairs / n - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(partitions, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) // k:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(group, left)].sum(0)))))
        groups.append(sorted(group))
    return groups


def allocate(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds by partition (-1: skipped) with the lowest estimated cost, and that cost.

    The cost of a threshold is the number of keys it needs plus the pairs expected to
    meet under them, taken from how often each bit is set.
    """
    best = {0: (0.0, [])}  # by thresholds given out so far, each counted plus one
    for group in groups:
        apart = np.array([1.0])  # chance of each distance between two fingerprints
        for p in share[group]:
            apart = np.convolve(apart, [p * p + (1 - p) ** 2, 2 * p * (1 - p)])
        keys = np.cumsum([1, len(group), len(group) * (len(group) - 1) // 2, len(group) ** 3 // 6])
        extended = {}
        for used, (cost, chosen) in best.items():
            for threshold in range(-1, min(distance - used, 3) + 1):
                more = 0 if threshold < 0 else n * keys[threshold] + n * n / 2 * apart[: threshold + 1].sum()
                option = (cost + more, [*chosen, threshold])
                extended[used + threshold + 1] = min(extended.get(used + threshold + 1, option), option)
        best = extended
    return best[distance + 1]


def plan_keys(n: int, pairs: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds; skipped groups are left out."""
    share, options = np.diag(pairs) / max(n, 1), []
    for partitions in range(min(2, distance + 1), distance + 2):
        groups = group_bits(max(n, 1), pairs, partitions)
        options.append((*allocate(n, share, groups, distance), groups))
    _, thresholds, groups = min(options)
    return [(group, t) for group, t in zip(groups, thresholds) if t >= 0]


def signed(bits: Iterable[int]) -> int:
    """The 64-bit integer with the given bits set, as a signed long."""
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def keys_within(bits: Iterable[int], threshold: int) -> list[tuple[int, int]]:
    """Masks and flips that give all keys of a fingerprint if some of ``bits`` may differ."""
    bits = list(bits)
    return [(signed(bits), signed(c)) for k in range(threshold + 1) for c in combinations(bits, k)]


def with_keys(prints: DataFrame, groups: list[list[tuple[int, int]]], first: int = 0) -> DataFrame:
    """One row per fingerprint and key; ``part`` tells keys of different bit groups apart."""
    parts, masks, flips = zip(*((i, *key) for i, keys in enumerate(groups, first) for key in keys))
    keys = F.arrays_zip(F.lit(list(parts)).alias("part"), F.lit(list(masks)).alias("mask"), F.lit(list(flips)).alias("flip"))
    value = F.col("print").bitwiseAND(F.col("key.mask")).bitwiseXOR(F.col("key.flip"))
    return prints.select("print", F.explode(keys).alias("key")).select("print", "key.part", value.alias("value"))


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed fingerprints; counted unsigned, as the sign is a bit like any other."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def reached(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span each linked group among ``prints``: one fewer than it has members."""
    left = np.unique(prints)
    while len(left):
        open_, left = [left[0]], left[1:]
        while open_ and len(left):
            one = open_.pop()
            near = bits_apart(left, one) <= distance
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), one), found
                open_.extend(found)


def near_links(prints: DataFrame, distance: int, key_rows: int = KEY_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per fingerprint in its column ``print``.  Within a key only a
    spanning set of links is returned, never all pairs, so chains stay connected while a
    large group costs as many rows as it has members.  Fingerprints under a key with more
    than ``key_rows`` of them take finer keys instead: all bits but ``distance`` of 16
    four-bit blocks, for every choice of blocks.  At the usual distance of 3 no such key
    can hold more than 4,096 different fingerprints, and none of their links is lost.
    """
    n, pairs = bit_statistics(prints)
    plan = plan_keys(n, pairs, distance)
    keyed = with_keys(prints, [keys_within(bits, threshold) for bits, threshold in plan])
    crowded = keyed.groupBy("part", "value").count().where(F.col("count") > key_rows).select("part", "value")
    blocks = [range(b, b + BITS // 16) for b in range(0, BITS, BITS // 16)]
    finer = [keys_within(chain(*chosen), 0) for chosen in combinations(blocks, 16 - distance)]
    refined = keyed.join(crowded, ["part", "value"], "left_semi").select("print").distinct()
    keyed = keyed.join(crowded, ["part", "value"], "left_anti").select("print", "part", "value")
    keyed = keyed.union(with_keys(refined, finer, len(plan)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty(0, np.int64), np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            prints, keys = rest
            if batch is not None:
                prints = np.concatenate([prints, batch["print"].to_numpy()])
                keys = np.concatenate([keys, [batch["part"].to_numpy(), batch["value"].to_numpy()]], axis=1)
            if not len(prints):
                continue
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
            # The last key may go on in the next batch.
            end = len(prints) if batch is None else starts[-1]
            rest = prints[end:], keys[:, end:]
            sizes = np.diff([*starts[starts < end], end])
            starts = starts[: len(sizes)]
            found = [(prints[:0], prints[:0])]
            for start, size in zip(starts[sizes > SMALL_KEY], sizes[sizes > SMALL_KEY]):
                found.extend(reached(prints[start : start + size], distance))
            for step in range(1, SMALL_KEY):  # small keys all at once: each row with the one ``step`` further on
                small = (sizes > step) & (sizes <= SMALL_KEY)
                if not small.any():
                    break
                counts = sizes[small] - step
                at = np.repeat(starts[small] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                near = bits_apart(prints[at], prints[at + step]) <= distance
                found.append((prints[at[near]], prints[at[near] + step]))
            a, b = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = keyed.repartition("part", "value").sortWithinPartitions("part", "value")
    return ordered.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per row of ``docs``: the id, its ``print`` (a signed long) and
    ``component_id``, the smallest id that can be reached over fingerprints at most
    ``distance`` bits apart.  Texts are taken whole; those without words, null ones
    included, have fingerprint zero and link like any other.  Rows with a null id belong
    to a group but never name it; a group of such rows alone has a null ``component_id``.
    Columns besides the two named are ignored.
    """
    prints = stored(docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_links(distinct.select("print"), distance))
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left")
    grouped = stored(grouped.select("print", "first", F.coalesce("root", "print").alias("root")), "fingerprint-groups")
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(named, "root").select("print", "component_id"), "print").select(
        id_col, "print", "component_id")
