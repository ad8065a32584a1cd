"""What each of several filters removes, in every order in which they could be applied.

The documents that fail a filter are kept as sorted lists of numbers, one list per part of
the corpus, filter and range of numbers.  A filter removes those on its own list that are
on no list of an earlier filter, so every figure is the size of a difference between a
list and a union of lists.  Both come from merges that gallop: each step jumps ahead in
every list to a common bound and handles what lies before it.  Ranges are merged
independently and their sizes are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

# Documents in one range of numbers: 2 ** RANGE_BITS at most.
RANGE_BITS = 16
# How far ahead, in the list that reaches least far, a merge step goes.
STRIDE = 4096


def gallop(ids: np.ndarray, start: int, bound: int) -> int:
    """First place from ``start`` on whose id exceeds ``bound``: doubling steps, then a binary search."""
    step = 1
    while start + step < len(ids) and ids[start + step] <= bound:
        step *= 2
    low = start + step // 2
    return low + int(np.searchsorted(ids[low : start + step + 1], bound, side="right"))


def merge_steps(lists: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Cut sorted lists into aligned slices: every id of a slice is below all ids of later ones."""
    places = [0] * len(lists)
    while any(place < len(ids) for place, ids in zip(places, lists)):
        bound = min(int(ids[min(place + STRIDE, len(ids)) - 1]) for place, ids in zip(places, lists) if place < len(ids))
        ends = [gallop(ids, place, bound) if place < len(ids) else place for place, ids in zip(places, lists)]
        yield [ids[place:end] for place, end, ids in zip(places, ends, lists)]
        places = ends


def union(lists: list[np.ndarray]) -> np.ndarray:
    """Every id that is on one of the sorted lists, once and in order."""
    steps = [np.unique(np.concatenate(slices)) for slices in merge_steps(lists)]
    return np.concatenate(steps) if steps else np.empty(0, np.int64)


def difference(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of one sorted list that another lacks."""
    steps = [a[~np.isin(a, b, assume_unique=True)] if len(b) else a for a, b in merge_steps([ids, others])]
    return np.concatenate(steps) if steps else ids


def list_sizes(ids: dict[str, np.ndarray], filters: list[str], marks: list[str]) -> Iterator[tuple]:
    """What each filter removes after each set of others, from the sorted lists of one range.

    ``ids`` has a list per filter and mark, and under ``""`` that of all documents.  Yields
    the earlier filters, the filter, and the counts that ``audit_filters`` sums up.
    """
    removed: dict[tuple[str, str], tuple[int, ...]] = {}
    for size in range(len(filters)):
        for earlier in combinations(filters, size):
            gone = union([ids[name] for name in earlier])
            for name in filters:
                if name not in earlier:
                    here = difference(ids[name], gone)
                    marked = (len(here) - len(difference(here, ids[mark])) for mark in marks)
                    removed["".join(earlier), name] = (len(gone), len(here), *marked)
    for (earlier, name), counts in removed.items():
        after = {others: sizes[1] for (others, other), sizes in removed.items() if other == name}
        orders = sum(factorial(len(others)) * factorial(len(filters) - 1 - len(others)) * n for others, n in after.items())
        yield earlier, name, len(ids[""]), len(ids[name]), after[max(after, key=len)], orders, *counts


def audit_filters(docs: DataFrame, fails: dict[str, Column], marks: dict[str, Column], part: Column) -> DataFrame:
    """Count what filters remove from each part of ``docs``, for every order of the filters.

    ``fails`` maps a letter for each filter to the condition under which a row fails it;
    ``marks`` names conditions whose rows are counted among the removed ones.  A condition
    that is null doesn't hold.  Returns one row per ``part`` (null counts as the empty
    string), ``filter_order`` and ``step`` in it, whose filter is that letter:

    * ``kept``: rows that pass this filter and all earlier ones; ``removed``: rows that it
      removes here; ``redundant``: rows that fail it but were removed earlier;
    * ``unique_fails``: rows that fail this filter alone;
    * one count per mark: rows removed here that have it;
    * ``shapley``: rows that the filter removes, summed over all orders.

    Every row is a document of its own, whatever its id, so repeated and null ids do no
    harm.  A part without failures has its rows too; no documents give no rows.
    """
    filters, marked = list(fails), list(marks)
    lists = F.array_compact(F.array(F.lit(""), *(F.when(holds, F.lit(name)) for name, holds in (fails | marks).items())))
    # Written with their numbers: a document keeps its own through any later retry.
    rows = stored(docs.select(F.coalesce(part, F.lit("")).alias("part"), lists.alias("lists"),
                              F.monotonically_increasing_id().alias("row")), "failures")
    postings = rows.select("part", F.shiftright("row", RANGE_BITS).alias("range"), F.explode("lists").alias("list"), "row")
    postings = postings.groupBy("part", "range", "list").agg(F.sort_array(F.collect_list("row")).alias("ids"))

    counts = ["documents", "failing", "unique_fails", "shapley", "gone", "removed", *marked]

    def sizes(key: tuple, group: pa.Table) -> pa.Table:
        ids = dict.fromkeys([*filters, *marked], np.empty(0, np.int64))
        ids |= {name: np.array(found, np.int64) for name, found in zip(group["list"].to_pylist(), group["ids"].to_pylist())}
        columns = zip(*((key[0].as_py(), *found) for found in list_sizes(ids, filters, marked)))
        return pa.table([pa.array(column) for column in columns], ["part", "earlier", "filter", *counts])

    schema = ", ".join(["part string, earlier string, filter string", *(f"`{c}` long" for c in counts)])
    summed = postings.groupBy("part", "range").applyInArrow(sizes, schema).groupBy("part", "earlier", "filter").agg(
        *(F.sum(c).alias(c) for c in counts))
    steps = [("".join(order), step + 1, "".join(sorted(order[:step], key=filters.index)), name)
             for order in permutations(filters) for step, name in enumerate(order)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier string, filter string")
    return summed.join(orders, ["earlier", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *marked, "shapley")
