"""Order-dependent operators against plain walks through made-up rows."""

import random

from pyspark.sql import functions as F

from cargolens.operators.ordering import _bitmap_pieces, number_by_sequence, number_listed, number_runs


def test_runs_span_partitions(spark):
    """One group holds most rows, long runs cross partitions, and values return; nulls are values."""
    draw, rows = random.Random(1), []
    for group, size in (("hot", 3000), ("b", 40), (None, 25), ("c", 1)):
        value = "x"
        for place in range(size):
            if draw.random() < (0.002 if place < 1500 else 0.3):
                value = draw.choice(["x", "y", None])
            rows.append((group, place, value, 0))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "part string, place int, value string, other int").repartition(6)
    found = number_runs(table, ["part"], [F.col("place")], ["value", "other"], "run").collect()
    expected, last = {}, {}
    for group, place, value, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        run, before = last.get(group, (0, object()))
        last[group] = (run + (before != value), value)
        expected[group, place] = last[group][0]
    assert {(r.part, r.place): r.run for r in found} == expected and len(found) == len(rows)


def test_listed_rows_are_numbered_in_sequence(spark):
    """Values made up for the test: dense and sparse blocks, block and byte borders, and far apart ones."""
    draw = random.Random(2)
    values = [*range(70_000), *draw.sample(range(10**6, 10**7), 500), (1 << 40) - 1, 1 << 40, (5 << 40) + 7]
    listed = [v for v in values if v < 33_000 or draw.random() < 0.5] + [values[-1]]
    draw.shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "seq long").repartition(5)
    expected = {v: n for n, v in enumerate(sorted(set(listed)), 1)}
    found = number_listed(rows, spark.createDataFrame([(v,) for v in listed], "seq long"), "seq", "n").collect()
    assert {r.seq: r.n for r in found} == expected and len(found) == len(expected)
    assert sorted(r.n for r in number_by_sequence(rows, "seq", "n").collect()) == list(range(1, len(values) + 1))


def test_rows_meet_short_pieces_of_bitmaps(spark):
    """Values made up for the test: two full pieces with an empty one between them, and a single value in the next block."""
    values = [*range(512), *range(1024, 1536), 40_000]
    rows = spark.createDataFrame([(v >> 15, v & 32767) for v in values], "__block long, bit long")
    pieces = _bitmap_pieces(rows.groupBy("__block").agg(F.bitmap_construct_agg("bit").alias("__bits")))
    found = pieces.select("__slice", F.length("__bits"), "__offset").collect()
    assert sorted(map(tuple, found)) == [(0, 64, 0), (2, 64, 512), (40_000 >> 9, 64, 1024)]
