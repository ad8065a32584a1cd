"""CSV round trips, mart exports, the analysis run and appending a star."""

import os

import pytest
from pyspark.sql import functions as F

from cargolens.functions.text import tidy_status
from cargolens.jobs import analysis, loading
from cargolens.plans import lines, marts
from cargolens.sinks.csv_files import read_csv_text, write_csv
from cargolens.sinks.star_tables import KeyClashError, append_star, table_counts
from cargolens.sources.feed import read_feed_csv, read_raw_feed_csv
from cargolens.sources.tables import read_star


def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_feed_csv_roundtrip_returns_the_feed(spark, data_dir):
    folder = odd_dir(data_dir)
    got = loading.feed_csv_roundtrip(spark, folder)
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet")).select(*loading.ROUNDTRIP_COLUMNS)
    assert got.schema == feed.schema
    assert got.count() == feed.count()
    assert got.exceptAll(feed).count() == 0
    assert feed.exceptAll(got).count() == 0


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up rows holding the text a CSV file most easily mangles.
    rows = [
        (1, "  leading", "Gonçalves", 1.5),
        (2, "trailing  ", "O'Neil, \"Jr\"", None),
        (3, "double  space", "tab\there", 0.1),
        (4, "", None, -2.25),
        (5, None, "line\nbreak", 1e-7),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, x double")
    path = str(tmp_path / "awkward")
    write_csv(df, path, encoding="ISO-8859-1")
    text = read_csv_text(spark, path, encoding="ISO-8859-1")
    back = text.select(
        F.col("id").cast("bigint").alias("id"), "a", "b", F.col("x").cast("double").alias("x")
    )
    assert sorted(back.collect()) == sorted(df.collect())


def test_feed_csv_with_spoken_headers(spark, data_dir, tmp_path):
    folder = small_dir(data_dir)
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet"))
    spoken = feed.toDF(*[c.replace("_", " ").title() for c in feed.columns])
    path = str(tmp_path / "feed_csv")
    write_csv(spoken, path, encoding="ISO-8859-1")
    back = read_feed_csv(spark, path)
    assert back.columns == feed.columns
    assert back.exceptAll(feed).count() == 0


def test_append_star_twice_fails_and_keeps_counts(spark, data_dir, tmp_path):
    folder = small_dir(data_dir)
    target = str(tmp_path / "star")
    first = {r["table_name"]: r["row_count"] for r in loading.append_star_tables(spark, folder, target).collect()}
    star = read_star(spark, folder)
    assert first == {name: df.count() for name, df in star.tables().items()}
    with pytest.raises(KeyClashError):
        append_star(spark, star, target)
    again = {r["table_name"]: r["row_count"] for r in table_counts(spark, target).collect()}
    assert again == first
    stored = read_star(spark, target)
    assert stored.facts.exceptAll(star.facts).count() == 0


def test_raw_feed_csv_reads_missing_value_tokens_as_null(spark, data_dir, tmp_path):
    folder = small_dir(data_dir)
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet")).limit(4)
    # Made-up spellings of a missing value, put into a copy of real rows.
    tokens = ["NA", "", "NULL", "n/a"]
    marked = feed.withColumn("__i", F.monotonically_increasing_id())
    rows = marked.collect()
    patched = [
        r.asDict() | {"customer_city": tokens[i], "order_region": "Coast  "} for i, r in enumerate(rows)
    ]
    df = spark.createDataFrame(patched, marked.schema).drop("__i")
    path = str(tmp_path / "raw")
    write_csv(df, path, encoding="ISO-8859-1")
    raw = read_raw_feed_csv(spark, path)
    assert [r["customer_city"] for r in raw.collect()] == [None] * 4
    assert {r["order_region"] for r in raw.collect()} == {"Coast  "}
    exact = read_feed_csv(spark, path)
    assert sorted(r["customer_city"] for r in exact.collect()) == sorted(tokens)


def test_delay_matrix_has_a_column_for_every_mode(spark):
    # Made-up lines, one in a mode the stored routes don't have.
    lines = [("Europe", "First Class", 1), ("Europe", "Drone", 0), ("Africa", "Drone", 1), ("Africa", None, 1)]
    matrix = marts.delay_matrix(spark.createDataFrame(lines, "market string, shipping_mode string, is_delayed int"))
    assert [r.asDict() for r in matrix.collect()] == [
        {"market": "Africa", "Drone": 100.0, "First Class": None}, {"market": "Europe", "Drone": 0.0, "First Class": 100.0}]


def test_status_loses_every_unicode_edge_space(spark):
    # Made-up spellings with white space of several kinds around them.
    texts = ["\u0085late delivery\x1c", " \tLATE delivery ", "late\u0085delivery"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(tidy_status(F.col("s")))
    assert [r[0] for r in rows.collect()] == ["Late Delivery", "Late Delivery", "Late\u0085Delivery"]
