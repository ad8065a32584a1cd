"""Each stage of the corpus pipeline over a whole table: what goes, what stays and in which form."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from cargolens.llm.personal_data import personal_spans
from cargolens.llm.quality_rules import judge_quality
from cargolens.llm.secret_scan import secret_spans
from cargolens.llm.simhash import near_duplicates
from cargolens.sinks.files import stored


def test_every_stage_does_its_work(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    (_, filter_), (_, deduplicate), (_, mask), (_, pack) = corpus_pipeline.STAGES
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}

    good = stored(filter_(spark, docs, folder), "good")
    assert good.schema == docs.schema
    rejected = docs.where(~judge_quality(F.col("text"), language=F.col("lang"))["kept"])
    assert ids(good) == ids(docs) - ids(rejected) and ids(rejected)

    once = stored(deduplicate(spark, good, folder), "once")
    groups = {}
    for r in near_duplicates(good).collect():
        groups.setdefault(r.component_id, []).append(r.doc_id)
    assert ids(once) == {min(group) for group in groups.values()} and len(groups) < good.count()

    masked = stored(mask(spark, once, folder), "masked")
    assert masked.columns == docs.columns and ids(masked) == ids(once)
    found = lambda df: df.where((F.size(secret_spans(F.col("text"))) > 0) | (F.size(personal_spans(F.col("text"))) > 0)).select("doc_id", "text")
    private = found(once)
    assert private.count() > 0 and found(masked).count() == 0
    assert masked.join(once, ["doc_id", "text"], "left_anti").count() == private.count(), "other texts stay as they are"
    assert masked.where(F.col("n_chars") != F.length("text")).count() == 0

    pieces = pack(spark, masked, folder)
    assert ids(pieces) == ids(masked)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
