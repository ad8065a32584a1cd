"""Corpus jobs over a folder of tables (``documents``, ``pages``, ``labels``, ``embeddings``).

Each takes a session and the folder and returns one row per document, page, query or
piece.  Tokeniser files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.filter_audit import audit_filters
from cargolens.llm.nearest import nearest_neighbours
from cargolens.llm.packing import pack_documents
from cargolens.llm.personal_data import personal_spans
from cargolens.llm.quality_rules import judge_quality
from cargolens.llm.secret_scan import secret_spans
from cargolens.llm.simhash import near_duplicates
from cargolens.llm.source_mix import mix_sources
from cargolens.llm.spans import joined, of_kinds
from cargolens.llm.text_measures import text_measures
from cargolens.llm.token_counts import count_tokens
from cargolens.llm.url_reputation import judge_urls, url_path
from cargolens.llm.warc_archive import header_field, read_archive, write_archive
from cargolens.llm.whitening import whiten
from cargolens.llm.word_bpe import encode_and_decode
from cargolens.session import fresh_dir
from cargolens.sinks.files import stored

CONTEXT_TOKENS = 4096
# Entries of an embedding beyond this are taken as infinite.
LARGEST_ENTRY = 1e12
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    return tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    quality = judge_quality(F.col("text"), language=F.col("lang"))
    judged = table(spark, folder, "documents").select("doc_id", quality.alias("quality"))
    return judged.select("doc_id", "quality.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    found = nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def span_digests(found: DataFrame, counts: dict[str, str]) -> DataFrame:
    """Counts by kind, a digest of the spans of the counted kinds, and all spans as text."""
    spans = F.col("spans")
    return found.select(
        "doc_id", *(F.size(of_kinds(spans, [kind])).cast("long").alias(name) for kind, name in counts.items()),
        F.sha2(joined(of_kinds(spans, list(counts))), 256).alias("base_sha256"), joined(spans).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    found = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    return span_digests(found, {"assign": "n_assign", "access": "n_access", "hex": "n_hex"})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page address.

    A page's address ends in the number of the document taken from it, so labels of
    documents tell which hosts serve bad pages: those of low quality and toxic ones.
    """
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), "^/[a-z]+/([0-9]+)", 1).try_cast("long")
    pages = table(spark, folder, "pages").select("page_id", "url", number.alias("doc_id"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = encode_and_decode(F.col("text"), word_vocabulary())
    tokens = table(spark, folder, "documents").select("doc_id", encoded.alias("t"))
    ids = F.array_join(F.col("t.token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("t.token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("t.decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records that the archive gives back."""
    path = fresh_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    field = lambda name: header_field(F.col("header"), name)
    page = lambda name: F.regexp_extract(field(name), "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), word_vocabulary(), CONTEXT_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds the context."""
    tokens = count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model").read_bytes())
    counted = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = table(spark, folder, "documents").select("doc_id", personal_spans(F.col("text")).alias("spans"))
    return span_digests(found, {"email": "n_email", "ip": "n_ip", "card": "n_card", "phone": "n_phone"})


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in all 120 orders.

    A: under 200 words.  B: fewer distinct words than half of all.  C: over 3% capital
    letters.  D: holds one of ``#$%&*|``.  E: equal to the text of a document with a smaller
    id.  ``good_lost`` and ``toxic_lost`` count removed documents labelled good and toxic.
    """
    documents = table(spark, folder, "documents").select(
        "doc_id", "lang", F.coalesce(F.length("text"), F.lit(0)).alias("characters"), text_measures(F.col("text")).alias("m"))
    documents = stored(documents.select("doc_id", "lang", "characters", "m.*"), "text-measures")
    copied = documents.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = documents.join(stored(copied.drop("copies"), "copied-texts"), "digest", "left").join(labels, "doc_id", "left")
    fails = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("characters"),
        "D": F.col("symbols") > 0,
        "E": F.col("doc_id") > F.col("first_id"),
    }
    return audit_filters(judged, fails, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}, F.col("lang"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document; sources weigh 5, 2, 1 in turn."""
    return mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1], share=1.5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 principal components of every embedding, scaled to unit variance.

    Entries are taken in steps of 1/64, as whole numbers, so that sums over all rows are exact.
    """
    embedding = F.col("embedding").cast("array<double>")
    steps = F.transform(embedding, lambda c: F.when(F.abs(c) < LARGEST_ENTRY, F.floor(c * 64) + 1_000_000))
    found = whiten(table(spark, folder, "embeddings").select("vec_id", steps.alias("vector")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
