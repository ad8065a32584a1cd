"""From raw documents to training sequences: filter, deduplicate, mask, pack.

``run`` applies the stages in order.  Each stage's result is written to the shared folder
and read back as the next one's documents, so a stage only ever sees what its
predecessor kept, and a lost executor never brings an earlier stage back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.packing import pack_documents
from cargolens.llm.personal_data import mask_personal_data
from cargolens.llm.quality_rules import judge_quality
from cargolens.llm.queries import CONTEXT_TOKENS, table, word_vocabulary
from cargolens.llm.secret_scan import mask_secrets
from cargolens.llm.simhash import near_duplicates
from cargolens.sinks.files import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(judge_quality(F.col("text"), language=F.col("lang"))["kept"])


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id are one document, and stay or go together; rows without an id
    can't be told apart and all stay.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind in brackets."""
    # Counting the rows in between keeps Spark from merging both steps into one expression, which it can't run.
    safe = docs.withColumn("text", mask_secrets(F.col("text"))).observe("documents", F.count("*").alias("searched"))
    masked = safe.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokenised documents into sequences; one row per piece, with its token ids."""
    return pack_documents(docs, word_vocabulary(), CONTEXT_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
