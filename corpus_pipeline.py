"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept. Rows keep the columns of the
documents up to the last stage, which returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import jaccard_join, language_id, mixing, packing, secret_scan
from marquee.session import fresh_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fit no language; the models learn from the labelled documents."""
    model = language_id.fit(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_id.identify(spark, model, F.col("text")).alias("found"))
    return found.where("found.accepted").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    copies = jaccard_join.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; all documents stay."""
    found = secret_scan.scan(docs, fresh_dir(spark, "secret-ledger"), path=("doc_id",)).where(F.size("findings") > 0)
    joined = docs.join(found.dropDuplicates(["doc_id"]), "doc_id", "left")
    text = F.when(F.col("findings").isNull(), F.col("text")).otherwise(secret_scan.redacted(F.col("text"), F.col("findings")))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")


STAGES = [
    ("language identification", identify_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
