"""Prepares a document corpus for training: clean, deduplicate, decontaminate, redact and pack.

``run`` applies the stages to the documents table.  Each stage's result is
written to the shared folder and read again, so a lost executor never reaches
back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontaminate, packing, secret_ledger, simhash, toxicity
from quayside.llm.tables import written
from quayside.session import read_table, run_dir

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on all labels, scores below the threshold."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = simhash.near_duplicates(spark, docs, shingle=3, max_bits=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").hint("merge"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = decontaminate.find_benchmark_passages(spark, docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secret_ledger.scan_versions(spark, docs, "doc_id", run_dir(spark, "secret-ledger"))
    return secret_ledger.redacted(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1024, with the ids of every piece."""
    return packing.pack(spark, docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
