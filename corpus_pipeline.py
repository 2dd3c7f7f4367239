"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and works on all that its
predecessor kept.  ``run`` writes each stage's result as Parquet in the shared
folder and reads it again, so a stage never repeats the work before it.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import decontamination, language, packing, secrets, simhash
from shoplens.llm.queries import held_out, read_table, tokenizer_json
from shoplens.sources.workspace import Workspace


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_known_languages(
        docs, language.language_samples(docs.where(~held_out(F.col("doc_id")))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, Workspace(spark, "corpus_simhash"))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, base_dir, "benchmark"), Workspace(spark, "corpus_benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return secrets.redact_secrets(docs, secrets.train_secret_model(secrets.made_up_findings(spark)))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the remaining texts into token sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = work.store(stage(spark, docs, base_dir))
        if number:
            work.release(docs)
        docs = result
    return docs
