"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, base_dir)``, reads whole tables from
``base_dir`` and returns one row per document, page or piece, with digests in
place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm import decontamination, fill_in_middle, hard_negatives, language, licenses, nearest, order_minhash
from shoplens.llm import packing, personal_data, secrets, sharding, simhash, url_rules
from shoplens.llm.storage import ship_package
from shoplens.sources.workspace import Workspace

SHARDS = 16

#: Rules for crawled pages: host, path, verdict.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept from training by a hash of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    work = Workspace(spark, "simhash")
    prints = work.store(simhash.fingerprints(read_table(spark, base_dir, "documents")))
    return (simhash.near_duplicate_groups(prints, work)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    samples = language.language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.detect_language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and the places of all spans."""
    found = personal_data.find_personal_data(
        read_table(spark, base_dir, "documents"), personal_data.train_personal_data_tagger())
    by_rule = F.filter("spans", lambda s: s["by_rule"])

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(by_rule), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents moved from shards by source into shards of near-equal bytes, as the rewritten shards hold them."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", size, F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int").alias("old_shard"))
    held = sharding.rewrite_shards(rows, f"{Workspace(spark, 'shards').root}/rewritten", SHARDS)
    return held.select("doc_id", size, F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
                       "old_shard", "moved")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string in the documents that could be a credential, with the model's judgement and a digest."""
    model = secrets.train_secret_model(secrets.made_up_findings(spark))
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"), model)
    return found.select("doc_id", "word_at", F.length("candidate").alias("length"),
                        F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "is_secret")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page is allowed, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
        for h, p, v in PAGE_RULES))))
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), rules)


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words and the items they come from."""
    found = decontamination.benchmark_overlap(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"),
        Workspace(spark, "benchmark"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likeness of every document's fingerprint to that of an edited copy and of the next document."""
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = order_minhash.edit_likeness(read_table(spark, base_dir, "documents"), ranges)
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        order_minhash.as_text(F.col("fingerprint")).alias("fingerprint"),
                        order_minhash.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences of power-of-two lengths up to 2048."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "batch_id")


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in every document, with the places of the fixed phrases."""
    found = licenses.find_licenses(read_table(spark, base_dir, "documents"), Workspace(spark, "licenses"))
    none = F.array().cast(found.schema["phrases"].dataType)
    phrases, others = F.coalesce("phrases", none), F.coalesce("detections", none)
    places = F.transform(phrases, lambda d: d["first_word"])

    def labels(rows: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(F.transform(rows, lambda d: d["label"]))))

    both = F.concat(phrases, others)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, and the text rebuilt from that."""
    found = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents"))
    restored = fill_in_middle.restore_text("output", "form")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), 20, Workspace(spark, "nearest"))
    return found.withColumnRenamed("id", "vec_id")


def mined_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels moved on by one as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").where(~odd).select(
        F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    found = hard_negatives.hard_negatives(
        vectors, vectors.where(F.col("id") % 100 == 0), Workspace(spark, "hard_negatives"))
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
