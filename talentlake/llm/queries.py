"""Jobs that run the operators over whole tables of a folder.

Each takes a session and a folder of Parquet tables named ``<table>.parquet``.
Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import hash_search, html_text, id_shards, line_templates, mixing, packing, pivot_search, quality, repeated_passages, simhash
from talentlake.session import scratch_path

QUALITY_THRESHOLD = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector."""
    return hash_search.nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 20 = 0", neighbours=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.with_checksum(packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json")))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of quantised vectors for every fiftieth vector, exactly."""
    return pivot_search.best_products(table(spark, folder, "embeddings"), "vec_id % 50 = 0", neighbours=5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def is_held_out() -> Column:
    """A fifth of all documents, chosen by id, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.AdditiveModel:
    return quality.fit(table(spark, folder, "documents"), table(spark, folder, "labels").where(~is_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, folder), keep_text=False)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to shard files, look every document up
    in them by its id and describe what was found."""
    docs = table(spark, folder, "documents")
    shards = id_shards.write_shards(docs, scratch_path(spark, f"token-ids-{uuid.uuid4().hex}"), vocabulary("word_bpe_49k.json"))
    return id_shards.look_up(shards, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are taken out."""
    docs = repeated_passages.drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
