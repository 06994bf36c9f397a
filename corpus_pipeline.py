"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
to the shared scratch folder and read back as the next stage's documents. All
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.llm import line_templates, mixing, packing, quality, simhash
from talentlake.llm.queries import QUALITY_THRESHOLD, quality_model, table, vocabulary
from talentlake.llm.stored import stored

ROWS_AT_ONCE = 500  # texts sent to a Python worker together; they are held by the worker and by the JVM


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is under the threshold."""
    return quality.keep_good_documents(docs, quality_model(spark, folder), QUALITY_THRESHOLD)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that recur across documents out of all but the first."""
    return line_templates.drop_recurring_lines(docs).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of equal length, with the documents each one holds."""
    return packing.pack_sequences(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
