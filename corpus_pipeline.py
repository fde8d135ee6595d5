"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and decides on them:
texts in no known language go, one document of each near-duplicate group
stays, documents made up of benchmark passages go, personal data are replaced,
and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import decontaminate, language, packing, pii, simhash
from spendlens.llm.storage import written


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is clear."""
    return language.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not made up of passages of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=13)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal them, in the texts."""
    return pii.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs, longest=2048)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
