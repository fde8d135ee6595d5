"""Ready-made runs of the operators over a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns one table.  Positions,
digests and counts are derived from what the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    best_fit,
    decontaminate,
    html_text,
    language,
    neighbours,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    warc,
    whitening,
)
from spendlens.llm.storage import shared_folder, written


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group, to keep one of each group."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens cut from every document, with a checksum of their ids."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), longest=2048)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of four is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    learned = language.train(docs.where(fold("doc_id", 4) != 2), F.col("doc_id"))
    found = language.identify(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 13-word runs of benchmark items, and whether it is contaminated."""
    found = decontaminate.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=13, rarest=5, within=26
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "near_items",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, nearest=20).withColumn("rank", F.col("rank").cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives that store repeated payloads once, and list what they hold."""
    folder = shared_folder(spark, "archives")
    warc.write_archives(warc.resolve_revisits(_table(spark, data_dir, "pages"), least_bytes=1000), folder)
    found = warc.archived_headers(written(warc.read_archives(spark, folder, payloads=False), "archive-headers"))
    return found.select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def _count(column: str, name: str) -> Column:
    return F.size(column).cast("long").alias(name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, and terms that reveal them."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id",
        *[_count(k, f"n_{k}") for k in base],
        F.sha2(spans.by_kind(base), 256).alias("base_sha256"),
        spans.by_kind([*base, "generalised", "removed"]).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords and tokens, access keys, long hexadecimal values and other secrets."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *[_count(k, f"n_{k}") for k in base],
        F.sha2(spans.by_place(base), 256).alias("base_sha256"),
        spans.by_place([r.name for r in secret_scan.RULES]).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones; one fold of five is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.train(docs, labels.where(fold("doc_id", 5) != 0))
    return quality.score(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, footers and other surroundings."""
    pages = _table(spark, data_dir, "pages")
    found = html_text.extract(pages.select("page_id", "url", "html"), html_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as best fit finds, with a checksum of the ids."""
    packed = best_fit.pack_documents(_table(spark, data_dir, "documents"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 principal components of all of them, scaled to variance 1."""
    vectors = _table(spark, data_dir, "embeddings").where(whitening.usable("embedding"))
    return whitening.whiten(vectors.select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x")), components=32)
