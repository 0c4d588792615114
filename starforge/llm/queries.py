"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (bpe, contamination, jaccard, merkle, outliers, pagetext, quality, ranking, repeats, shards,
                           simhash, toxicity, training)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return bpe.token_digests(_table(spark, folder, "documents"), bpe.read_vocabulary())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand verbatim in benchmark items, and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.benchmark_overlap(docs, _table(spark, folder, "benchmark"))
    items = F.array_distinct("matches.item")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, copies together."""
    placed = shards.assign_shards(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the robust outlier rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return outliers.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return pagetext.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for measuring it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = training.fold("doc_id", 4) == 2
    model = quality.train(docs, labels.where(~held_out))
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for measuring it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = training.fold("doc_id", 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur again."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return jaccard.similarity_classes(_table(spark, folder, "documents").select("doc_id", "text"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, tried out on records of which some were altered.

    The manifest covers the documents as they are. Then every record is verified
    with its proof, after one in seven (by the checksum of its id) had its length
    changed: those must not lead to the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    received = merkle.record_digest(
        [F.when(altered, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else c for c in columns])
    docs = _table(spark, folder, "documents").withColumn("received", received)
    proven = merkle.build_manifest(docs, columns, keep=["doc_id", "received"])
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
                         merkle.fold("received", "proof").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the documents that it reaches over similar ones."""
    found = simhash.similar_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return ranking.rank_documents(docs, _table(spark, folder, "benchmark"), 50)
