"""A corpus, from raw documents to token ids.

Toxic documents go, one of each class of near-duplicates stays, passages that
still repeat are cut out, documents contaminated with benchmark items go, and
the rest is encoded. Every stage works on all that the one before it kept and
is written to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, contamination, jaccard, repeats, toxicity, training
from starforge.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, doesn't find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(training.fold("doc_id", 5) != 0)
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return toxicity.score_toxicity(docs, model, keep_text=True).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: those that share four fifths of their five-word shingles."""
    return jaccard.keep_one_of_each_class(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of more than 50 words that stand in the corpus again."""
    cut = repeats.remove_repeats(docs, words=51).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands verbatim in benchmark items."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.read_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
