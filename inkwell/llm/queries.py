"""The operators applied to a folder of tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.credentials import scan
from inkwell.llm.decontamination import find_contamination
from inkwell.llm.language import identify, train
from inkwell.llm.licenses import find_licenses
from inkwell.llm.mixing import mix_amounts
from inkwell.llm.near_duplicates import near_duplicate_groups
from inkwell.llm.passages import by_document, repeated_passages
from inkwell.llm.repeats import remove_repeats
from inkwell.llm.toxicity import score
from inkwell.llm.toxicity import train as train_toxicity
from inkwell.llm.vectors import near_duplicate_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group at a similarity of 0.85."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links and its component at a cosine of 0.98."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), least_cosine=0.98)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with source weights 1, 2, 3, repeating."""
    return mix_amounts(_table(spark, data_dir, "documents")).drop("copies", "text_key", "source")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item and the overlap."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by their ids; the rest are held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts, a digest and a list of spans."""
    return scan(_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    cut = remove_repeats(_table(spark, data_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages of 50 words or more that also occur in another one, and its group."""
    return by_document(repeated_passages(_table(spark, data_dir, "documents")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents."""
    return find_licenses(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels by their ids; the rest are held out."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
