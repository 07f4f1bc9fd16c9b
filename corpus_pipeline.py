"""Turning raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept, and returns
documents with the same columns.  ``run`` applies all stages to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.llm.columns import unused
from inkwell.llm.credentials import redact
from inkwell.llm.decontamination import drop_contaminated
from inkwell.llm.language import UNDETERMINED, identify, train
from inkwell.llm.mixing import mix_documents
from inkwell.llm.near_duplicates import drop_near_duplicates
from inkwell.session import materialize

#: The least share of a text's n-grams that its language must explain.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters (NULL and '' included) and those that look like none of the languages of the corpus.

    Repeated rows and rows with NULL in other columns are judged like any other.
    """
    language, score = unused(docs, "language", "language_score")
    judged = identify(docs, train(docs), language, score)
    known = (judged[language] != UNDETERMINED) & (judged[score] >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group at a similarity of 0.8 or more: that with the smallest id.

    Rows with a NULL id and texts without words all stay.
    """
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the ``benchmark`` table; those without text or id stay unless they do."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, and a NULL text stays NULL."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares follow their weights.

    Documents with a NULL source form a source of their own; equal rows are written as copies of one.
    """
    return mix_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each stage's documents are written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
