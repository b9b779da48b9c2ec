"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is saved and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import language, lines, mixing, packing, simhash
from ripple.llm.storage import Workspace
from ripple.session import table_path


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages of the corpus; null texts and texts without letters go."""
    labels, matrix = language.train(docs)
    found = language.identify(docs, labels, matrix, keep=docs.columns)
    return found.where(F.col("language") != language.UNKNOWN).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with repeated lines kept once in the corpus; those left without a word go."""
    kept = lines.deduplicate_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are at most three bits apart."""
    return simhash.without_near_duplicates(docs, words_per_shingle=3, max_distance=3)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that all sources have the same share, in random order."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, as pieces of documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", in_known_language),
    ("line de-duplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    work, docs = Workspace(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
