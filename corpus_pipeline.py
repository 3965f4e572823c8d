"""Prepares a corpus for training: five stages that filter documents and turn them into tokens.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps, with the columns of ``docs``; the
last one adds token ids. ``folder`` holds the tables that a stage learns from. ``run`` writes the result of
each stage to shared storage and reads it for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm import decontamination, quality_rules, sentencepiece_codec, shingle_join, toxicity
from lobbylens.session import work_path
from lobbylens.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    rules = quality_rules.train_quality_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.with_statistics(docs).where(quality_rules.verdict(rules)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    marked = decontamination.mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.where("n_hit = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the very text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    encoded = sentencepiece_codec.encode_documents(docs, model)
    return encoded.withColumn("intact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
