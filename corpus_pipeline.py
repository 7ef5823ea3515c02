"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. A lost executor
therefore costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm.exact_duplicates import drop_exact_duplicates
from shopflow.llm.jobs import tokenizer_file
from shopflow.llm.mixing import mix_sources
from shopflow.llm.near_duplicates import drop_near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.quality import drop_low_quality
from shopflow.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop noise and toxic documents."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact duplicates."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near duplicates by five-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target sizes."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_similar_texts),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    previous = None
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir), name.replace(" ", "_"))
        if previous:
            scratch.drop(previous)
        previous = name.replace(" ", "_")
    return docs
