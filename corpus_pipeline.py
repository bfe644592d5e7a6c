"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, written as
Parquet, and its decisions shape what the next one sees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelmark.llm.line_dedup import deduplicated_lines
from parcelmark.llm.mixing import mix_sources
from parcelmark.llm.ordering import scratch_tables
from parcelmark.llm.packing import pack_documents
from parcelmark.llm.quality_model import good_documents
from parcelmark.llm.weighted_minhash import one_of_each_group
from parcelmark.session import new_workspace


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the texts labelled good finds strange."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each repeated line."""
    return deduplicated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the mix out in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        with scratch_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
