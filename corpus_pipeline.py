"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the data folder. It returns documents with the same columns; the last returns
the places of their pieces in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import bpe, language, packing, pii, quality, simhash
from meterflow.llm.batches import use_small_batches
from meterflow.llm.queries import pseudonym_key
from meterflow.session import work_path
from meterflow.sources.requests import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; name the language where it was missing."""
    use_small_batches(spark)
    return language.keep_identified(docs, learn_from=docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    use_small_batches(spark)
    return simhash.keep_one(docs, shingle=4, radius=4)


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    use_small_batches(spark)
    return pii.without_private_data(docs, pseudonym_key(spark))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    use_small_batches(spark)
    definition = bpe.tokenizer_from_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, definition, size=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language_id),
    ("near-duplicates", near_duplicates),
    ("private data", private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
