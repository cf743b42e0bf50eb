"""From raw documents to packed training sequences, stage by stage.

Each stage takes every document the one before kept and returns documents again; the last returns the
packed pieces. Between stages the documents are written as Parquet on shared storage, so a lost executor
never costs more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import credentials, mixing, near_duplicates, packing, quality
from shoplens.llm.staging import stage, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their language and source."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each family: five-word shingles, 80 % overlap."""
    return near_duplicates.keep_one_of_each(docs, width=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return credentials.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and thin out poor ones to their target share; those that are most likely good all stay."""
    return mixing.drop_surplus(docs, table(spark, sf_dir, "labels"), {**mixing.TARGETS, "toxic": 0.0})


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
