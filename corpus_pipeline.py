"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents it keeps, with their columns; the last returns their token
ids in pieces, with the place of each in the packed sequences. ``run`` writes every
step's result under the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealscope.llm import decontamination, exact_dedup, packing, simhash, toxicity
from dealscope.llm.tables import read_table, written


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents as token pieces packed into sequences."""
    return packing.packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage for the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
