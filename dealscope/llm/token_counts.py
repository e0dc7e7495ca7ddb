"""Token counts of texts, kept in a cache table keyed by content and tokenizer digests.

Counting tokens is slow next to hashing, and collections repeat texts and come
back with few changes. Each text is looked up by the digest of its content and
of the tokenizer file; only distinct texts that are not in the cache are
encoded, and their counts are appended for the next call.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import encoder_for
from dealscope.llm.tables import read_table
from dealscope.session import list_files, new_run_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
TOKEN_LIMIT = 1024


def _read_cache(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """Counts stored for one tokenizer; a digest that two jobs appended counts once."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir) if list_files(spark, cache_dir) \
        else spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text, any further columns).

    A null text counts as empty and has no tokens. Repeated rows each get their
    count; a null doc_id stays null. ``cache_dir`` is a folder all executors
    reach; it is created by the first call and only ever appended to.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # first() is merged on the map side, so a text copied a million times is
    # shuffled once per input partition.
    misses = keyed.join(_read_cache(spark, cache_dir, version), "digest", "left_anti") \
        .groupBy("digest").agg(F.first("text").alias("text"))

    def encode(batches):
        encoder = encoder_for(tokenizer_path)
        for batch in batches:
            counts = pa.array(encoder.count(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts), pa.string()), batch.column("digest"), counts],
                                             ["tokenizer", "digest", "n_tokens"])

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")) \
        .join(_read_cache(spark, cache_dir, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024 tokens.

    The cache starts empty in a new folder, so copies within the documents are
    encoded once and nothing is carried over from earlier calls.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
