"""Preparing the documents of a folder of tables as training data.

The stages run in order, and each works on all that the one before it kept:
toxic documents go, one of each group of near copies stays, personal data is
taken out of the texts, sources are sampled to their target weights, and the
remaining texts become token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm import bpe, mixing, pii, simhash, toxicity
from kith.session import scratch_path
from kith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(model.score(F.col("text")) < toxicity.REJECT_AT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, null ids last.

    Ids may be missing or shared, so a row is known by its id and a hash of all its columns.
    Only rows that agree in everything share a key, and one of them is kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("hash"))
    name = "_".join(["row_key", *docs.columns])  # longer than any column's name, so it hides none
    keyed = docs.withColumn(name, key)
    groups = simhash.near_duplicate_groups(keyed, name, "text", words_per_shingle=4, max_bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    return keyed.join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it taken out."""
    return pii.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target weights of sources, languages and topics."""
    return mixing.sample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian uint32, and their number."""
    rules = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), rules).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("source_mixture", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
