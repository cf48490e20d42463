"""Queries that apply each operator to its whole table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm import bpe, html_text, language_model, minhash, mixing, phrases, pii, setsketch, simhash, topk, toxicity
from kith.sources.tables import read_table


def _hash_remainder(id_column: str, divisor: int) -> F.Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of ids and text per document."""
    rules = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = read_table(spark, folder, "documents", "doc_id", bpe.encode(F.col("text"), rules).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), rules).alias("text"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is kept out of the fit."""
    held_out = _hash_remainder("doc_id", 4) == 2
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic")
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_AT).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third comes from the next one."""
    documents = read_table(spark, folder, "documents", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = documents.withColumn("fingerprint", minhash.fingerprint(F.col("text")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = (
        minhash.with_next(prints, "doc_id", ["text", "fingerprint"], parts)
        .withColumn("n_chars", n.cast("long"))
        .withColumn("edited", F.concat(F.substr("text", F.lit(1), n - third), F.substr("next_text", F.lit(1), third)))
        .withColumn("edited_fingerprint", minhash.fingerprint(F.col("edited")))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    groups = simhash.near_duplicate_groups(documents, "doc_id", "text", words_per_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where entities and disclosing words are."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    found = pii.find_spans(documents, "doc_id", "text")
    rows = documents.select("doc_id", pii.row_key("doc_id", "text").alias("row_key")).join(found, "row_key", "left")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    terms = F.transform("terms", lambda s: s.withField("kind", F.lit("term")))
    return rows.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.coalesce(listed(F.col("spans")), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(listed(F.concat("spans", terms)), F.lit("")).alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being kept for the wanted mixture, and whether it is."""
    documents = read_table(spark, folder, "documents", "doc_id", "text", "source", "lang")
    return mixing.calibrated(documents).select(
        "document.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(
        spark, folder, "embeddings", "vec_id", topk.whole_components(F.col("embedding")).alias("components"),
        (F.col("vec_id") % 20 == 0).alias("is_query"),
    )
    return topk.nearest(vectors, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its layout."""
    return read_table(spark, folder, "pages", "page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that has not seen a seventh of them."""
    held_out = F.coalesce(_hash_remainder("doc_id", 7) == 2, F.lit(False))
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    model = language_model.fit(documents.where(~held_out).select("text"))
    return language_model.score(model, documents).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and which one of each is kept."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    groups = setsketch.near_duplicate_groups(documents, "doc_id", "text", words_per_shingle=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, folder, "documents", "doc_id", "text", "lang"), per_language=2000)
