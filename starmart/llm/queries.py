"""Corpus jobs over the text tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, hard_negatives, html_content, lattice_dedup, license_scan, line_dedup, packing, permutation_index, simhash, toxicity


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and a digest of what stays."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    applied = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return applied.select("doc.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), capacity=2048)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    file = tokenizer_path("byte_bpe_50k.json")
    ids = table(spark, sf_dir, "documents").select("doc_id", bpe.encode_column(F.col("text"), file).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(F.col("ids"), file), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = table(spark, sf_dir, "pages").select("page_id", "url", html_content.main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are a known licence text, and which carry a known licence notice."""
    return license_scan.scan_licenses(table(spark, sf_dir, "documents"), license_scan.known_licenses(spark))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows by inner product for every twentieth embedding."""
    return permutation_index.nearest_neighbours(table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.93 or more, linked and grouped."""
    return lattice_dedup.near_duplicate_vectors(table(spark, sf_dir, "embeddings"), cosine=0.93)


def hard_negatives_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five hard negatives for each of the five nearest rows of the same label, for every hundredth embedding.

    One label in seven is moved on by one, so that some nearest rows are mislabelled.  Vectors
    are compared as whole numbers, 256 to the unit.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, sf_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(rows, "vec_id % 100 = 0", scale=256, k_positives=5, k_negatives=5, least_share=0.8)
