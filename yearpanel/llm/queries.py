"""The corpus operators with production parameters, over a folder of Parquet tables.

Each function takes a session and the folder, and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import (
    bpe, filter_audit, license_scan, mixing, near_dedup, neighbours, ngram_join, quality_model, quality_rules,
    secret_scan, source_divergence, suffix_dedup, url_filter,
)
from yearpanel.session import load_table

#: Rules of the URL filter: verdict, host and path.
URL_RULES = (
    ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
)
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: The vocabulary file that documents are encoded with, in the folder of TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    return quality_rules.apply_line_rules(
        load_table(spark, folder, "documents"), ["doc_id"]
    ).drop("clean_text")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding and its decoding."""
    return bpe.digest_round_trip(
        load_table(spark, folder, "documents"), ["doc_id"], bpe.read_vocabulary(vocabulary_path())
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    mixed = mixing.mix_sources(load_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page by URL rules and by the pages it redirects to or stands for."""
    pages = load_table(spark, folder, "pages")
    judged = url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the first three kinds."""
    found = secret_scan.find_secrets(load_table(spark, folder, "documents"))
    base = [rule.kind for rule in secret_scan.RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind_no"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from fitting."""
    docs = load_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = load_table(spark, folder, "labels").where(~held_out)
    model = quality_model.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_model.score_quality(docs, ["doc_id"], model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates for every document, at a similarity of 0.75."""
    return near_dedup.near_duplicates(load_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all vectors."""
    vectors = load_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents, one row per document and license."""
    return license_scan.find_licenses(load_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return suffix_dedup.remove_repeats(load_table(spark, folder, "documents"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of similar documents for every document, at a similarity of 0.8."""
    return ngram_join.join_similar(load_table(spark, folder, "documents"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(load_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    return filter_audit.audit_filters(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
