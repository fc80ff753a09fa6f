"""Prepare a document corpus for training a language model, stage by stage.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns; the last returns their tokens. Between stages the documents are written to the shared
folder, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import bpe, mixing, near_dedup, quality_rules, secret_scan
from yearpanel.llm.corpora import stored
from yearpanel.llm.queries import SOURCE_WEIGHTS, vocabulary_path
from yearpanel.session import load_table


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns of ``docs`` but the text in one struct, ``row``.

    Inside it, no name can clash with the columns that an operator adds.
    """
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*rest).alias("row"))


def from_row(found: DataFrame, text: str | Column, columns: list[str]) -> DataFrame:
    """The documents' own columns again, with a new text and its length in n_chars."""
    text = F.col(text) if isinstance(text, str) else text
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(name, F.col("row")[name]).alias(name) for name in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that the quality rules reject."""
    judged = quality_rules.apply_line_rules(with_row(docs), ["row"])
    return from_row(judged.where("kept"), "clean_text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    repeated = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts with a placeholder; all documents stay."""
    found = secret_scan.find_secrets(with_row(docs), carry=("row",))
    return from_row(found, secret_scan.redact(F.col("text"), F.col("spans")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = mixing.mix_sources(docs, SOURCE_WEIGHTS).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = with_row(docs).join(
        copies.where("copies > 0").withColumnRenamed("doc_id", "taken_id"), F.col("doc_id").eqNullSafe(F.col("taken_id"))
    )
    repeated = taken.select("row", "text", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select(*[
        (F.col("text") if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns
    ])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: doc_id, token_ids and intact."""
    return bpe.encode_documents(docs, ["doc_id"], bpe.read_vocabulary(vocabulary_path()))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
