"""Preparation of a document collection for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents that it keeps, with the columns of ``documents``; the last
returns the places of their tokens in training sequences. ``run`` writes each
result as parquet to the shared checkpoint folder and reads it again for the
next stage, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import near_dedup, packing, quality_rules, repeat_removal, secret_scan
from pricetide.llm.frames import shared_folder
from pricetide.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    # Only ids and hashes go through the rules' shuffles; documents equal in all that is judged share a verdict.
    judged_parts = F.xxhash64("text", "lang", "source")
    rows = docs.select(F.col("doc_id").alias("id"), judged_parts.alias("parts"), "text", "lang", "source")
    judged = quality_rules.judge_documents(rows, "text", ["lang", "source"])
    rejected = judged.filter(~F.coalesce("kept", F.lit(False))).select("row.id", "row.parts")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["id"]) & (judged_parts == rejected["parts"]), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_dedup.drop_near_copies(docs, "doc_id", "text")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once among them."""
    left = repeat_removal.remove_repeats(docs, "text")
    return _with_text(docs, left, "kept_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _with_text(docs, secret_scan.mask_secrets(docs, "text"), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(packing.cut_pieces(docs, "doc_id", "text"))


def _with_text(docs: DataFrame, changed: DataFrame, column: str) -> DataFrame:
    """The columns of ``docs`` from ``changed``, whose ``row`` has all but the text."""
    new = {"text": F.col(column), "n_chars": F.length(column).cast("long")}
    return changed.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
