"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as parquet, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm import (bpe, mixing, near_dedup, packing, page_text, quality_model, quality_rules, repeat_removal, secret_scan,
                           vector_dedup)
from pricetide.sources.tables import read_table

#: Score from which a text counts as good.
GOOD_SCORE = 0.3
#: Weights of the sources in a training mix, repeated over the sources in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    return bpe.digest_texts(read_table(spark, folder, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page; tag weights are learned from pages that mark their main text themselves."""
    pages = read_table(spark, folder, "pages")
    found = page_text.extract_main_text(pages.select("page_id", "url", "html"), "html", page_text.weights_from(pages, "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(packing.cut_pieces(read_table(spark, folder, "documents"), "doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), "doc_id", "text")
    names = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal embeddings of the same label."""
    found = vector_dedup.link_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), "text", ["lang", "source"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "distance")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes or more that occur elsewhere too."""
    left = repeat_removal.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), "text")
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that every document belongs to; the document with the smallest id is kept."""
    groups = near_dedup.document_groups(read_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by the hash of the id, is held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = lambda column: F.expr(f"crc32(cast({column} as string)) % 5 = 0")
    model = quality_model.fit_on(documents, labels, "doc_id", "text", "quality", ~held_out("id"))
    return quality_model.score_texts(documents, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from every document; sources weigh 5, 2 and 1 in turn, by name."""
    documents = read_table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = documents.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))
    mixed = mixing.mix_sources(documents, "doc_id", "text", "source", weights)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
