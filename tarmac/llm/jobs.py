"""Jobs that apply each text operator, with production parameters, to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language_id, license_scan, line_rules, near_duplicates, piece_codec, private_data, quality_model, repeated_passages, source_mix, url_rules, vector_search
from tarmac.llm.tables import read_table, stored


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a model learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", quality_model.statistics("text").alias("statistics"))
    docs = stored(docs, "text-statistics").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = quality_model.fit(docs.filter(~F.col("held_out")).join(labels, "doc_id").select("statistics", "label"))
    scored = docs.select("doc_id", "held_out", quality_model.scores(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.ACCEPT_SCORE).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, checked by decoding and against the original library.

    ``model_path`` defaults to the piece model in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", piece_codec.encoded("text", model_path).alias("e")).select("doc_id", "e.*")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether line-first cleaning keeps it."""
    judged = read_table(spark, data_dir, "documents").select("doc_id", line_rules.line_verdict("text").alias("v"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words"]
    return judged.select("doc_id", *(f"v.{name}" for name in names))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judged_urls(pages, url_rules.rule_table(spark)).select("row.page_id", "host", "path", "rule", "pattern", "verdict")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and matching license notices in every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", license_scan.scanned(docs).alias("s")).select("doc_id", "s.*")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    keyed = stored(source_mix.draw_keys(docs).drop("doc"), "mix-keys")
    plan = source_mix.taken(keyed, stored(source_mix.source_cuts(keyed), "mix-cuts"))
    words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(F.col("order.doc_id").alias("doc_id"), "size", "source_size", "target", words)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per format, a digest of the format spans, and all spans."""
    model = private_data.fit_candidates(private_data.training_texts(spark))
    docs = private_data.with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)

    def count(kind: str) -> Column:
        return F.size(F.filter("formats", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc.doc_id",
        *(count(kind) for kind in private_data.FORMATS),
        F.sha2(private_data.span_list(F.col("formats")), 256).alias("base_sha256"),
        private_data.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of four words, and which document of each is kept."""
    groups = near_duplicates.duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth embedding."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    return repeated_passages.without_repeats(read_table(spark, data_dir, "documents"), with_bytes=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that has learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    network = language_id.fit(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.predicted(network, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
