"""The corpus pipeline: raw documents to token ids, in stages that each write a table.

Every stage works on all that the one before it kept, and each takes
``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import line_rules, near_duplicates, piece_codec, private_data, source_mix
from tarmac.llm.tables import read_table, stored


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and the documents that lose too much by that."""
    return line_rules.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return private_data.redact(docs, private_data.fit_candidates(private_data.training_texts(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that every source gets its target share of words; some are taken several times."""
    return source_mix.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = docs.select("doc_id", "source", piece_codec.encoded("text", model_path).alias("e"))
    return encoded.select("doc_id", "source", "e.*")


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
