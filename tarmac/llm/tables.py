"""Helpers shared by the text operators: table reading, word splitting and stored intermediates."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root, scratch_path

# Words are runs of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; ``bytes.split`` breaks at exactly the ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def result_frame(rows: Iterable[tuple], schema: str) -> pd.DataFrame:
    """Rows of plain Python values for a struct result, named as in its DDL schema.

    The columns stay untyped, so that nulls don't turn whole numbers into floats.
    """
    names = re.findall(r"(?:^|, )(\w+) (?!:)", schema)
    return pd.DataFrame(list(rows), columns=names, dtype=object)


def lower_ascii(column: Column | str) -> Column:
    """Lower-case A to Z only, leaving every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(column, upper, upper.lower())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that later steps read more than once to the shared checkpoint folder, and read them back.

    The files outlive any executor, and their size tells the optimizer which
    joins can broadcast them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
