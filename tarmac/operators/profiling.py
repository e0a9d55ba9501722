"""Whole-table profiles: missing values, casts, correlations, skewness and distinct counts.

Each profile is one aggregate over the table (a single scan, partial
aggregation in every task) followed by an unpivot of the one result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is missing (null, or NaN in float columns), and all rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"__null_{field.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__null_{f.name}").alias("null_count"))
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(rows), F.col("__rows").alias("row_count"))


def truncate_doubles(df: DataFrame) -> DataFrame:
    """Every double column as int, truncated toward zero; NaN and out-of-range values become null."""
    return df.select(
        *[
            F.col(f.name).try_cast("int").alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows complete in all of them.

    r is the sample covariance over the product of sample standard
    deviations; it is null when a column is constant or fewer than two rows
    remain. Each unordered pair is computed once and emitted both ways.
    """
    kept = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.stddev_samp(c).alias(f"__sd_{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            aggs.append(F.covar_samp(a, b).alias(f"__cov_{a}__{b}"))
    wide = kept.agg(*aggs)

    def r(a: str, b: str):
        if a == b:
            return F.when(F.col(f"__sd_{a}") > 0, F.lit(1.0))
        i, j = columns.index(a), columns.index(b)
        first, second = (a, b) if i < j else (b, a)
        return F.try_divide(F.col(f"__cov_{first}__{second}"), F.col(f"__sd_{a}") * F.col(f"__sd_{b}"))

    rows = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r(a, b).cast("double").alias("r"))
            for a in columns
            for b in columns
        ]
    )
    return wide.select(F.inline(rows), F.col("__n").alias("n")).select("col_a", "col_b", "n", "r")


def correlation_ranking(matrix: DataFrame) -> DataFrame:
    """Per column: the sum of r squared with the others and the partner with the largest |r|.

    Ties in |r| go to the partner name first in ascending order. Runs on the
    small matrix (columns squared rows), never on raw rows.
    """
    others = matrix.filter(F.col("col_a") != F.col("col_b"))
    strongest = Window.partitionBy("col_a").orderBy(F.abs("r").desc_nulls_last(), F.col("col_b").asc())
    firsts = (
        others.withColumn("_pos", F.row_number().over(strongest))
        .filter(F.col("_pos") == 1)
        .select(
            F.col("col_a").alias("column_name"),
            F.when(F.col("r").isNotNull(), F.col("col_b")).alias("partner"),
            F.col("r").alias("partner_r"),
        )
    )
    sums = others.groupBy(F.col("col_a").alias("column_name")).agg(F.sum(F.col("r") * F.col("r")).alias("sum_r2"))
    return sums.join(firsts, on="column_name").select("column_name", "sum_r2", "partner", "partner_r")


def skewness_profile(df: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """Per column: non-null count, population skewness m3 / m2^1.5, and its shape.

    ``right`` at or above ``threshold``, ``left`` at or below minus it,
    ``symmetric`` in between; null when the skewness is undefined.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"__n_{c}"), F.skewness(c).alias(f"__s_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n_{c}").alias("n"), F.col(f"__s_{c}").alias("skewness"))
            for c in columns
        ]
    )
    s = F.col("skewness")
    shape = F.when(s >= threshold, "right").when(s <= -threshold, "left").when(s.isNotNull(), "symmetric")
    return wide.select(F.inline(rows)).withColumn("shape", shape)


def approx_distinct_by(df: DataFrame, keys: list[str], distinct_of: list[str], name: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct count of a column tuple per key, plus the exact row count.

    HyperLogLog++ with a 1% standard error keeps a few kilobytes of state per
    group; a 5% bound then holds with a wide margin.
    """
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(F.struct(*distinct_of), relative_sd).alias(name),
        F.count(F.lit(1)).alias("flights"),
    )
