"""Profiling and distribution jobs: correlations, skewness, densities, histograms, smoother.

Each returns a small summary table computed on Spark. The ``*_SQL``
constants state the exact results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import clock
from tarmac.modeling.additive_squares import fit_effects, square_sums
from tarmac.operators import distributions, profiling
from tarmac.operators.schedule import with_departure_time_features
from tarmac.plans.common import current_or_load, with_current
from tarmac.plans.exploration import measure_columns
from tarmac.schema import CORRELATION_COLUMNS, MEASURE_COLUMNS
from tarmac.session import cut_lineage

_KEPT_NINE_SQL = "kept AS (SELECT {cols} FROM current WHERE {nonnull})".format(
    cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATION_COLUMNS),
    nonnull=" AND ".join(f"{c} IS NOT NULL" for c in CORRELATION_COLUMNS),
)


def _pair_sql(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    else:
        r = f"covar_samp({a}, {b}) / NULLIF(stddev_samp({a}) * stddev_samp({b}), 0)"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) AS n, CAST({r} AS DOUBLE) AS r FROM kept"


CORRELATION_MATRIX_SQL = with_current(
    f", {_KEPT_NINE_SQL}\n"
    + "\nUNION ALL\n".join(_pair_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)
)


def correlation_matrix(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Pearson r between the nine numeric flight columns over rows complete in all nine."""
    return profiling.correlation_matrix(current_or_load(spark, data_dir, flights), CORRELATION_COLUMNS)


CORRELATION_RANKING_SQL = (
    "WITH m AS (" + CORRELATION_MATRIX_SQL + "),\n"
    """o AS (SELECT * FROM m WHERE col_a <> col_b),
best AS (
  SELECT col_a, col_b, r, row_number() OVER (PARTITION BY col_a ORDER BY abs(r) DESC NULLS LAST, col_b) AS pos FROM o)
SELECT s.column_name, s.sum_r2, CASE WHEN b.r IS NOT NULL THEN b.col_b END AS partner, b.r AS partner_r
FROM (SELECT col_a AS column_name, SUM(r * r) AS sum_r2 FROM o GROUP BY col_a) s
JOIN best b ON b.col_a = s.column_name AND b.pos = 1"""
)


def correlation_ranking(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per numeric column: total squared correlation with the others and its strongest partner."""
    return profiling.correlation_ranking(correlation_matrix(spark, data_dir, flights))


def _skew_sql(c: str) -> str:
    x = "TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE)" if c == "CRS_DEP_TIME" else f"CAST({c} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name, COUNT(x) AS n,
  CASE WHEN COUNT(x) < 2 OR SUM((x - mu) * (x - mu)) = 0 THEN NULL
       ELSE (SUM((x - mu) * (x - mu) * (x - mu)) / COUNT(x)) / pow(SUM((x - mu) * (x - mu)) / COUNT(x), 1.5) END
    AS skewness
FROM (SELECT x, AVG(x) OVER () AS mu FROM (SELECT {x} AS x FROM current) WHERE x IS NOT NULL)"""


SKEWNESS_PROFILE_SQL = with_current(
    ", s AS (\n" + "\nUNION ALL\n".join(_skew_sql(c) for c in MEASURE_COLUMNS) + ")\n"
    """SELECT column_name, n, skewness,
  CASE WHEN skewness >= 0.5 THEN 'right' WHEN skewness <= -0.5 THEN 'left'
       WHEN skewness IS NOT NULL THEN 'symmetric' END AS shape
FROM s"""
)


def skewness_profile(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Which main measures are right-skewed, left-skewed or symmetric."""
    return profiling.skewness_profile(measure_columns(current_or_load(spark, data_dir, flights)), MEASURE_COLUMNS)


def approx_distinct_routes(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Approximate distinct directional routes per carrier and year, with exact flight counts."""
    return profiling.approx_distinct_by(
        current_or_load(spark, data_dir, flights), ["UNIQUE_CARRIER", "YEAR"], ["ORIGIN", "DEST"], "routes"
    )


def _density_sql(value_sql: str, group_sql: str | None, lo: float | None, hi: float | None) -> str:
    lo, hi = -1e300 if lo is None else lo, 1e300 if hi is None else hi
    grp = group_sql or "'*'"
    select_grp = "grp, " if group_sql else ""
    return with_current(
        f""", kept AS (
  SELECT {grp} AS grp, x FROM (SELECT *, {value_sql} AS x FROM current)
  WHERE x IS NOT NULL AND x >= {lo} AND x <= {hi} AND {grp} IS NOT NULL),
params AS (
  SELECT grp, COUNT(*) AS n, min(x) AS x_min, (max(x) - min(x)) / 511.0 AS step,
         0.9 * CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) > 0
                    THEN least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
                    ELSE stddev_samp(x) END * pow(COUNT(*), -0.2) AS h
  FROM kept GROUP BY grp HAVING COUNT(*) >= 2 AND max(x) > min(x)),
counts AS (SELECT grp, x, COUNT(*) AS c FROM kept GROUP BY grp, x),
grid AS (SELECT grp, i, x_min + i * step AS g, n, h FROM params, range(512) t(i))
SELECT {select_grp}CAST(i + 1 AS INTEGER) AS point, g AS x,
       SUM(c * exp(-0.5 * ((g - counts.x) / h) * ((g - counts.x) / h)) / sqrt(2 * pi()) / (n * h)) AS density
FROM grid JOIN counts USING (grp) GROUP BY grp, i, g"""
    )


DENSITY_SQL = _density_sql("CAST(DEP_DELAY AS DOUBLE)", None, -10.0, 120.0)


def density(
    spark: SparkSession, data_dir: str, column: str = "DEP_DELAY", lo: float | None = -10.0, hi: float | None = 120.0,
    flights: DataFrame | None = None,
) -> DataFrame:
    """Kernel density of one measure or scheduled clock on a 512-point grid, within optional limits."""
    flights = with_clock_numbers(current_or_load(spark, data_dir, flights), column)
    return distributions.kernel_density(flights, column, lo=lo, hi=hi)


def with_clock_numbers(flights: DataFrame, column: str) -> DataFrame:
    """The flights with a clock column read as numbers; other columns stay as they are."""
    is_text = dict(flights.dtypes)[column] == "string"
    return flights.withColumn(column, clock.clock_number(column)) if is_text else flights


_DAYPART_SQL = (
    "CASE WHEN TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE) < 1200 THEN 'morning' "
    "WHEN TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE) < 1700 THEN 'afternoon' "
    "WHEN TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE) IS NOT NULL THEN 'night' END"
)
DENSITY_BY_GROUP_SQL = _density_sql("CAST(DEP_DELAY AS DOUBLE)", _DAYPART_SQL, 1.0, 60.0)


def density_by_group(
    spark: SparkSession, data_dir: str, column: str = "DEP_DELAY", lo: float = 1.0, hi: float = 60.0,
    flights: DataFrame | None = None, group: str | None = None,
) -> DataFrame:
    """One kernel density per value of ``group``, or per part of the day, each with its own bandwidth and grid."""
    flights = current_or_load(spark, data_dir, flights)
    groups = F.col(group).cast("string") if group else clock.daypart(clock.clock_number("CRS_DEP_TIME"))
    flights = flights.withColumn("_group", groups)
    return distributions.kernel_density(with_clock_numbers(flights, column), column, group=F.col("_group"), lo=lo, hi=hi)


# Every density of the exploration: measure, group column if any, and limits.
REPORTED_DENSITIES = [
    ("DEP_DELAY", None, -10.0, 120.0),
    ("AIR_TIME", None, 0.0, None),
    ("DISTANCE", None, None, None),
    ("CRS_DEP_TIME", None, None, None),
    ("CRS_ELAPSED_TIME", None, None, None),
    ("DEP_DELAY", "DAYPART", 1.0, 60.0),
    ("DEP_DELAY_NEW", "MONTH", 1.0, 60.0),
    ("DEP_DELAY_NEW", "DAY_OF_WEEK", 1.0, 60.0),
    ("ARR_DELAY", "DISTANCE_GROUP", -10.0, 50.0),
]


def _density_report_sql() -> str:
    values = {"CRS_DEP_TIME": "TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE)"}
    parts, selects = [], []
    for i, (column, group, lo, hi) in enumerate(REPORTED_DENSITIES):
        groups = "'all'" if group is None else _DAYPART_SQL if group == "DAYPART" else f"CAST({group} AS VARCHAR)"
        value = values.get(column, f"CAST({column} AS DOUBLE)")
        parts.append(f"d{i} AS ({_density_sql(value, groups, lo, hi)})")
        selects.append(f"SELECT '{column}' AS column_name, '{group or 'all'}' AS group_column, * FROM d{i}")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(selects)


DENSITY_REPORT_SQL = _density_report_sql()


def density_report(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Every density of the exploration in one table, from one reading of the flights.

    Each flight gives a value to each density; only counts of distinct values go on.
    """
    flights = with_clock_numbers(current_or_load(spark, data_dir, flights), "CRS_DEP_TIME")
    flights = flights.withColumn("DAYPART", clock.daypart("CRS_DEP_TIME"))

    def value(column: str, group: str | None, lo: float | None, hi: float | None) -> Column:
        x = F.col(column).cast("double")
        inside = x.isNotNull() if lo is None else x >= lo
        names = {"column_name": F.lit(column), "group_column": F.lit(group or "all")}
        grp = F.col(group).cast("string") if group else F.lit("all")
        row = F.struct(*(c.alias(n) for n, c in names.items()), grp.alias("grp"), x.alias("x"))
        return F.when(inside & (F.lit(True) if hi is None else x <= hi) & grp.isNotNull(), row)

    keys = ["column_name", "group_column", "grp"]
    values = F.array_compact(F.array(*(value(*density) for density in REPORTED_DENSITIES)))
    counts = flights.select(F.inline(values)).groupBy(*keys, "x").agg(F.count("*").alias("c"))
    return distributions.counted_density(cut_lineage(counts), keys)


JOINT_HISTOGRAM_SQL = with_current(
    """SELECT CAST(floor(DISTANCE / 100) * 100 AS DOUBLE) AS x_lo, CAST(floor(ARR_DELAY / 10) * 10 AS DOUBLE) AS y_lo,
  COUNT(*) AS flights
FROM current WHERE DISTANCE IS NOT NULL AND ARR_DELAY IS NOT NULL GROUP BY 1, 2"""
)


def joint_histogram(
    spark: SparkSession, data_dir: str, x: str = "DISTANCE", x_width: float = 100.0, y: str = "ARR_DELAY", y_width: float = 10.0,
    flights: DataFrame | None = None,
) -> DataFrame:
    """Joint counts of two measures in rectangular bins (arrival delay against distance by default)."""
    return distributions.joint_histogram(current_or_load(spark, data_dir, flights), x, x_width, y, y_width)


JOINT_HISTOGRAM_BY_GROUP_SQL = with_current(
    """SELECT CAST(DISTANCE_GROUP AS VARCHAR) AS grp, CAST(floor(DISTANCE / 100) * 100 AS DOUBLE) AS x_lo,
  CAST(floor(ARR_DELAY / 10) * 10 AS DOUBLE) AS y_lo, COUNT(*) AS flights
FROM current WHERE DISTANCE_GROUP IS NOT NULL AND DISTANCE IS NOT NULL AND ARR_DELAY IS NOT NULL GROUP BY 1, 2, 3"""
)


def joint_histogram_by_group(
    spark: SparkSession, data_dir: str, group: str = "DISTANCE_GROUP", x: str = "DISTANCE", x_width: float = 100.0,
    y: str = "ARR_DELAY", y_width: float = 10.0, flights: DataFrame | None = None,
) -> DataFrame:
    """Joint counts of two measures in rectangular bins within each group."""
    flights = current_or_load(spark, data_dir, flights)
    return distributions.joint_histogram(flights, x, x_width, y, y_width, group=group)


HISTOGRAM_BY_GROUP_SQL = with_current(
    """, b AS (
  SELECT CAST(ORIGIN AS VARCHAR) AS grp, CAST(floor(DEP_DELAY_NEW / 15) * 15 AS DOUBLE) AS bin_lo, COUNT(*) AS flights
  FROM current WHERE ORIGIN IS NOT NULL AND DEP_DELAY_NEW IS NOT NULL GROUP BY 1, 2)
SELECT grp, bin_lo, flights, CAST(flights AS DOUBLE) / SUM(flights) OVER (PARTITION BY grp) AS share FROM b"""
)


def histogram_by_group(
    spark: SparkSession, data_dir: str, group: str = "ORIGIN", value: str = "DEP_DELAY_NEW", width: float = 15.0,
    flights: DataFrame | None = None,
) -> DataFrame:
    """Binned spread of a delay within each group, with shares that sum to 1 per group."""
    return distributions.histogram_by_group(current_or_load(spark, data_dir, flights), group, value, width)


_ARR_INT_SQL = "TRY_CAST(trim(CRS_ARR_TIME) AS INTEGER)"
_ARR_HOUR_SQL = (
    f"CASE WHEN regexp_full_match(trim(CRS_ARR_TIME), '[0-9]{{1,4}}') AND {_ARR_INT_SQL} <= 2400 "
    f"AND {_ARR_INT_SQL} % 100 < 60 THEN CAST(({_ARR_INT_SQL} // 100) % 24 AS INTEGER) END"
)
SMOOTHED_DELAY_BY_HOUR_SQL = with_current(
    f""", pts AS (
  SELECT UNIQUE_CARRIER AS grp, CAST({_ARR_HOUR_SQL} AS DOUBLE) AS x, COUNT(*) AS c, SUM(ARR_DELAY) AS sy
  FROM current WHERE {_ARR_HOUR_SQL} IS NOT NULL AND ARR_DELAY IS NOT NULL AND UNIQUE_CARRIER IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT grp, g, x - g AS d, c, sy, pow(1 - pow(abs(x - g) / 6.0, 3), 3) AS w
  FROM pts, range(24) t(g) WHERE abs(x - g) < 6.0),
s AS (
  SELECT grp, g, SUM(w * c) AS s0, SUM(w * d * c) AS s1, SUM(w * d * d * c) AS s2, SUM(w * sy) AS t0,
         SUM(w * d * sy) AS t1, COUNT(*) AS distinct_x
  FROM w GROUP BY grp, g HAVING SUM(w * c) > 0)
SELECT grp AS UNIQUE_CARRIER, CAST(g AS INTEGER) AS hour,
  CASE WHEN distinct_x > 1 THEN (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1) ELSE t0 / s0 END AS smoothed
FROM s"""
)


def smoothed_delay_by_hour(spark: SparkSession, data_dir: str, half_width: float = 6.0, flights: DataFrame | None = None) -> DataFrame:
    """Per carrier, a local linear smooth of arrival delay against scheduled arrival hour (0 to 23)."""
    flights = current_or_load(spark, data_dir, flights)
    curve = distributions.local_linear_smoother(
        flights, "UNIQUE_CARRIER", clock.clock_hour("CRS_ARR_TIME"), "ARR_DELAY", list(range(24)), half_width
    )
    return curve.select(F.col("grp").alias("UNIQUE_CARRIER"), "hour", "smoothed")


DELAY_EFFECTS = ["UNIQUE_CARRIER", "ORIGIN", "DEST", "DEP_HOUR", "FLIGHT_MONTH"]


def adjusted_carrier_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Each carrier's mean arrival delay against the mean of all flights, as it is and allowing for where and when it flies.

    The allowance comes from least squares with one effect for every carrier,
    origin, destination, departure hour and calendar month.
    """
    flights = with_departure_time_features(current_or_load(spark, data_dir, flights))
    flights = flights.withColumn("FLIGHT_MONTH", F.date_format("FL_DATE", "yyyy-MM"))
    codes = [F.col(c).cast("string").alias(c) for c in DELAY_EFFECTS]
    rows = cut_lineage(flights.select("ARR_DELAY", *codes).dropna())
    schema = "UNIQUE_CARRIER string, flights bigint, raw_difference double, adjusted_difference double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    found = square_sums(rows, "ARR_DELAY", [], DELAY_EFFECTS)
    sums, n = found.total(), found.total()[0, 0]
    effects = fit_effects(sums, found.places(DELAY_EFFECTS))
    carriers = {value: i for i, (name, value) in enumerate(found.columns) if name == "UNIQUE_CARRIER"}
    average = sum(sums[i, i] * effects[i] for i in carriers.values()) / n
    result = [
        (code, int(sums[i, i]), float(sums[i, -1] / sums[i, i] - sums[0, -1] / n), float(effects[i] - average))
        for code, i in carriers.items()
    ]
    return spark.createDataFrame(result, schema)
