"""Jobs about flights still to come: what is known before departure, how likely they are late, and how inputs drift."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import clock
from tarmac.operators.history import HISTORIES, taxi_queues, with_delay_history
from tarmac.operators.schedule import with_departure_time_features
from tarmac.operators.versions import current_flights
from tarmac.plans.common import load_current_flights, with_current
from tarmac.schema import FLIGHT_KEY
from tarmac.session import artifact_path, cut_lineage, written_copy
from tarmac.sources.csv_lines import parse_csv_lines
from tarmac.sources.tables import read_ontime_lines, read_table

KEY_SQL = ", ".join(FLIGHT_KEY)


def _history_sql() -> str:
    parts, joins, columns = [], [], []
    for name, keys in HISTORIES.items():
        key = ", ".join(keys)
        parts.append(f"""{name}_days AS (
  SELECT {key}, FL_DATE, COUNT(ARR_DELAY) AS n, SUM(ARR_DELAY) AS total FROM current GROUP BY {key}, FL_DATE),
{name} AS (
  SELECT {", ".join(f"d.{k}" for k in keys)}, d.FL_DATE, CAST(coalesce(SUM(h.n), 0) AS BIGINT) AS n, SUM(h.total) / SUM(h.n) AS mean
  FROM {name}_days d LEFT JOIN {name}_days h ON {" AND ".join(f"d.{k} = h.{k}" for k in keys)}
    AND h.FL_DATE BETWEEN d.FL_DATE - 28 AND d.FL_DATE - 1 AND h.n > 0
  GROUP BY ALL)""")
        joins.append(f"JOIN {name} USING ({key}, FL_DATE)")
        columns.append(f"{name}.n AS {name}_flights, {name}.mean AS {name}_mean_delay")
    return with_current(f", {', '.join(parts)}\nSELECT {KEY_SQL}, {', '.join(columns)} FROM current {' '.join(joins)}")


DELAY_HISTORY_FEATURES_SQL = _history_sql()


def delay_history_features(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """How late each flight's route, carrier and origin airport ran in the days before."""
    flights = cut_lineage(load_current_flights(spark, data_dir).select(*FLIGHT_KEY, "DEST", "ARR_DELAY"))
    columns = [f"{name}_{figure}" for name in HISTORIES for figure in ("flights", "mean_delay")]
    return with_delay_history(flights, days).select(*FLIGHT_KEY, *columns)


TAXI_QUEUE_FEATURES_SQL = f"""WITH kept AS (
  SELECT * FROM (SELECT * FROM surface_times QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY INGESTED_AT DESC) = 1)
  WHERE WHEELS_OFF >= GATE_OUT)
SELECT {KEY_SQL}, date_diff('microsecond', GATE_OUT, WHEELS_OFF) / 60e6 AS taxi_out,
  date_diff('microsecond', WHEELS_ON, GATE_IN) / 60e6 AS taxi_in,
  (SELECT COUNT(*) FROM kept o
   WHERE o.ORIGIN = kept.ORIGIN AND o.GATE_OUT < kept.GATE_OUT AND o.WHEELS_OFF > kept.GATE_OUT) AS queue
FROM kept"""


def taxi_queue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each departure's taxi times, and the flights taxiing out at its airport when it left the gate."""
    return taxi_queues(current_flights(read_table(spark, data_dir, "surface_times")))


# --- drift of the model's inputs ---------------------------------------------------------

DRIFT_INPUTS = ["DEP_DELAY", "DAY_OF_WEEK", "CRS_DEP_TIME", "DISTANCE", "CRS_ELAPSED_TIME", "DIVERTED", "DEP_DEL15"]


def _drift_sql() -> str:
    def counts(table: str, keys: str) -> str:
        values = {"CRS_DEP_TIME": "TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE)"}
        return " UNION ALL ".join(
            f"SELECT {keys}'{c}' AS input, CAST({values.get(c, c)} AS DOUBLE) AS v FROM {table}" for c in DRIFT_INPUTS
        )

    from tarmac.plans.ingest import ONTIME_CSV_INGEST_SQL

    return with_current(f""", lines AS ({ONTIME_CSV_INGEST_SQL}),
old AS ({counts("current", "")}), new AS ({counts("lines", "file_name, ")}),
sizes AS (SELECT input, COUNT(*) AS rows, COUNT(v) AS n FROM old GROUP BY input),
files AS (SELECT file_name, input, COUNT(*) AS rows, COUNT(v) AS n FROM new GROUP BY ALL),
points AS (SELECT DISTINCT input, v FROM (SELECT input, v FROM old UNION ALL SELECT input, v FROM new) WHERE v IS NOT NULL),
oldc AS (SELECT input, v, COUNT(*) AS c FROM old GROUP BY ALL), newc AS (SELECT file_name, input, v, COUNT(*) AS c FROM new GROUP BY ALL),
steps AS (
  SELECT f.file_name, f.input,
    SUM(coalesce(nc.c, 0)) OVER w / f.n - SUM(coalesce(oc.c, 0)) OVER w / s.n AS gap
  FROM files f JOIN sizes s USING (input) JOIN points p USING (input)
  LEFT JOIN oldc oc ON oc.input = p.input AND oc.v = p.v
  LEFT JOIN newc nc ON nc.file_name = f.file_name AND nc.input = p.input AND nc.v = p.v
  WHERE f.n > 0 AND s.n > 0
  WINDOW w AS (PARTITION BY f.file_name, f.input ORDER BY p.v))
SELECT f.file_name, f.input, f.rows AS new_flights, 1 - f.n / f.rows AS new_null_share, 1 - s.n / s.rows AS loaded_null_share,
  MAX(abs(gap)) AS distance
FROM files f JOIN sizes s USING (input) LEFT JOIN steps g ON g.file_name = f.file_name AND g.input = f.input GROUP BY ALL""")


INPUT_DRIFT_REPORT_SQL = _drift_sql()


def value_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each model input has each value, null included."""
    value = {"CRS_DEP_TIME": clock.clock_number("CRS_DEP_TIME")}
    pairs = F.array(*(F.struct(F.lit(c).alias("input"), value.get(c, F.col(c).cast("double")).alias("v")) for c in DRIFT_INPUTS))
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "input", "v").agg(F.count("*").alias("c"))


def input_drift(loaded: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Per group of new rows and model input: null shares, and the greatest gap between the two distributions.

    Only counts of distinct values are compared. Between two values of the new
    rows the gap is greatest at either end, so it is taken at each of them and just before.
    """
    old = cut_lineage(value_counts(loaded))
    counts = cut_lineage(value_counts(new, group))
    sizes = old.groupBy("input").agg(F.sum("c").alias("old_rows"), F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.lit(0)).alias("old_n"))
    points = old.unionByName(counts.select("input", "v", F.lit(0).alias("c"))).filter("v is not null")
    points = points.groupBy("input", "v").agg(F.sum("c").alias("c"))
    up_to = F.sum("c").over(Window.partitionBy("input").orderBy("v"))
    points = points.select("input", "v", up_to.alias("old_up_to"), (up_to - F.col("c")).alias("old_below"))

    of_group = Window.partitionBy(group, "input")
    in_order = of_group.orderBy(F.asc_nulls_first("v"))
    known = F.when(F.col("v").isNotNull(), F.col("c")).otherwise(0)
    counts = counts.withColumns({"new_n": F.sum(known).over(of_group), "new_up_to": F.sum(known).over(in_order), "known": known})
    joined = counts.join(points, ["input", "v"], "left").join(sizes, "input")

    def gap(new_part: Column, old_part: str) -> Column:
        both = (F.col("new_n") > 0) & (F.col("old_n") > 0)
        return F.when(both, F.abs(new_part / F.col("new_n") - F.col(old_part) / F.col("old_n")))

    gaps = F.greatest(gap(F.col("new_up_to"), "old_up_to"), gap(F.col("new_up_to") - F.col("known"), "old_below"))
    return joined.groupBy(group, "input").agg(
        F.sum("c").alias("new_flights"),
        (1 - F.sum("known") / F.sum("c")).alias("new_null_share"),
        F.first(1 - F.col("old_n") / F.col("old_rows")).alias("loaded_null_share"),
        F.max(gaps).alias("distance"),
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input in each new raw file lies from the flights already loaded."""
    new = parse_csv_lines(read_ontime_lines(spark, data_dir)).flights
    return input_drift(load_current_flights(spark, data_dir), new, "file_name")


# --- chance of a late arrival --------------------------------------------------------------

LATE_MINUTES = 15
HISTORY_DELAYS = [f"{name}_mean_delay" for name in HISTORIES]
SCHEDULE_CODES = ["UNIQUE_CARRIER", "DEP_HOUR", "MONTH_OF_YEAR", "DAY"]


def known_before_departure(flights: DataFrame) -> DataFrame:
    """Schedule and earlier delays of each flight, with nothing missing; ``late`` is the outcome."""
    rows = with_delay_history(with_departure_time_features(flights))
    codes = {"DEP_HOUR": F.coalesce(F.col("DEP_HOUR").cast("string"), F.lit("unknown")), "DAY": F.weekday("FL_DATE").cast("string")}
    codes["MONTH_OF_YEAR"] = F.month("FL_DATE").cast("string")
    delays = {c: F.coalesce(c, "carrier_mean_delay", F.lit(0.0)) for c in HISTORY_DELAYS}
    late = (F.col("ARR_DELAY") >= LATE_MINUTES).cast("int")
    return rows.withColumns(codes | delays | {"late": late}).select(
        *FLIGHT_KEY, "late", F.coalesce("DISTANCE", F.lit(0.0)).alias("DISTANCE"), *codes, *HISTORY_DELAYS
    )


def late_arrival_risk(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each flight's chance, before departure, of arriving 15 minutes late or more, for the last year of flights.

    Learnt from all earlier years; the fitted model is saved at ``model_path``.
    """
    columns = ["DEST", "ARR_DELAY", "DISTANCE", "CRS_DEP_TIME"]
    flights = written_copy(load_current_flights(spark, data_dir).select(*FLIGHT_KEY, *columns), "risk-flights")
    rows = written_copy(known_before_departure(flights), "risk-inputs")
    last = F.year("FL_DATE") == F.lit(rows.agg(F.max(F.year("FL_DATE"))).first()[0])
    learnt = rows.filter(~last & F.col("late").isNotNull())
    result = rows.filter(last).select(*FLIGHT_KEY, "late")
    if learnt.isEmpty():
        return result.withColumn("probability", F.lit(0.0)).limit(0)
    places, indicators = [f"{c}_place" for c in SCHEDULE_CODES], [f"{c}_is" for c in SCHEDULE_CODES]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=SCHEDULE_CODES, outputCols=places, handleInvalid="keep"),
            OneHotEncoder(inputCols=places, outputCols=indicators),
            VectorAssembler(inputCols=[*indicators, *HISTORY_DELAYS, "DISTANCE"], outputCol="features"),
            LogisticRegression(labelCol="late", regParam=0.01),
        ]
    ).fit(learnt)
    model.write().save(model_path or artifact_path(spark, "late-arrival-model"))
    chance = vector_to_array("probability")[1].alias("probability")
    return model.transform(rows.filter(last)).select(*FLIGHT_KEY, "late", chance)
