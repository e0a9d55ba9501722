"""Ingest jobs: raw monthly CSV lines into the typed, partitioned flights table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import FLIGHT_FIELDS, PARSED_COLUMNS, PARSED_FIELDS
from tarmac.session import artifact_path, cut_lineage
from tarmac.sources.csv_files import read_csv_lines, write_flights_table
from tarmac.sources.csv_lines import (
    FIELD_COUNT,
    HEADER_LINE,
    ParsedLines,
    classify_lines,
    line_report,
    parse_csv_lines,
    parse_data_lines,
)
from tarmac.sources.load_ledger import load_new_files
from tarmac.sources.tables import read_ontime_lines

LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# The same rules in DuckDB SQL (RE2 matches in linear time, so plain quantifiers suffice).
_FIELD_RE2 = '(?:"[^"]*(?:""[^"]*)*"|[^,"]*)'


def _typed_sql(i: int, name: str, type_name: str) -> tuple[str, str]:
    v = f"vs[{i + 1}]"
    if type_name == "string":
        return v, "false"
    if type_name in ("int", "bigint"):
        duck = "INTEGER" if type_name == "int" else "BIGINT"
        typed = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {duck}) END"
    elif type_name == "double":
        typed = f"CASE WHEN regexp_full_match({v}, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({v} AS DOUBLE) END"
    else:
        typed = f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"
    return typed, f"({v} IS NOT NULL AND ({typed}) IS NULL)"


def _ingest_sql(where: str = "") -> str:
    typed = [_typed_sql(i, n, t.simpleString()) for i, (n, t) in enumerate(FLIGHT_FIELDS)]
    cols = ",\n  ".join(f"{expr} AS {n}" for (expr, _), (n, _) in zip(typed, FLIGHT_FIELDS))
    bad = " OR ".join(b for _, b in typed if b != "false")
    return f"""WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM ontime_lines {where}),
d AS (SELECT * FROM l WHERE trim(text) <> '' AND text <> '{HEADER_LINE}'),
f AS (SELECT file_name, line_no, regexp_extract_all(text, '({_FIELD_RE2}),', 1) AS fs
      FROM d WHERE regexp_full_match(text, '(?:{_FIELD_RE2},){{{FIELD_COUNT - 1}}}')),
v AS (SELECT file_name, line_no,
      list_transform(fs, lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                   WHEN x = '' OR x = 'NA' THEN NULL ELSE x END) AS vs
      FROM f)
SELECT {cols},
  file_name, line_no
FROM v WHERE NOT ({bad})"""


ONTIME_CSV_INGEST_SQL = _ingest_sql()


@dataclass
class IngestRun:
    """What an ingest run wrote and its per-file line counts."""

    table_path: str
    quarantine_path: str
    report: DataFrame


def ingest_lines(lines: DataFrame) -> ParsedLines:
    """Parse raw CSV lines into loaded flights, quarantined lines and a per-file report."""
    return parse_csv_lines(lines)


def run_ingest(lines: DataFrame, table_path: str, quarantine_path: str, reload: bool = False) -> IngestRun:
    """Parse, write flights partitioned by YEAR and MONTH, write the quarantine, and report per file.

    Rows are added to both tables; with ``reload`` they replace all that the tables held.

    Flights and quarantine come from one parse of the input, materialised
    once (checkpointed when a shared checkpoint folder is configured), so
    neither write re-parses and lineage stays short.
    """
    classified = cut_lineage(classify_lines(lines))
    parsed = cut_lineage(parse_data_lines(classified.filter(F.col("kind") == "data")))
    write_flights_table(parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS), table_path, reload)
    parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite" if reload else "append"
    ).parquet(quarantine_path)
    return IngestRun(table_path, quarantine_path, line_report(classified, parsed))


def ingest_to_tables(lines: DataFrame, folder: str) -> DataFrame:
    """Load lines into ``flights``, ``quarantine`` and ``report`` tables of a folder; returns the flights written."""
    flights = f"{folder}/flights"
    run = run_ingest(lines, flights, f"{folder}/quarantine", reload=True)
    run.report.write.mode("overwrite").parquet(f"{folder}/report")
    schema = T.StructType([T.StructField(name, kind) for name, kind in PARSED_FIELDS])
    return lines.sparkSession.read.schema(schema).parquet(flights).select(*PARSED_COLUMNS)


def ontime_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's raw CSV lines into the flights table, with quarantine and report, and return its rows."""
    return ingest_to_tables(read_ontime_lines(spark, data_dir), artifact_path(spark, "ontime-ingest"))


def incremental_file_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the folder's raw CSV files that the flights table in ``folder`` lacks, and return that table's rows.

    Without ``folder``, a new table is begun.
    """
    return load_new_files(read_ontime_lines(spark, data_dir), folder or artifact_path(spark, "incremental-load"))


def month_lines(lines: DataFrame, month: str) -> DataFrame:
    """Lines of one month's files, ``ontime_<YYYYMM>_*``; the prefix filter reaches the parquet scan."""
    return lines.filter(F.col("file_name").startswith(f"ontime_{month}_"))


MONTH_FILE_LOAD_SQL = _ingest_sql("WHERE starts_with(file_name, 'ontime_200001_')")


def month_file_load(spark: SparkSession, data_dir: str, month: str = "200001") -> DataFrame:
    """Load one month's raw CSV files (January 2000 by default) as ``ontime_csv_ingest`` loads all."""
    return ingest_to_tables(month_lines(read_ontime_lines(spark, data_dir), month), artifact_path(spark, "month-ingest"))


def load_month_files(spark: SparkSession, folder: str, month: str) -> ParsedLines:
    """Parse one month's raw CSV files from a folder of ``ontime_<YYYYMM>_*.csv`` files.

    Only that month's files are listed and read (a glob on the file name), and
    a month with no files gives empty results rather than an error.
    """
    pattern = f"{folder.rstrip('/')}/ontime_{month}_*.csv"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not matches:
        return parse_csv_lines(spark.createDataFrame([], LINES_SCHEMA))
    return parse_csv_lines(read_csv_lines(spark, pattern))
