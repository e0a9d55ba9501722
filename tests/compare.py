"""Compare a Spark result with the DuckDB result of its expected-result SQL.

Column names and types must match; rows are compared as a multiset, with
doubles rounded to six places and NaN treated as null.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "DOUBLE[]": "array<double>",
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df: DataFrame):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: repr(r))


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    return cols, types, sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(r))


def assert_same(df: DataFrame, con, sql: str, check_types: bool = True) -> None:
    cols, types, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in df.schema.fields]
        duck_types = [_DUCK_TO_SPARK.get(t, t) for t in types]
        assert spark_types == duck_types, f"types differ: {spark_types} vs {duck_types}"
    actual = spark_rows(df)
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(f"values differ; expected-only {missing}; actual-only {extra}")
