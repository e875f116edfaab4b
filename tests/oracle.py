"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("subjects", "sleep_records", "activity_records", "weather_observations",
              "repo_events", "heart_rate_messages", "hr_event_log", "topic_offsets",
              "api_responses")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _epoch_spark(df):
    """Timestamps as epoch microseconds and dates as epoch days, so that values
    beyond year 9999 compare too."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _epoch_sql(con, sql: str) -> str:
    desc = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    cols = []
    for name, typ, *_ in desc:
        quoted = '"' + name.replace('"', '""') + '"'
        if str(typ).startswith("TIMESTAMP"):
            cols.append(f"epoch_us({quoted}) AS {quoted}")
        elif str(typ) == "DATE":
            cols.append(f"CAST(datediff('day', DATE '1970-01-01', {quoted}) AS INTEGER) AS {quoted}")
        else:
            cols.append(quoted)
    return f"SELECT {', '.join(cols)} FROM ({sql})"


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in _epoch_spark(df).collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    rows = con.execute(_epoch_sql(con, sql)).fetchall()
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    """Assert equal columns and equal rows as multisets; returns the row count."""
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert list(df.columns) == duck_cols, (df.columns, duck_cols)
    left = spark_rows(df, digits)
    right = duck_rows(con, sql, digits)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"spark-only {sum(only_spark.values())}: {list(only_spark)[:5]}\n"
        f"duckdb-only {sum(only_duck.values())}: {list(only_duck)[:5]}")
    return sum(left.values())
