"""Raw tables: names, declared schemas and readers.

Each raw table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
never infer schemas; the declared ones below let a job start on a missing or
empty feed with the right types.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# What reading a table can raise; some of Spark's own exceptions arrive unconverted.
READ_ERRORS = (PySparkException, Py4JError)

SUBJECTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("repo_owner", T.StringType()),
    T.StructField("enrolled_on", T.DateType()),
    T.StructField("status", T.StringType()),
])

READINESS = T.StructType([
    T.StructField("score", T.LongType()),
    T.StructField("temperature_deviation", T.DoubleType()),
])

SLEEP_RECORDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("total_sleep_duration", T.StringType()),
    T.StructField("rem_sleep_duration", T.StringType()),
    T.StructField("deep_sleep_duration", T.StringType()),
    T.StructField("light_sleep_duration", T.StringType()),
    T.StructField("efficiency", T.StringType()),
    T.StructField("lowest_heart_rate", T.StringType()),
    T.StructField("average_heart_rate", T.StringType()),
    T.StructField("readiness", READINESS),
])

ACTIVITY_RECORDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("score", T.StringType()),
    T.StructField("active_calories", T.StringType()),
    T.StructField("total_calories", T.StringType()),
    T.StructField("steps", T.StringType()),
    T.StructField("equivalent_walking_distance", T.StringType()),
    T.StructField("sedentary_time", T.StringType()),
])

WEATHER_MAIN = T.StructType([
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
])

WEATHER_CONDITION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("dt", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("main", WEATHER_MAIN),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.LongType()),
    ])),
    T.StructField("weather", T.ArrayType(WEATHER_CONDITION)),
    T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
    T.StructField("fetched_at", T.TimestampType()),
])

COMMIT = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("message", T.StringType()),
    T.StructField("distinct", T.BooleanType()),
    T.StructField("url", T.StringType()),
])

REPO_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("payload", T.StructType([
        T.StructField("push_id", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("commits", T.ArrayType(COMMIT)),
    ])),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
])

HEART_RATE_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

HR_EVENT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("bpm", T.IntegerType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOPIC_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("position", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("requested_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "subjects": SUBJECTS,
    "sleep_records": SLEEP_RECORDS,
    "activity_records": ACTIVITY_RECORDS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "repo_events": REPO_EVENTS,
    "heart_rate_messages": HEART_RATE_MESSAGES,
    "hr_event_log": HR_EVENT_LOG,
    "topic_offsets": TOPIC_OFFSETS,
    "api_responses": API_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    The declared schema is applied on read so that a file written with wider or
    narrower nesting still yields the columns the operators expect; columns
    are pruned and filters pushed into the Parquet scan by Catalyst.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_fields(spark: SparkSession, data_dir: str, name: str) -> set[str] | None:
    """Fields that the files of raw table ``name`` hold, nested ones as ``main.temp``.

    None when the table does not exist, has no Parquet file or can't be read.
    """
    try:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
    except READ_ERRORS:
        return None

    def names(struct: T.StructType, lead: str = "") -> set[str]:
        found = set()
        for field in struct:
            found.add(lead + field.name)
            if isinstance(field.dataType, T.StructType):
                found |= names(field.dataType, f"{lead}{field.name}.")
        return found

    return names(schema)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty stand-in for raw table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of JSON array documents (one array per file), nesting kept.

    With a schema, leaves are read as declared (declare them as strings to
    type them later); without one, Spark infers the schema.  Each file is one
    document, so files are the unit of parallelism.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
