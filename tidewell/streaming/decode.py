"""Decoding and typing heart-rate messages.

Every function here is a row-local column expression, so the same code runs
on a batch DataFrame and on a streaming one (no state, no shuffle).

A message is accepted when its value is valid UTF-8 holding exactly one JSON
object, and each of ``timestamp``, ``event_type``, ``bpm`` and ``device_id``
that is present and not JSON null converts: the timestamp from ISO-8601 text
(a full date and a clock time, with or without an offset) to an instant, bpm from a JSON number or numeric text to an integer, the
other two to text.  Missing or null fields are NULL; other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.json_text import NUMERIC_VARIANT, variant_text
from tidewell.functions.rows import keep_where
from tidewell.functions.scalars import ISO_DATETIME_TEXT, lenient_int

# Outcomes of decoding one message.
TOMBSTONE = "tombstone"
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
OBJECT = "object"

# Reasons a decoded object is rejected.
BAD_TIMESTAMP = "bad_timestamp"
BAD_BPM = "bad_bpm"

FIELDS = ("timestamp", "event_type", "bpm", "device_id")


FIELD_STRUCT = ("struct<timestamp: variant, event_type: variant, bpm: variant, "
                "device_id: variant>")


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``outcome`` and the parsed object ``_v`` (NULL unless the outcome is 'object').

    Each step is its own column so that the text, its digest and the parse
    are computed once per message and later steps refer to them by name.
    """
    df = (messages
          .withColumn("_text", F.col("value").cast("string"))
          .withColumn("_utf8", F.is_valid_utf8(F.col("_text")))
          .withColumn("_digest", F.md5(F.col("_text")))
          .withColumn("_wrapped", F.when(
              F.col("value").isNotNull() & F.col("_utf8"),
              F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'),
                                        F.col("_digest"), F.lit('"]')))))
          .withColumn("_sealed", F.try_variant_get(F.col("_wrapped"), "$[1]", "string")
                      == F.col("_digest"))
          .withColumn("_parsed", F.when(F.col("_sealed"),
                                        F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")))
          .withColumn("_kind", F.schema_of_variant(F.col("_parsed"))))
    outcome = (F.when(F.col("value").isNull(), TOMBSTONE)
               .when(~F.col("_utf8"), NOT_UTF8)
               .when(F.col("_parsed").isNull(), NOT_JSON)
               .when(F.col("_kind").startswith("OBJECT"), OBJECT)
               .otherwise(NOT_OBJECT))
    return (df.withColumn("outcome", outcome)
            .withColumn("_v", F.when(F.col("outcome") == OBJECT, F.col("_parsed")))
            .drop("_text", "_utf8", "_digest", "_wrapped", "_sealed", "_parsed", "_kind"))


def with_typed_fields(decoded: DataFrame) -> DataFrame:
    """Type the four fields of decoded objects and add ``reason`` (NULL when accepted).

    ``reason`` is the decode outcome for non-objects, else 'bad_timestamp' or
    'bad_bpm' when a present, non-null field does not convert.
    """
    df = decoded.withColumn("_f", F.try_variant_get(F.col("_v"), "$", FIELD_STRUCT))
    for name in ("timestamp", "bpm"):
        df = df.withColumn(f"_{name}_kind", F.schema_of_variant(F.col(f"_f.{name}")))
    bpm_usable = (F.col("_bpm_kind") == "STRING") | F.col("_bpm_kind").rlike(NUMERIC_VARIANT)
    df = (df
          .withColumn("_ts_text", F.when(F.col("_timestamp_kind") == "STRING",
                                         variant_text(F.col("_f.timestamp"), "$")))
          .withColumn("_bpm_text", F.when(bpm_usable, variant_text(F.col("_f.bpm"), "$")))
          .withColumn("timestamp_typed", F.when(
              F.col("_ts_text").rlike(ISO_DATETIME_TEXT), F.try_to_timestamp(F.col("_ts_text"))))
          .withColumn("bpm", lenient_int(F.col("_bpm_text")))
          .withColumn("event_type", variant_text(F.col("_f.event_type"), "$"))
          .withColumn("device_id", variant_text(F.col("_f.device_id"), "$")))
    # Present and not JSON null: the field has a schema other than VOID.
    present_ts = F.col("_timestamp_kind").isNotNull() & (F.col("_timestamp_kind") != "VOID")
    present_bpm = F.col("_bpm_kind").isNotNull() & (F.col("_bpm_kind") != "VOID")
    reason = (F.when(F.col("outcome") != OBJECT, F.col("outcome"))
              .when(present_ts & F.col("timestamp_typed").isNull(), BAD_TIMESTAMP)
              .when(present_bpm & F.col("bpm").isNull(), BAD_BPM))
    return (df.withColumn("reason", reason)
            .drop("_f", "_ts_text", "_bpm_text", "_timestamp_kind", "_bpm_kind"))


def classify(messages: DataFrame) -> DataFrame:
    """(partition, offset, outcome) for each message."""
    return with_decoded(messages).select("partition", "offset", "outcome")


def typed_messages(messages: DataFrame) -> DataFrame:
    """All non-tombstone messages with their typed fields and rejection reason."""
    return with_typed_fields(with_decoded(messages.where(F.col("value").isNotNull())))


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted messages: partition, offset and the four typed fields."""
    return keep_where(typed_messages(messages), F.col("reason").isNull(),
                      ["partition", "offset", F.col("timestamp_typed").alias("timestamp"),
                       "event_type", "bpm", "device_id"])


def accepted_with_broker_time(messages: DataFrame) -> DataFrame:
    """Accepted messages with the broker's append time as ``broker_time``."""
    typed = typed_messages(messages.withColumnRenamed("timestamp", "broker_time"))
    return keep_where(typed, F.col("reason").isNull(),
                      ["partition", "offset", "broker_time",
                       F.col("timestamp_typed").alias("timestamp"), "event_type", "bpm",
                       "device_id"])


def rejects(messages: DataFrame) -> DataFrame:
    """Rejected (non-tombstone) messages with the reason."""
    return keep_where(typed_messages(messages), F.col("reason").isNotNull(),
                      ["partition", "offset", "reason"])
