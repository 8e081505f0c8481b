"""Broker records: sources, and decoding their JSON values into typed rows.

Decoding is a column-to-column function, so the same code serves a batch
read of stored records and a live stream from the broker. One ``from_json``
parse per record yields every field; a value that is not a JSON object yields
only its raw text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import time_parts
from playmart.schemas import CORRUPT_COLUMN, LISTEN, PAGE_VIEW, TIME_PARTS, WIRE_FIELDS, json_schema

# Listen producers have also spelled the session field this way.
LISTEN_SESSION_ALIAS = "sessionid"

# Largest epoch-millisecond value whose microseconds fit in 64 bits.
_MAX_MILLIS = (2 ** 63 - 1) // 1000


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                  starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream broker records from Kafka, from the earliest offset, tolerating expired ones."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    for k, v in options.items():
        reader = reader.option(k, v)
    try:
        stream = reader.load()
    except Exception as err:
        if "kafka" in str(err).lower() and "data source" in str(err).lower():
            raise RuntimeError("the Kafka source needs the spark-sql-kafka connector on the classpath "
                               "(for example --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>)"
                               ) from err
        raise
    return stream.select(
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), "value")


RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def stored_records(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored broker records (Parquet files in ``folder``) as a replayable source."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def value_text(value: Column | str) -> Column:
    """The value as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_json_object(text: Column) -> Column:
    """True for exactly one well-formed JSON object, false for anything else, including NULL.

    Spark's JSON functions ignore what follows an object and accept single
    quotes; as an array's only element, and parsed strictly where a single quote occurs, neither passes.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & (~F.contains(text, F.lit("'")) | strict), F.lit(False))


def _union_schema() -> T.StructType:
    seen: dict[str, T.DataType] = {}
    for topic in WIRE_FIELDS:
        for wire, _, dtype in WIRE_FIELDS[topic]:
            seen.setdefault(wire, dtype)
    seen[LISTEN_SESSION_ALIAS] = T.IntegerType()
    return T.StructType([T.StructField(k, v, True) for k, v in seen.items()])


def _parse(text: Column, schema: T.StructType) -> Column:
    """Parse by exact wire names, then rename fields by position.

    Field names that differ only in case (``sessionId``, ``sessionid``) are
    matched exactly by the JSON parser, but column resolution ignores case;
    the positional cast gives each field a unique name (``f0``, ``f1``, ...).
    """
    renamed = T.StructType([T.StructField(f"f{i}", f.dataType, True) for i, f in enumerate(schema.fields)])
    return F.from_json(text, schema, {"mode": "PERMISSIVE"}).cast(renamed)


def _index(schema: T.StructType) -> dict[str, str]:
    return {f.name: f"f{i}" for i, f in enumerate(schema.fields)}


def _field(parsed: Column, wire: str, dtype: T.DataType) -> Column:
    value = parsed.getField(wire)
    if isinstance(dtype, T.DoubleType):
        # Quoted "NaN" or "Infinity" is text, and a number beyond double range is unusable.
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value


def epoch_millis_to_ts(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


def decode_topic(records: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Decode one topic's values into lake rows: typed fields, UTC time parts, corrupt text.

    Missing, JSON null and wrongly typed fields are NULL while the others keep
    their values; unknown fields are ignored; names match case-sensitively.
    For listens, ``session_id`` takes ``sessionId``, else ``sessionid``.
    Values that are not JSON objects give NULL fields and their raw text.
    Extra record columns (topic, offsets) are kept in front.
    """
    schema = json_schema(topic)
    if topic == LISTEN:
        schema = schema.add(LISTEN_SESSION_ALIAS, T.IntegerType(), True)
    text = value_text(value)
    extra = [c for c in records.columns if c != value]
    staged = records.select(*extra, text.alias("_text")).withColumn("_is_obj", is_json_object(F.col("_text")))
    idx = _index(schema)
    parsed = F.when(F.col("_is_obj"), _parse(F.col("_text"), schema))
    with_parsed = staged.withColumn("_p", parsed)
    cols = []
    for wire, name, dtype in WIRE_FIELDS[topic]:
        c = _field(F.col("_p"), idx[wire], dtype)
        if name == "session_id" and topic == LISTEN:
            c = F.coalesce(c, F.col("_p").getField(idx[LISTEN_SESSION_ALIAS]))
        if name == "ts":
            c = epoch_millis_to_ts(c)
        cols.append(c.alias(name))
    decoded = with_parsed.select(*extra, *cols, F.when(~F.col("_is_obj"), F.col("_text")).alias(CORRUPT_COLUMN))
    parts = time_parts("ts")
    return decoded.select(*extra, *[name for _, name, _ in WIRE_FIELDS[topic]],
                          *[parts[p].alias(p) for p in TIME_PARTS], CORRUPT_COLUMN)


def _text_field(text: Column, wire: str) -> Column:
    """A top-level field of a JSON object if it was written as a string, else NULL."""
    value = F.from_json(text, T.StructType([T.StructField(wire, T.VariantType())]), {"allowUnquotedControlChars": "true"}).getField(wire)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_records(records: DataFrame, further: Mapping[str, str] | None = None) -> DataFrame:
    """Decode records of every topic with one parse: coordinates plus the key fields.

    ``further`` maps the wire names of more text fields to their columns, which come last; only strings count.

    ``page`` is kept for page views only, and ``sessionid`` is accepted for
    listens only. Records of other topics keep their coordinates with NULL
    fields and ``is_corrupt`` false.
    """
    known = F.col("topic").isin(*WIRE_FIELDS.keys())
    text = value_text("value")
    staged = records.select("topic", "topic_partition", "topic_offset", "msg_ts", text.alias("_text"))
    is_obj = is_json_object(F.col("_text"))
    schema = _union_schema()
    idx = _index(schema)
    parsed = F.when(known & F.col("_obj"), _parse(F.col("_text"), schema))
    p = staged.withColumn("_obj", is_obj).withColumn("_p", parsed)

    def get(wire: str) -> Column:
        return F.col("_p").getField(idx[wire])

    session = F.coalesce(get("sessionId"), F.when(F.col("topic") == LISTEN, get(LISTEN_SESSION_ALIAS)))
    return p.select(
        "topic", "topic_partition", "topic_offset", "msg_ts",
        epoch_millis_to_ts(get("ts")).alias("ts"),
        get("userId").alias("user_id"),
        session.alias("session_id"),
        get("itemInSession").alias("item_in_session"),
        get("level").alias("level"),
        F.when(F.col("topic") == PAGE_VIEW, get("page")).alias("page"),
        (known & ~F.col("_obj")).alias("is_corrupt"),
        *[F.when(known & F.col("_obj"), _text_field(F.col("_text"), wire)).alias(name) for wire, name in (further or {}).items()],
    )


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Each record with ``reason``: 'not_json', 'no_ts', or NULL when usable."""
    text = value_text("value")
    ts_only = T.StructType([T.StructField("ts", T.LongType())])
    staged = records.withColumn("_text", text).withColumn("_obj", is_json_object(F.col("_text")))
    ts = F.when(F.col("_obj"), F.from_json("_text", ts_only).getField("ts"))
    return staged.withColumn(
        "reason",
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(epoch_millis_to_ts(ts).isNull(), F.lit("no_ts")))


def event_time(records: DataFrame) -> DataFrame:
    """Each record with ``ts``: its value's epoch-millisecond event time, whatever the topic.

    NULL when the value is not a JSON object or its ``ts`` is missing, null
    or not a 64-bit integer.
    """
    ts_only = T.StructType([T.StructField("ts", T.LongType())])
    text = value_text("value")
    parsed = F.when(is_json_object(text), F.from_json(text, ts_only).getField("ts"))
    return records.withColumn("ts", epoch_millis_to_ts(parsed))


# The JSON type behind each type that Spark reads from a value.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_types(records: DataFrame) -> DataFrame:
    """Per topic, every field its records carry, with each type it was written with, how often, and when first and last.

    Values are read without a schema, so fields unknown to the decoder are listed and a quoted number is a string. Fields are those of the
    object itself, not of objects within it; a repeated name counts once per type. Values that are not JSON objects are left out.
    """
    text = value_text("value")
    objects = (records.select("topic", "msg_ts", text.alias("_text")).withColumn("_obj", is_json_object(F.col("_text"))).where("_obj"))
    fields = F.from_json("_text", "map<string,variant>", {"allowUnquotedControlChars": "true"})
    names = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    read = lambda value: F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    typed = F.transform(F.map_entries(fields), lambda e: F.struct(
        e["key"].alias("field"), F.when(e["value"].isNull(), "null").otherwise(F.coalesce(F.try_element_at(names, read(e["value"])), F.lit("number")))
        .alias("json_type")))
    # One entry without a name stands for the object itself, to count them in the same pass.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    seen = (objects.select("topic", "msg_ts", F.explode(F.concat(itself, F.array_distinct(typed))).alias("f"))
            .groupBy("topic", "f.field", "f.json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("msg_ts").alias("first_msg_ts"), F.max("msg_ts").alias("last_msg_ts")))
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("topic"))
    return (seen.withColumn("share", F.col("records") / total).where(F.col("field").isNotNull())
            .select("topic", "field", "json_type", "records", "share", "first_msg_ts", "last_msg_ts"))
