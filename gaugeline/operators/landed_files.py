"""Audits of landed files (`file_name`, `landed_at`, `body`) and serialization of readings back into that format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions import json_text
from gaugeline.functions.times import SECONDS_PER_MINUTE, floor_time, format_iso
from gaugeline.operators.ordered import CUMULATIVE_FRAME
from gaugeline.operators.validation import with_event_time
from gaugeline.schemas import BRONZE, SENSORS
from gaugeline.sources.records import parse_readings, split_records
from gaugeline.sources.scratch import materialize

_NAME_SUFFIXES = 16**8
_NAME_BUCKETS = 4096


def build_file_inventory(listing: DataFrame) -> DataFrame:
    """Count files and bytes per minute of `landed_at`, with a cumulative file count. `size` is in bytes."""
    minute_stats = listing.groupBy(
        floor_time("landed_at", SECONDS_PER_MINUTE).alias("landed_minute")
    ).agg(
        F.count("*").alias("files_added"),
        F.sum("size").alias("bytes_added"),
        F.count_if(F.col("size") == 0).alias("empty_files"),
        F.max("size").cast("long").alias("largest_bytes"),
    )
    # An unpartitioned window is safe here because its input has only one row per minute of history.
    cumulative_window = Window.orderBy("landed_minute").rowsBetween(*CUMULATIVE_FRAME)
    return minute_stats.withColumn(
        "files_total", F.sum("files_added").over(cumulative_window)
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count records per top-level field and JSON type, with their first and last landing times.

    An absent reading field has type `missing`. A record that is not a JSON object is counted only as `malformed`,
    under a null field. For duplicate keys, the last value is used.
    """
    tagged = json_text.parse_object(
        json_text.tag_strings(F.col("record")), "map<string, string>"
    )
    entries = F.map_entries(json_text.extract_single_object(F.col("parsed")))
    record_schema = F.transform(
        entries,
        lambda e: _field_type_struct(
            json_text.untag_string(e["key"]), json_text.infer_tagged_type(e["value"])
        ),
    )
    schema_counts = (
        split_records(files)
        .select(tagged.alias("parsed"), "landed_at")
        .select(record_schema.alias("shape"), "landed_at")
        .groupBy("shape")
        .agg(
            F.count("*").alias("records"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    field = F.col("field")
    json_type = F.col("json_type")
    expected_type = F.when(field.isin(*SENSORS), "number").when(
        field.isin(*BRONZE.names), "string"
    )
    return (
        schema_counts.select("*", F.inline(_extract_field_types(F.col("shape"))))
        .groupBy(field, json_type)
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .withColumn("is_expected", json_type.eqNullSafe(expected_type))
    )


def _field_type_struct(field: Column, json_type: Column | str) -> Column:
    return F.struct(field.alias("field"), F.lit(json_type).alias("json_type"))


def _extract_field_types(record_schema: Column) -> Column:
    """Return a record's deduplicated (field, type) pairs, including missing fields. A null schema means malformed."""
    names = record_schema["field"]
    deduplicated = F.filter(
        record_schema,
        lambda entry, i: F.array_position(F.reverse(names), entry["field"])
        == F.size(names) - i,
    )
    missing = F.transform(
        F.array_except(F.lit(BRONZE.names), names),
        lambda name: _field_type_struct(name, "missing"),
    )
    return F.coalesce(
        F.concat(deduplicated, missing),
        F.array(_field_type_struct(F.lit(None).cast("string"), "malformed")),
    )


def find_missing_from_bronze(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Find records that occur more often in the landed files than in `readings`.

    A record `is_overdue` if bronze has already ingested data that landed at the same time or later. Bronze rows are
    aggregated before the join to avoid skew from heavily duplicated rows. If the landed records are small enough to
    broadcast, Spark pushes the semi-join below that aggregation.
    """
    record = F.struct(*BRONZE.names).alias("record")
    landed_counts = materialize(
        parse_readings(files, keep=["file_name", "landed_at"])
        .groupBy(*BRONZE.names)
        .agg(
            F.count("*").alias("landed_copies"),
            F.min("file_name").alias("first_file"),
            F.min("landed_at").alias("first_landed_at"),
        ),
        "landed-records",
    )
    bronze_counts = (
        readings.select(record)
        .groupBy("record")
        .agg(F.count("*").alias("bronze_copies"))
        .join(landed_counts.select(record), "record", "left_semi")
    )
    is_overdue = F.col("first_landed_at") <= readings.agg(F.max("landed_at")).scalar()
    return (
        landed_counts.select("*", record)
        .join(bronze_counts, "record", "left")
        .fillna({"bronze_copies": 0})
        .filter(F.col("landed_copies") > F.col("bronze_copies"))
        .withColumn("is_overdue", is_overdue.eqNullSafe(True))
        .select(
            *BRONZE.names, "landed_copies", "bronze_copies", "first_file", "is_overdue"
        )
    )


def encode_messages(
    raw: DataFrame, hash_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Encode each raw reading as a landing message: a unique `<id>_<time>_<8 hex>.json` name, JSON body and UTC time.

    Many rows can share a name stem, so random suffixes would collide and sequence numbers are used instead. Each stem's
    rows are bucketed by `hash_columns` (all columns by default), and each bucket assigns a disjoint set of suffixes.
    Pass a stable row id, such as the position in the source file, to spread identical rows across buckets too.
    """
    stem = F.concat_ws(
        "_",
        F.coalesce(F.nullif("machine_id", F.lit("")), F.lit("unknown")),
        F.coalesce(
            F.replace("timestamp", F.lit(":"), F.lit("-")), F.lit("no_timestamp")
        ),
    )
    row_hash = F.xxhash64(*(hash_columns or raw.columns))
    bucketed = raw.select(
        *BRONZE.names,
        stem.alias("name_stem"),
        row_hash.alias("row_hash"),
        F.pmod(row_hash, F.lit(_NAME_BUCKETS)).alias("lane"),
    )
    bucket_window = Window.partitionBy("lane", "name_stem").orderBy("row_hash")
    serial = F.col("serial")
    offset = F.pmod(F.xxhash64("name_stem"), F.lit(_NAME_SUFFIXES))
    suffix = F.when(
        serial < _NAME_SUFFIXES, F.hex((serial + offset) % _NAME_SUFFIXES)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("eight hex digits cannot number all messages of "), "name_stem"
            )
        )
    )
    numbered = bucketed.withColumn(
        "serial",
        (F.row_number().over(bucket_window).cast("long") - 1) * _NAME_BUCKETS
        + F.col("lane"),
    )
    return with_event_time(numbered).select(
        "name_stem",
        F.concat(
            "name_stem", F.lit("_"), F.lpad(F.lower(suffix), 8, "0"), F.lit(".json")
        ).alias("file_name"),
        json_text.to_json_object(BRONZE.names).alias("body"),
        format_iso("event_time").alias("utc_time"),
    )
