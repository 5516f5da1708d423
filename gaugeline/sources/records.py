"""Split landed files (`file_name`, `body`) into JSON records and parse them into raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import json_text
from gaugeline.schemas import BRONZE, SENSORS

LINES_SUFFIX = ".jsonl"


def split_records(files_df: DataFrame, keep_blank_files: bool = False) -> DataFrame:
    """Explode `body` into one `record` per non-blank line of a `.jsonl` file, or one for any other non-blank file.

    If `keep_blank_files` is set, a file with no records produces one row with a null `record`.
    """
    record_array = F.when(
        F.col("file_name").endswith(LINES_SUFFIX), F.split("body", "\n")
    ).otherwise(F.array("body"))
    if keep_blank_files:
        record_array = F.when(
            json_text.is_blank(F.col("body")), F.array(F.lit(None))
        ).otherwise(record_array)
    records_df = files_df.select(
        "*", F.posexplode(record_array).alias("line_no", "record")
    ).drop("body")
    return records_df.filter(F.isnull("record") | ~json_text.is_blank(F.col("record")))


def parse_records(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each `record` into a raw reading plus the `keep` columns, without filtering, trimming or validating.

    Anything other than one complete JSON object produces null fields and a false `is_object`. A missing field or a
    sensor value that is not a JSON number nulls only that field. Non-string values in string fields become JSON text.
    """
    fields_ddl = ", ".join(
        f"{name}: {'variant' if name in SENSORS else 'string'}" for name in BRONZE.names
    )
    record = F.col("record")
    reading = json_text.extract_single_object(F.col("parsed"))
    string_fields = [name for name in BRONZE.names if name not in SENSORS]
    has_float_literal = F.greatest(
        *(json_text.is_float_literal(reading[name]) for name in string_fields)
    )
    parsed_verbatim = json_text.parse_object(
        json_text.quote_floats(record, string_fields), f"struct<{fields_ddl}>"
    )
    parsed_df = records_df.withColumn(
        "parsed", json_text.parse_object(record, f"struct<{fields_ddl}>")
    )
    parsed_df = parsed_df.withColumn(
        "parsed", F.when(has_float_literal, parsed_verbatim).otherwise(F.col("parsed"))
    )
    reading_cols = [
        (
            json_text.variant_to_double(reading[name])
            if name in SENSORS
            else reading[name]
        ).alias(name)
        for name in BRONZE.names
    ]
    return parsed_df.select(
        *reading_cols, *keep, reading.isNotNull().alias("is_object")
    )


def parse_readings(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a batch or stream of landed files into raw readings."""
    return parse_records(split_records(files_df), keep).drop("is_object")


def parse_file_entries(files_df: DataFrame) -> DataFrame:
    """Parse files into raw readings with `is_malformed` and the source `file_name`, `landed_at` and `size_bytes`.

    A blank file produces one entry with `is_record` set to false, so every file appears in the output.
    """
    records_df = split_records(
        files_df.withColumn("size_bytes", F.octet_length("body").cast("long")),
        keep_blank_files=True,
    )
    metadata_cols = ["file_name", "landed_at", "size_bytes", "is_record"]
    entries_df = parse_records(
        records_df.withColumn("is_record", F.col("record").isNotNull()), metadata_cols
    )
    return entries_df.withColumn(
        "is_malformed", F.col("is_record") & ~F.col("is_object")
    ).drop("is_object")
