"""Tests for landing zone ingestion, message encoding and archiving. The malformed files are synthetic."""

import gzip
import json
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeline import Settings, Workspace
from gaugeline.jobs.compaction import (
    compact_landing,
    malformed_records_table,
    read_archive,
)
from gaugeline.jobs.pipeline import run_cycle
from gaugeline.operators.explore import build_readings_overview
from gaugeline.operators.landed_files import encode_messages, build_file_inventory
from gaugeline.plans.landing import landing_file_encoding
from gaugeline.schemas import BRONZE
from gaugeline.sources.dataset import read_table
from gaugeline.sources.landing import LandingResult
from gaugeline.sources.records import parse_readings
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.table import Table
from gaugeline.streaming.layers import stream_bronze
from gaugeline.streaming.receipts import receipts_table
from tests.builders import (
    at,
    collect_multiset,
    bronze,
    crash_after,
    list_data_files,
    delete_last_commit,
    reading,
    collect_dicts,
    collect_sorted_tuples,
)


def write_landing_files(workspace, files, second=None):
    landing_dir = Path(workspace.landing.location.path)
    for name, body in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(body.encode())
        if second is not None:
            os.utime(landing_dir / name, (at(second).timestamp(),) * 2)


def make_json_message(**overrides):
    return json.dumps({name: reading(**overrides)[name] for name in BRONZE.names})


def test_missing_landing_directory_reads_as_empty(workspace):
    assert build_file_inventory(workspace.landing.listing()).count() == 0
    assert workspace.landing.read().count() == 0


def test_land_appends_batches_and_reports_counts(spark, workspace):
    write_landing_files(workspace, {"loose.json": "{}"})
    assert workspace.landing.land(
        bronze(spark, reading(), reading()).coalesce(1)
    ) == LandingResult(2, 1, 2)
    assert workspace.landing.land(
        bronze(spark, reading(machine_id=None)).coalesce(1)
    ) == LandingResult(1, 1, 3)

    lines = [
        line
        for file in list_data_files(workspace.landing.bulk.path)
        for line in file.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [BRONZE.names] * 3
    overview = build_readings_overview(workspace.landing.read())
    assert (
        overview.total.first()[0],
        overview.preview.count(),
        overview.machines.count(),
    ) == (4, 4, 2)


def test_run_cycle_lands_gzipped_json_and_counts_empty_files(spark, workspace):
    readings_df = bronze(spark, reading(), reading(machine_id=None)).repartition(1)
    runs = [
        run_cycle(workspace, batch_df).first()
        for batch_df in (readings_df, readings_df.filter("temperature < 0"))
    ]
    assert [(run.landing_files_added, run.bronze_rows_added) for run in runs] == [
        (1, 2),
        (1, 0),
    ]

    bodies = [
        gzip.decompress(file.read_bytes())
        for file in list_data_files(workspace.landing.bulk.path)
    ]
    assert len(bodies) == 2
    assert [
        list(json.loads(line)) for body in bodies for line in body.splitlines()
    ] == [BRONZE.names] * 2


def test_files_on_disk_parse_same_as_landing_files_table(spark, workspace, awkward_dir):
    files_df = read_table(spark, awkward_dir, "landing_files").filter(
        ~F.col("file_name").rlike(r"^r\d\d")
    )
    write_landing_files(
        workspace, {row["file_name"]: row["body"] for row in collect_dicts(files_df)}
    )
    expected = collect_multiset(parse_readings(files_df))

    assert collect_multiset(workspace.landing.read()) == expected
    assert collect_multiset(parse_readings(workspace.landing.loose_files())) == expected
    stream_bronze(workspace)
    assert collect_multiset(workspace.bronze.read()) == expected


def test_bronze_records_file_modification_time_as_landed_at(workspace):
    write_landing_files(workspace, {"one.json": "{}", "two.jsonl": "{}\n{}"})
    for name, second in {"one.json": 0, "two.jsonl": 60}.items():
        os.utime(
            Path(workspace.landing.location.path, name), (at(second).timestamp(),) * 2
        )
    assert stream_bronze(workspace).input_rows == 3
    assert collect_sorted_tuples(workspace.readings.read(), "landed_at") == [
        (at(0),),
        (at(60),),
        (at(60),),
    ]


def test_inventory_counts_empty_and_hidden_files_but_skips_in_progress_uploads(
    workspace,
):
    write_landing_files(
        workspace,
        {
            "m1_a.json": make_json_message(),
            "em pty+%20é.json": "",
            "_m2_a.json": make_json_message(),
        },
        second=0,
    )
    write_landing_files(workspace, {".m3_a.json": "{"})
    assert collect_sorted_tuples(
        build_file_inventory(workspace.landing.listing()), "files_added", "empty_files"
    ) == [(3, 1)]


def test_distributed_posix_listing_matches_hadoop_listing(
    spark, workspace, monkeypatch
):
    landed_files = {
        "a b+%41[é].json": "{}",
        "empty.json": "",
        "site=4/deep/_m.json": "{}",
        "_held/m.json": "",
        ".old": "{",
    }
    write_landing_files(workspace, landed_files, second=0)
    write_landing_files(workspace, {"site=4/.uploading.json": "{"})
    workspace.landing.write(bronze(spark, reading()).coalesce(1))
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "is_posix", lambda _: False)
        expected = collect_multiset(workspace.landing.listing())
    for method_name in ("names", "stat"):
        monkeypatch.setattr(
            StoragePath,
            method_name,
            lambda _: pytest.fail("files were looked up outside of tasks"),
        )

    listing_df = workspace.landing.listing()
    assert collect_multiset(listing_df) == expected
    assert listing_df.count() == len(landed_files) + 1


def test_each_landed_file_gets_one_receipt_and_is_counted_in_run_log(workspace):
    lines = "\n".join(
        [make_json_message(), "", "{broken", "{}", make_json_message(status="melting")]
    )
    write_landing_files(
        workspace,
        {
            "a b+%41[é].json": make_json_message(),
            "empty.json": "",
            "blank.jsonl": " \n",
            "_m2.json": "{}",
        },
    )
    run_cycle(workspace)
    write_landing_files(workspace, {"many.jsonl": lines})
    with crash_after(Table, "append"), pytest.raises(StreamingQueryException):
        run_cycle(workspace)
    run_cycle(workspace)
    delete_last_commit(workspace, "bronze")
    run_cycle(workspace)

    count_columns = ("bronze_rows", "silver_rows", "malformed_rows")
    assert collect_sorted_tuples(
        receipts_table(workspace).read(),
        "file_name",
        "run_no",
        *count_columns,
        "problem",
    ) == [
        ("_m2.json", 1, 0, 0, 0, "hidden name"),
        ("a b+%41[é].json", 1, 1, 1, 0, None),
        ("blank.jsonl", 1, 0, 0, 0, None),
        ("empty.json", 1, 0, 0, 0, None),
        ("many.jsonl", 3, 4, 1, 1, None),
    ]
    run_log = collect_sorted_tuples(
        workspace.runs.read(),
        "run_timestamp",
        "landing_files_added",
        "bronze_rows_total",
    )
    assert [record[1:] for record in run_log] == [(4, 1), (0, 5), (1, 5), (0, 5)]


def test_special_file_names_do_not_fail_stream_or_skip_or_duplicate_other_files(
    workspace,
):
    readable_names = [
        "plain.json",
        "m[1]*.json",
        "not really.gz",
        "line\nbreak.json",
        "site=4/plain.json",
        "_k=1.json",
    ]
    skip_reasons = {"m:1.json": "colon in name", "07/_m.json": "hidden name"}
    write_landing_files(
        workspace,
        dict.fromkeys([*readable_names, *skip_reasons], make_json_message())
        | {"07/08/empty.json": ""},
    )
    assert stream_bronze(workspace).output_rows == len(readable_names)
    receipts = dict(
        receipts_table(workspace).read().select("file_name", "problem").collect()
    )
    assert (
        receipts == dict.fromkeys([*readable_names, "07/08/empty.json"]) | skip_reasons
    )


def test_reports_files_past_max_age_and_archives_ingested_files(spark, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path), Settings(max_file_age_days=1, archive_landing=True)
    )
    for name, second in {
        "first.json": 0,
        "stale.json": -2 * 86_400,
        "second.json": 60,
    }.items():
        write_landing_files(workspace, {name: make_json_message()}, second)
        stream_bronze(workspace)
    receipts = collect_sorted_tuples(
        receipts_table(workspace).read(), "file_name", "problem"
    )
    assert receipts == [
        ("first.json", None),
        ("second.json", None),
        ("stale.json", "too old"),
    ]
    assert "first.json" in [
        file.name for file in (tmp_path / "ingested").rglob("*.json")
    ]
    assert workspace.bronze.read().count() == 2


def test_non_string_values_in_string_fields_are_read_as_json_text(workspace):
    body = '{"machine_id": 7.50, "status": {"b": 1, "a": [true]}, "timestamp": 7, "humidity": 1e999, "vibration": "2"}'
    write_landing_files(workspace, {"typed.json": body})
    assert tuple(workspace.landing.read().first()) == (
        "7.50",
        None,
        float("inf"),
        None,
        '{"b":1,"a":[true]}',
        "7",
    )


def test_encode_messages_derives_name_stem_and_utc_time(spark):
    raw_df = bronze(
        spark,
        reading(timestamp="2026-07-07T17:04:05.9+02:00"),
        reading(machine_id="", timestamp="abc"),
        reading(machine_id=None, timestamp=None),
    )
    assert collect_sorted_tuples(encode_messages(raw_df), "name_stem", "utc_time") == [
        ("m1_2026-07-07T17-04-05.9+02-00", "2026-07-07T15:04:05Z"),
        ("unknown_abc", None),
        ("unknown_no_timestamp", None),
    ]


def test_encoded_messages_have_unique_file_names_and_round_trip(spark, awkward_dir):
    messages_df = landing_file_encoding(spark, awkward_dir)
    rows = collect_dicts(messages_df)
    assert len({row["file_name"] for row in rows}) == len(rows)
    assert all(
        re.fullmatch(
            r"_[0-9a-f]{8}\.json", row["file_name"].removeprefix(row["name_stem"])
        )
        for row in rows
    )
    assert all(list(json.loads(row["body"])) == BRONZE.names for row in rows)
    decoded_df = messages_df.select(
        F.from_json("body", BRONZE).alias("reading")
    ).select("reading.*")
    assert collect_multiset(decoded_df) == collect_multiset(
        read_table(spark, awkward_dir, "readings").drop("landed_at")
    )


def test_compaction_preserves_all_fields_and_is_idempotent(workspace):
    records = [
        {"machine_id": f"m{index}", "extra": {"note": "two  spaces\nand a break"}}
        for index in range(9)
    ]
    files = {
        f"{index}.json": json.dumps(record, indent=2)
        for index, record in enumerate(records)
    }
    files["more.jsonl"] = json.dumps(records[0]) + "\n\n{broken"
    write_landing_files(workspace, files)

    for _ in range(2):
        hourly_stats = collect_dicts(compact_landing(workspace, records_per_file=4))
        archived = [
            json.loads(row["record"]) for row in collect_dicts(read_archive(workspace))
        ]
        assert Counter(map(repr, archived)) == Counter(
            map(repr, [*records, records[0]])
        )
        assert collect_sorted_tuples(
            malformed_records_table(workspace).read(), "file_name", "record"
        ) == [("more.jsonl", "{broken")]
        assert sum(row["source_files"] for row in hourly_stats) == 10
        assert all(row["archive_files"] <= 3 for row in hourly_stats)
    assert {
        row["file_name"]: row["body"]
        for row in collect_dicts(workspace.landing.loose_files())
    } == files

    unexpired_df = workspace.landing.loose_files().filter(F.col("file_name") > "5")
    compact_landing(workspace, unexpired_df)
    assert read_archive(workspace).count() == 10
