"""Generators for small test datasets. All values, including the malformed file contents, are synthetic.

`write_edge_case_dataset` covers key skew (one machine with a third of the rows, at microsecond precision), a heavily
duplicated row, values on range and block boundaries, cascading overheating on one line, overlapping and inconsistent
tickets, and every kind of malformed JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeline.schemas import BRONZE
from gaugeline.sources.dataset import TABLES, table_path

BASE_TIME = datetime(2026, 9, 14, 22, tzinfo=UTC)
NAN = float("nan")
MACHINE_IDS = [
    "busy",
    "",
    "Zeta",
    "zeta ",
    "máquina",
    "\U0001f527",
    "￮",
    *(f"m{number:02}" for number in range(24)),
]

_EDGE_CASE_VALUES = {
    "machine_id": [None],
    "temperature": [None, NAN, 999.0, -20.1, -20.0, 150.0, 85.0, 130.0, float("inf")],
    "humidity": [None, NAN, 150.0, 0.0, 100.0, -0.1],
    "vibration": [None, NAN, 75.0, 0.0, 50.0],
    "status": [
        None,
        "",
        "melting",
        "MELTING",
        " idle ",
        "error\n",
        "ERROR",
        "Running",
        "停止",
        'a "b"\\',
    ],
    "timestamp": [
        None,
        "",
        "abc",
        "14/09/2026",
        "178943",
        "2026-09-15",
        "2026-02-30T00:00:00Z",
        "2026-09-15 25:00:00",
    ],
}

_MALFORMED_FILES = [
    "",
    " \n\t",
    "{}",
    "null",
    "17",
    "not json",
    '[{"machine_id": "in_array"}]',
    '{"machine_id": "cut", "temperature": 5, "status": "ru',
    '{"machine_id": "trailing"} rubbish',
    '{"machine_id": "one"}\n{"machine_id": "two"}',
    '{"machine_id": "one"}, {"machine_id": "two"}',
    '{"machine_id": "comma",}',
    "{'machine_id': 'single'}",
    '{"machine_id": "bare", "temperature": NaN}',
    '{"machine_id": "quoted", "temperature": "NaN", "humidity": "50", "vibration": true}',
    '{"machine_id": "twice", "temperature": 5, "temperature": "x", "humidity": "x", "humidity": 6}',
    '{"machine_id": 42, "temperature": 1e2, "humidity": [1], "vibration": {"a": 1}, "timestamp": 1789445197.25}',
    '{"machine_id": ["a",1], "status": {"a":null}, "timestamp": false, "Temperature": 70}',
    '{"machine_id": "e\\u00e4 \\"q\\" \\\\", "diag": {"status": "x", "status": "y"}, "": "s", "tab\\t": -0.5}',
    '\r\n{\r\n  "machine_id": "crlf",\r\n  "status": "a  b"\r\n}\r\n',
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(
            arrow_table, table_path(str(output_dir), name), row_group_size=1000
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return write_tables(
        output_dir,
        readings=readings,
        landing_files=_generate_landing_files(rng, readings),
        run_log=_generate_run_log(rng),
        machines=_generate_machines(rng),
        breakdowns=_generate_breakdowns(rng),
    )


def _at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def _format_timestamp(rng: random.Random, event_time: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([120, -210])))
    naive_time = event_time.replace(tzinfo=None)
    return rng.choice(
        [f"{naive_time.isoformat()}Z"] * 3
        + [naive_time.isoformat(" "), event_time.astimezone(tz).isoformat()]
    )


def _generate_series(
    rng: random.Random, machine_id: str, start: int, intervals: list[float], count: int
) -> list[dict]:
    """Generate readings whose values often repeat, producing constant runs, ties and duplicate deliveries."""
    rows = []
    second = start
    state = {
        "temperature": 70.0,
        "humidity": 50.0,
        "vibration": 2.0,
        "status": "running",
    }
    for _ in range(count):
        is_overheating = (second // 180 + MACHINE_IDS.index(machine_id)) % 7 == 0
        new_values = {
            "temperature": round(
                rng.gauss(95 if is_overheating else 65, 3),
                6 if machine_id == "busy" else 1,
            ),
            "humidity": float(rng.randint(40, 44)),
            "vibration": round(rng.choice([2, 2, 2, 6]) + rng.random(), 1),
            "status": rng.choice(["running"] * 4 + ["idle", "error"]),
        }
        update_probability = {
            "temperature": 0.8,
            "humidity": 0.1,
            "vibration": 0.2,
            "status": 0.3,
        }
        state |= {
            name: value
            for name, value in new_values.items()
            if rng.random() < update_probability[name]
        }
        delay = rng.choice([1] * 25 + [0, 130, 500, 4000, 9000])
        row = {
            "machine_id": machine_id,
            **state,
            "timestamp": _format_timestamp(rng, _at(second)),
            "landed_at": _at(second + delay),
        }
        for field in rng.sample(
            list(_EDGE_CASE_VALUES), rng.choice([0] * 20 + [1, 1, 3])
        ):
            row[field] = rng.choice(_EDGE_CASE_VALUES[field])
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(
                {
                    **row,
                    "landed_at": row["landed_at"]
                    + timedelta(seconds=rng.choice([0, 60, 3000])),
                }
            )
        second += rng.choice(intervals)
    return rows


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for start in (6000, 13200, 20400):
        rows += _generate_series(rng, "busy", start, [0, 0.000001, 0.25, 1, 2, 3], 1200)
        for machine_id in MACHINE_IDS[1:-2]:
            rows += _generate_series(
                rng,
                machine_id,
                start,
                [0, 10, 20, 20, 30, 30, 60, 60] * 2 + [61, 300, 301],
                60,
            )
    rows += [{**rows[0], **_make_valid_reading("busy", 6100)}] * 700
    rows += [{"landed_at": _at(10)}] * 50
    rows += [
        _make_valid_reading("m00", 0) | {"timestamp": "2000-01-01T00:00:07Z"},
        _make_valid_reading("m22", 30) | {"status": "melting"},
    ]
    rows += [
        _make_valid_reading("m01", 40)
        | {"timestamp": "2087-05-06T07:08:09Z", "humidity": None},
        _make_valid_reading("single", 50),
    ]
    rows += [_make_valid_reading("frozen", 7000 + 45 * step) for step in range(100)]
    return sorted(rows, key=lambda row: row["landed_at"])


def _make_valid_reading(machine_id: str, second: int) -> dict:
    values = [machine_id, 70.1, 50.0, 2.3, "running", f"{_at(second):%FT%TZ}"]
    return dict(zip(BRONZE.names, values, strict=True), landed_at=_at(second + 1))


def _generate_landing_files(rng: random.Random, readings: list[dict]) -> list[dict]:
    def to_json(row: dict, indent: int | None) -> str:
        return json.dumps(
            {name: row.get(name) for name in BRONZE.names},
            indent=indent,
            ensure_ascii=bool(indent),
        )

    recent_readings = rng.choices(
        [row for row in readings if row["landed_at"] > _at(21000)], k=500
    )
    recent_readings += [
        _make_valid_reading("waiting", 40_000 + step) for step in range(3)
    ]
    files = [
        (f"r{i}.json", row["landed_at"], to_json(row, 2))
        for i, row in enumerate(recent_readings[100:])
    ]
    files += [
        (f"broken{i}.json", _at(21500 + 10 * i), body)
        for i, body in enumerate(_MALFORMED_FILES)
    ]
    lines = [to_json(row, None) for row in recent_readings[:100]] + _MALFORMED_FILES
    files += [
        ("many.jsonl", _at(21700), "\n".join(lines)),
        ("crlf.jsonl", _at(21400), "\r\n".join(lines[:5])),
    ]
    files += [("alone.json", _at(100), ""), ("plain.txt", _at(4000), "retry later")]
    return [
        dict(zip(TABLES["landing_files"].names, file, strict=True)) for file in files
    ]


def _generate_run_log(rng: random.Random) -> list[dict]:
    rows = []
    for line_id, run_count, success_weight in [
        (1, 400, 3),
        (2, 60, 6),
        (3, 20, 0),
        (4, 1, 6),
    ]:
        second, bronze_rows = 3000.0, 0
        for _ in range(run_count):
            second += rng.choice([0, 30.5, 120, 120, 180, 180.000001])
            bronze_rows = rng.choice([bronze_rows] * 8 + [0, bronze_rows + 9]) + 100
            values = [
                f"{rng.getrandbits(48):012x}",
                _at(second),
                1,
                100,
                90,
                2,
                bronze_rows,
                bronze_rows - 10,
                5,
            ]
            values += [
                rng.choice([10] * 9 + [11]),
                90.0,
                rng.choice([30.5, 120.0, 120.1, rng.random() * 90]),
            ]
            values += [
                rng.choice(["success"] * success_weight + ["failed", "Success"]),
                line_id,
            ]
            rows += [
                dict(zip(TABLES["run_log"].names, values, strict=True))
            ] * rng.choice([1] * 9 + [3])
    return rows


def _generate_machines(rng: random.Random) -> list[dict]:
    return [
        {
            "machine_id": machine_id,
            "site_id": rng.choice([1, 1, 1, 2, None]),
            "line_id": rng.choice([1] * 6 + [2, 2, None]),
            "model": rng.choice(["press", "press", "Press", "", None]),
            "report_interval_s": rng.choice([1, 7, 30, 0, -5, None]),
        }
        for machine_id in MACHINE_IDS
        if machine_id != "m05"
    ] + [{"machine_id": "frozen", "model": "still"}]


def _generate_breakdowns(rng: random.Random) -> list[dict]:
    rows = []
    for breakdown_id in range(400):
        start = (
            rng.choice([-90_000, 6000, 13200, 20400])
            + rng.choice([0, 0, 0.25])
            + 30 * rng.randrange(150)
        )
        duration = rng.choice([30, 30, 60, 90, 0, -30, 5000.5, None])
        row = {
            "breakdown_id": breakdown_id,
            "machine_id": rng.choice(["busy"] * 15 + [None, "gone", *MACHINE_IDS]),
        }
        row |= {
            "started_at": _at(start),
            "ended_at": None if duration is None else _at(start + duration),
        }
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows
