"""Input tables for the tests. All rows, including the corrupted ones, are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowcast.sources.tables import ALL_TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "struct<type:int,size:int,indices:array<int>,values:array<double>>": pa.struct(
        {
            "type": pa.int32(),
            "size": pa.int32(),
            "indices": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
    ),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MONITORS = [
    *[f"{number:04d}" for number in range(1, 11)],
    "0005 ",
    "0007_b",
    "临4",
    "～",
    "🚧",
]


def at(text: str) -> datetime:
    """Parse ``dd HH:MM``, with optional seconds, as a timestamp in May 2024."""
    return datetime.fromisoformat(f"2024-05-{text}")


def add_file(data_dir: Path | str, table: Table, rows: list[tuple]) -> None:
    """Append the rows to a table as a single Parquet file."""
    columns = [column.split() for column in table.schema.split(", ")]
    data = {
        name: pa.array([row[n] for row in rows], _ARROW_TYPES[dtype])
        for n, (name, dtype) in enumerate(columns)
    }
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    temp_path = path / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.table(data), temp_path)
    temp_path.rename(path / temp_path.name[1:])


def write_data_dir(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a data directory. Unspecified tables are written empty."""
    for table in ALL_TABLES:
        add_file(data_dir, table, rows.get(table.name, []))
    return str(data_dir)


def payload(monitor: str, speed: int) -> str:
    """Build a valid JSON sensor payload."""
    return json.dumps(
        {"monitor_id": monitor, "speed": f"{speed:03d}"}, separators=(",", ":")
    )


def message(
    offset: int,
    text: str | None,
    logged_at: datetime,
    sent_at: datetime | None = None,
    partition: int = 0,
) -> tuple:
    """Build a ``sensor_messages`` row."""
    return offset, partition, "road_speeds", None, text, sent_at, logged_at


def make_cell_write(
    write_id: int,
    monitor: str,
    minute: datetime,
    value: str | None,
    delay: timedelta = SECOND,
) -> tuple:
    """Build a ``cell_writes`` row."""
    return (
        write_id,
        f"{minute:%Y%m%d}_{monitor}",
        f"{minute:%H%M}",
        value,
        minute + delay,
    )


def minutes(start: str, end: str) -> list[datetime]:
    """Return timestamps at one-minute intervals from ``start`` to ``end``, inclusive."""
    return [at(start) + n * MINUTE for n in range((at(end) - at(start)) // MINUTE + 1)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build edge-case rows for all tables in random order, with duplicates where the table allows them."""
    rng = random.Random(5)
    logs = {
        "sensor_messages": _make_messages(rng),
        "speed_readings": _make_readings(rng),
        "cell_writes": _make_cell_writes(rng),
        "model_registry": _REGISTRY,
        "forecast_requests": [
            (n, *key)
            for n, key in enumerate(
                [*_make_request_keys(rng), (None, "0003"), ("now", None)]
            )
        ],
        "forecast_writes": _make_forecast_writes(rng),
        "gateway_uploads": [
            (n, *upload, at("16 00:00")) for n, upload in enumerate(_UPLOADS)
        ],
        "cell_versions": _make_cell_versions(random.Random(6)),
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 10 + 2)
        for name, rows in logs.items()
    }
    tables = {
        **with_duplicates,
        "monitor_relations": _RELATIONS,
        "saved_models": _make_saved_models(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Build the edge-case tables with hot keys: one cell, sender, record, forecast request and related monitor."""
    rng, minute = random.Random(9), at("15 19:00")
    delays = [rng.uniform(-10, 200) * SECOND for _ in range(2500)]
    burst_messages = [
        message(n, payload("0004", n % 90), at("16 00:05") + delay)
        for n, delay in enumerate(delays[:1500])
    ]
    hot_key_rows = {
        "cell_writes": [
            make_cell_write(10**7 + n, "0004", minute, f"{n % 120}_1", d)
            for n, d in enumerate(sorted(delays))
        ],
        "sensor_messages": burst_messages + burst_messages[:1] * 1500,
        "forecast_requests": [
            (10**6 + n, "2024-05-15 19:01:07", "0004") for n in range(300)
        ],
        "monitor_relations": [
            (f"spur{n}", ["0004", "0004", f"spur{n}", "0003", "0004"])
            for n in range(20)
        ],
    }
    return {
        name: rows + hot_key_rows.get(name, [])
        for name, rows in make_edge_case_tables().items()
    }


_RELATIONS = [
    ("0003", ["0001", "0002", "0003", "0004", "0005"]),
    ("0004", ["0002", "0003", "0004", "0005", "0006"]),
    ("0005", ["0005", "0005 ", "0007_b", "临4", "0004"]),
    ("0006", ["0007", "0007", "9999", "0008", "0006"]),
    ("0008", ["0006", "0007", "0008", "0009", "0010"]),
    ("临4", ["～", "临4", "🚧", "0001", "0001"]),
    ("0100", ["0009", "0010", "0100", "0101", "0102"]),
    ("0200", ["0198", "0199", "0200", "0201", "0202"]),
    ("0001", None),
    ("0002", []),
    ("0007", ["0005", None, "0007", "0008", "0009"]),
    ("0009", ["0300", "0301", "0302", "0303", "0304"]),
    ("0010", ["0010", "0010", "0400", "0401", "0402"]),
    ("0500", None),
]

_REGISTRY = [
    (1, "0003", "models/a", at("14 00:00:30")),
    (2, "0003", "models/b", at("15 19:00")),
    (3, "0003", "models/nan", at("15 23:59:30.5")),
    (4, "0003", "models/a", at("16 00:01")),
    (5, "0004", "models/c", at("15 19:00")),
    (6, "0004", "models/d", at("14 23:58")),
    (7, "0005", "models/b", at("15 18:00")),
    (8, "0005", None, at("15 23:59")),
    (9, "0006", "models/e", at("16 00:00")),
    (10, "0008", "models/c", at("13 00:00")),
    (11, "0008", "models/cut", at("16 00:00")),
    (12, "临4", "models/a", at("20 00:00")),
    (13, "0100", "models/d", at("13 00:00")),
    (14, "0200", "models/zero", at("13 00:00")),
    (15, "0001", "models/gone", at("13 00:00")),
    (2**40, "0777", "models/a", at("13 00:00")),
]

_UPLOADS = [
    (
        "status",
        '{"monitor_id":"0001","site":" a\\"b\\u00fc ","lanes":"+2","voltage":12.5,"online":true,"radio":{"level":-7}}',
    ),
    (
        "status",
        ' {"monitor_id":12,"site":[1,"a"],"lanes":2.5,"voltage":"12.5","online":"true","radio":12}\n',
    ),
    (
        "status",
        '{"MONITOR_ID":"x","site":null,"lanes":99999999999,"voltage":3,"radio":"{\\"level\\":1}"}',
    ),
    (
        "batch",
        '[{"monitor_id":"1","speed":"050"},null,7,"{}",[1],{"speed":" 5"},{"monitor_id":{"a":1},"speed":-3}]',
    ),
    (
        "speeds",
        '{"a":["1",2,null,{"x":[4]}],"b":[1,2,3,null],"c":[],"d":"[1,2,3,4]","e,":["]","[","\\"","}"]}',
    ),
    (
        "passes",
        '{"a":[{"vehicle":"van","speed":null},null,{},3,{"x":{"y":1}}],"b":"offline","c":[["van"]],"d":null}',
    ),
    *product(
        ("status", "batch", "passes"), (None, "", "{}", "[]", "null", '{"a":1', "[1] x")
    ),
    ("STATUS", '{"monitor_id":"1"}'),
    (None, "[1]"),
]


def _simulate_speed(rng: random.Random, monitor: str, minute: datetime) -> int:
    """Return a noisy speed that simulates congestion propagating along the road."""
    is_congested = (minute.minute + 2 * MONITORS.index(monitor)) % 20 < 7
    return rng.randint(5, 42) if is_congested else rng.randint(38, 110)


def _make_cell_writes(rng: random.Random) -> list[tuple]:
    spans = [
        ("13 23:55", "14 00:04"),
        ("14 23:54", "15 00:06"),
        ("15 19:00", "15 21:25"),
        ("15 23:40", "16 00:35"),
    ]
    timestamps = [
        ts
        for span in [*spans, ("15 18:56", "15 18:59"), ("16 23:50", "16 23:59")]
        for ts in minutes(*span)
    ]
    ids = iter(rng.sample(range(-50, 10**6), 10**4))
    delays = [
        -SECOND,
        0 * SECOND,
        SECOND / 2,
        30 * SECOND,
        2 * MINUTE,
        timedelta(hours=5),
    ]
    edge_case_values = [
        "-90_2",
        "+0400_+010",
        "2147483600_3",
        "-2147483648_7",
        "39_1",
        "40_1",
        "999_100",
        "1_2147483647",
    ]
    invalid_values = [
        None,
        "",
        "5_0",
        "5_-1",
        "5",
        "5_1_1",
        " 5_1",
        "5_1\n",
        "5.0_1",
        "2147483648_1",
        "５_1",
    ]
    writes = []
    for monitor in MONITORS:
        for ts in timestamps:
            if rng.random() < 0.12 or (
                monitor == "0002" and 10 <= ts.minute < 19 + ts.hour % 3
            ):
                continue
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                vehicle_count = rng.randint(1, 9)
                typical_value = f"{_simulate_speed(rng, monitor, ts) * vehicle_count + rng.randint(0, 2)}_{vehicle_count}"
                value = rng.choices(
                    [
                        typical_value,
                        rng.choice(edge_case_values),
                        rng.choice(invalid_values),
                    ],
                    [96, 1, 3],
                )[0]
                writes.append(
                    make_cell_write(next(ids), monitor, ts, value, rng.choice(delays))
                )
    keys = [
        "20240231_0001",
        "19691231_0001",
        "21000101_0001",
        "20240515_",
        "2024051_0001",
        "",
        "20241301_0001",
    ]
    keys += [
        "19700101_0003",
        "20991231_0003",
        "20240229_a\nb",
        "20240515__",
        "20240515_12",
        "20240515_00012",
    ]
    keys += [f"20240515_{number}" for number in range(9997, 10003)]
    writes += [(next(ids), key, "0000", "30_1", at("15 12:00")) for key in keys]
    fields = ["2400", "0060", "759", "", "12:0", "1200\n", "+120"]
    return writes + [
        (next(ids), "20240515_0003", field, "30_1", at("15 12:00")) for field in fields
    ]


def _make_cell_versions(rng: random.Random) -> list[tuple]:
    timestamps = [
        *minutes("15 23:58", "16 00:01"),
        at("20 00:00"),
        None,
        at("16 00:00:01"),
        datetime(2100, 1, 1),
    ]
    choices = (
        [None, "", *MONITORS[8:]],
        timestamps,
        [None, -5, 70, 2**40],
        [None, 0, 1, 2, 3, 4],
    )
    return [
        (n, rng.randint(0, 9), *map(rng.choice, choices))
        for n in rng.sample(range(-50, 5000), 600)
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "1,2",
        '{"monitor_id":"0001"',
        '{"monitor_id":"0001","speed":"5"} x',
    ]
    edge_cases += [
        "{'monitor_id':'0001','speed':'5'}",
        '{"monitor_id":null,"speed":"x"}',
        '{"monitor_id":"0001","Speed":"5"}',
    ]
    edge_cases += [
        '{ "speed": 7, "x": {"speed": "9"}, "monitor_id": 12 }\n',
        '{"monitor_id":"","speed":"+5"}',
    ]
    speeds = ['"5.0"', "5.0", '" 5"', '"5\\n"', '""', "null", "true"]
    speeds += ['"2147483648"', '"2147483647"', '"-0000000000012"']
    edge_cases += [f'{{"monitor_id":"0003","speed":{speed}}}' for speed in speeds]
    microsecond = timedelta(microseconds=1)
    boundary_delays = [
        2 * MINUTE,
        2 * MINUTE + microsecond,
        -2 * MINUTE,
        -2 * MINUTE - microsecond,
    ]
    delays = [*[SECOND] * 12, None, *boundary_delays, timedelta(hours=3)]
    records = []
    for ts in [*minutes("15 23:50", "16 00:12"), *minutes("16 00:50", "16 01:32")]:
        active_monitors = [
            monitor
            for monitor in MONITORS
            if rng.random() < (0.2 if monitor > "0008" else 0.9)
        ]
        payloads = [
            payload(monitor, _simulate_speed(rng, monitor, ts))
            for monitor in active_monitors
            for _ in range(rng.randint(1, 2))
        ]
        for text in [*payloads, *rng.sample(edge_cases, 2)]:
            logged_at = ts + rng.choice(
                [0 * SECOND, 5 * SECOND, 31 * SECOND, MINUTE - microsecond]
            )
            delay = rng.choice(delays)
            records.append((text, logged_at, delay and logged_at - delay))
    records += [
        (text, logged_at + 45 * MINUTE, sent_at)
        for text, logged_at, sent_at in rng.sample(records[:500], 40)
    ]
    offsets = rng.sample(range(2**31 - 100, 2**31 + len(records)), len(records))
    return [
        message(offset, *record, partition=int(offset % 300 < 3))
        for offset, record in zip(offsets, records)
    ]


def _make_readings(rng: random.Random) -> list[tuple]:
    timestamps = [None, *[at("16 07:13") + n * 20 * SECOND for n in range(12)]]
    monitors = [None, 0, 4, 12, -7, 1234567]
    speeds = [None, 0, -5, 47, 47, 12345, -(2**31)]
    return [
        (n, rng.choice(monitors), rng.choice(speeds), rng.choice(timestamps))
        for n in range(200)
    ]


def _make_saved_models(rng: random.Random) -> list[tuple]:
    def make_weights() -> list[float]:
        return [rng.randint(-20, 20) / 256 for _ in range(150)]

    models = [
        (name, 15, 11, make_weights()) for name in ("a", "b", "c", "d", "e", "orphan")
    ]
    models += [
        ("zero", 15, 11, [0.0] * 150),
        ("cut", 15, 11, make_weights()[:149]),
        ("none", 15, 11, None),
    ]
    invalid_weights = {"nan": float("nan"), "infinite": float("-inf"), "hole": None}
    models += [
        (name, 15, 11, [weight, *make_weights()[1:]])
        for name, weight in invalid_weights.items()
    ]
    models += [("nine", 9, 11, make_weights()), ("classless", 15, None, make_weights())]
    return [(f"models/{name}", *rest, at("13 00:00")) for name, *rest in models]


def _make_request_keys(rng: random.Random) -> list[tuple[str, str]]:
    timestamps = [
        *minutes("14 23:58", "15 00:02"),
        *minutes("15 23:58", "16 00:03"),
        *minutes("15 18:59", "15 19:02"),
    ]
    request_times = [
        str(ts + seconds * SECOND) for ts in timestamps for seconds in (0, 1, 30, 59)
    ]
    request_times += [
        "",
        "2024-02-30 00:00:00",
        "2024-05-15 24:00:00",
        "2024-05-15 19:00:60",
        "2024-05-15T19:00:00",
    ]
    request_times += [
        " 2024-05-15 19:00:00",
        "2024-05-15 19:00:00\n",
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
    ]
    targets = [target for target, _ in _RELATIONS[:9]] + ["0777", "0003 "]
    return [
        (time, target) for time in request_times for target in rng.choices(targets, k=6)
    ]


def _make_forecast_writes(rng: random.Random) -> list[tuple]:
    values = [*[f"{number}.0" for number in range(12)], None, "4", "3.5", "NaN"]
    keys = _make_request_keys(rng) + _make_request_keys(rng)
    return [
        (n, *key, rng.choice(values), at("15 12:00"))
        for n, key in zip(rng.sample(range(10**4), len(keys)), keys)
    ]
