"""Input tables for the tests. All IP addresses, user agents, names and errors are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moatwatch.functions.cells import MODE_LABELS, SEVERITIES
from moatwatch.sources.layout import (
    DELIVERY_COLUMNS,
    FILE_NAMES,
    HEADERS,
    KINDS,
    raw_columns,
)
from moatwatch.sources.tables import table_path

# Midnight in Moscow at the start of Monday 4 March 2024.
BASE_TIME = datetime(2024, 3, 3, 21, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "14:05:09",
        "2024-03-05",
        "2024-03-05T10:00Z",
        "20240305T100000Z",
    ),
    *("2024-02-30T10:00:00Z", "2024-03-05T24:00:00Z", "2024-03-05T23:59:60Z"),
    *(
        "2024-03-05T10:00:00.1234567Z",
        "2024-03-05T10:00:00.Z",
        "2024-03-05T10:00:00+18:01",
    ),
    *("2024-03-05T10:00:00+03:60", "2024-03-05T10:00:00Z\n", " 2024-03-05T10:00:00Z"),
    *("2024-03-05t10:00:00z", "0000-01-01T00:00:00Z", "2024-03-05T10:00:00+3"),
    *("2024-03-05T10:00:00 UTC", "٢٠٢٤-03-05T10:00:00Z"),
]

EDGE_CASE_IPS = [
    *(
        None,
        "",
        " ",
        "unknown",
        " 192.0.2.1",
        "192.0.2.1\n",
        "192.0.2.01",
        "192.0.2.256",
        "1.2.3",
    ),
    *(
        "192.0.2.1, 192.0.2.2",
        "0.0.0.0",
        "255.255.255.255",
        "::",
        "::1",
        "1::",
        ":::",
        "1::2::3",
    ),
    *(
        "2001:db8::1",
        "2001:DB8:0:0:0:0:0:1",
        "2001:0db8::0:1",
        "2001:db8:0:c6::5",
        "1:2:3:4:5:6:7",
    ),
    *(
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "fe80::1%eth0",
        "::ffff:192.0.2.1",
    ),
    *("12345::1", ":1::2", "1::3:4:5:6:7:8"),
]

EDGE_CASE_TEXTS = [
    *("", " ", " padded ", "null", "Others", "#note"),
    *("a;b", "a,b", 'say "hi"', '"', '""', "back\\"),
    *(
        "two\nlines",
        "two\r\nlines",
        "a\rb",
        "gap\n\n\r\nend\n",
        "tab\tbed",
        "Zeta",
        "zeta",
    ),
    *("café", "café", "сканер/7.0", "～", "\U0001f600", '",\n"', 'x"' * 4000),
]


def time_string_at(seconds: float) -> str:
    """Return the ISO-8601 timestamp ``seconds`` after ``BASE_TIME``."""
    return (BASE_TIME + timedelta(seconds=seconds)).isoformat()


def datetime_at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``BASE_TIME``, as it appears in results."""
    return (BASE_TIME + timedelta(seconds=seconds)).replace(tzinfo=None)


def event(time=0, kind="scan", severity="low", ip="192.0.2.1", **cells) -> dict:
    """Build a raw event. ``time`` is a timestamp string or seconds since ``BASE_TIME``."""
    return {
        "export_id": cells.get("export_id", 1),
        "event_time": time_string_at(time) if isinstance(time, int | float) else time,
        "event_id": kind,
        "event_severity": severity,
        "client_ip": ip,
        "client_country_name": cells.get("country", "Norland"),
        "client_browser": cells.get("browser", ""),
        "client_useragent": cells.get("agent", "probe/1.0"),
    }


def make_meta_record(
    export_id=1, webapp_id="shop", first_day=0, days=7, **cells
) -> dict:
    """Build a raw meta record whose period starts at midnight Moscow time."""
    start = BASE_TIME.astimezone(timezone(timedelta(hours=3))) + timedelta(
        days=first_day
    )
    return {
        "export_id": export_id,
        "webapp_id": webapp_id,
        "start_date": start.isoformat(" "),
        "end_date": (start + timedelta(days=days)).isoformat(" "),
        "range_days": str(days),
        "policy_name": "Baseline",
        "webapp": f"{webapp_id}.example",
        **cells,
    }


def protector(nickname, enabled="True", name="Module", export_id=1) -> dict:
    fields = {"nickname": nickname, "enabled": enabled, "protector_name": name}
    return {"export_id": export_id, **fields}


def rule(nickname, name, enabled="True", mode="block_request", export_id=1) -> dict:
    fields = {
        "protector": nickname,
        "rule_name": name,
        "enabled": enabled,
        "rule_mode": mode,
    }
    return {"export_id": export_id, **fields}


def as_csv(
    kind: str, rows: list[dict], headers: list[str] | None = None, **dialect
) -> str:
    """Serialize raw records to the CSV text of an export file."""
    headers = headers or list(HEADERS[kind])
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    columns = [HEADERS[kind].get(name) for name in headers]
    writer.writerows([row.get(column, "extra") for column in columns] for row in rows)
    return buffer.getvalue()


def write_export(export_dir: Path, **overrides: str | None) -> None:
    """Write a minimal export. An override replaces a file's contents, or omits the file if None."""
    rows = {
        "events": event(severity="high"),
        "meta": make_meta_record(),
        "protectors": protector("http"),
        "rules": rule("http", "scan"),
    }
    export_dir.mkdir(parents=True, exist_ok=True)
    for kind, name in FILE_NAMES.items():
        text = overrides.get(kind, as_csv(kind, [rows[kind]]))
        if text is not None:
            (export_dir / name).write_bytes(text.encode())


def as_table(kind: str, rows: list[dict]) -> pa.Table:
    """Convert raw rows to an Arrow table. ``seq`` defaults to the row's 1-based position."""
    columns = DELIVERY_COLUMNS if kind == "files" else raw_columns(kind)
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows, 1)], schema
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet and return their directory. Omitted tables are empty."""
    for kind in (*KINDS, "files"):
        pq.write_table(
            as_table(kind, tables.get(kind, [])), table_path(str(data_dir), kind)
        )
    return str(data_dir)


def read_rows(data_dir: str, kind: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, kind)).to_pylist()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all five tables with many ties, boundary values, duplicates and malformed values.

    The exports are interleaved and ``seq`` has wide gaps.
    """
    rng = random.Random(seed)
    attack_types = [f"attack {i}" for i in range(12)]
    tables = {
        "events": _generate_edge_case_events(rng, attack_types),
        "meta": _generate_edge_case_meta(rng),
        **_generate_edge_case_config(rng, attack_types),
    }
    for records in tables.values():
        records += [dict(record) for record in rng.sample(records, len(records) // 12)]
        rng.shuffle(records)
        for position, record in enumerate(records):
            record["seq"] = position * 997 - 100_000
    return {**tables, "files": _generate_edge_case_files(rng, tables)}


def _skewed_choice(
    rng: random.Random, common: list, edge_cases: list, edge_rate: float = 0.15
):
    if rng.random() < edge_rate:
        return rng.choice(edge_cases)
    return common[int(len(common) * rng.random() ** 2)]


def _random_time_string(rng: random.Random, seconds: float) -> str:
    minutes = rng.choice([0, 0, 180, 330, -240, 1080])
    time = (BASE_TIME + timedelta(seconds=seconds)).astimezone(
        timezone(timedelta(minutes=minutes))
    )
    text = time.isoformat(rng.choice("T "))
    local_time, offset = text[:-6], text[-6:]
    offset_formats = [offset, offset.replace(":", ""), offset.removesuffix(":00")]
    return local_time + rng.choice(
        offset_formats if minutes else [*offset_formats, "Z", ""]
    )


def _generate_edge_case_events(
    rng: random.Random, attack_types: list[str]
) -> list[dict]:
    ips = [f"198.51.{100 + i % 3}.{i}" for i in range(45)]
    user_agents = [
        f"tool-{name}/{version}.0" for name in "abcdefghijkl" for version in (1, 22)
    ]
    # Gaps between events at and near the rate, wave and session thresholds.
    gaps = [0, 0, 1, 7, 59.999999, 60, 900, 900.000001, 1800, 1800.000001]

    def make_event(seconds: float, export_id: int, ip: str | None, **overrides) -> dict:
        fields = {
            "time": _skewed_choice(
                rng, [_random_time_string(rng, seconds)], INVALID_TIMESTAMPS, 0.04
            ),
            "kind": _skewed_choice(rng, attack_types, [None, *EDGE_CASE_TEXTS[:-1]]),
            "severity": _skewed_choice(
                rng, list(SEVERITIES), [None, "", "HIGH", " low", "critical"]
            ),
            "country": _skewed_choice(
                rng, [f"Land {name}" for name in "ABCDEFGHIJKL"], [None, "", " "]
            ),
            "browser": _skewed_choice(rng, ["", "Fox", "Owl", "owl"], [None, " "]),
            "agent": _skewed_choice(rng, user_agents, [None, *EDGE_CASE_TEXTS]),
        }
        return event(ip=ip, export_id=export_id, **{**fields, **overrides})

    events = []
    for _ in range(330):
        export_id, ip = 1 + int(45 * rng.random() ** 3), _skewed_choice(
            rng, ips, EDGE_CASE_IPS
        )
        seconds = rng.randrange(21 * 48) * 1800
        for _ in range(rng.randint(1, 12)):
            events.append(make_event(seconds, export_id, ip))
            seconds += rng.choice(gaps)
    for start in (3 * 86400 - 120, 17 * 86400):
        events += [make_event(start + 3 * step, 2, ips[0]) for step in range(130)]
    events += [make_event(5000, export_id, "203.0.113.9") for export_id in range(1, 46)]
    events += [make_event(6000, 3, ip) for ip in EDGE_CASE_IPS]
    events += [
        make_event(7000, 4, f"10.{rng.randrange(9)}.{host % 5}.{host}")
        for host in range(90)
    ]
    events += [
        event(8000, severity="high", ip=f"172.16.0.{host}")
        for host in [0] * 20 + [6] * 20
    ]
    for link in range(8):
        events += [
            event(ip=f"172.16.0.{link + offset}", agent=f"rare/{link}")
            for offset in (0, 1)
        ]
    return [
        *events,
        event("2013-06-01T20:30:00Z", export_id=5),
        event("1969-12-31T20:59:59.5Z", export_id=50),
        event(0, export_id=50),
        event(12.5, export_id=51),
    ]


def _generate_edge_case_meta(rng: random.Random) -> list[dict]:
    edge_cases = [
        *({"webapp_id": blank} for blank in (None, "")),
        *({"policy_name": blank} for blank in (None, "")),
        *({"range_days": text} for text in (None, "7.0", "10000", "7\n", "0007")),
        *(
            {"start_date": text}
            for text in (None, "2024-03-04", "2024-02-31 00:00:00+03:00")
        ),
        *(
            {"end_date": f"2024-03-11{suffix}"}
            for suffix in (" 02:30:00+05:30", "T00:00:00+03:00")
        ),
    ]
    meta = [
        make_meta_record(50, "archive", range_days="1400"),
        make_meta_record(51),
        make_meta_record(52),
        make_meta_record(53, days=0),
    ]
    for export_id in range(1, 44):
        webapp_id = f"app-{export_id % 3 if export_id < 19 else export_id}"
        first_day = rng.choice([0, 7, 7, 14, 17, 35])
        days = rng.choice([7, 7, 7, 14, 0])
        policy = rng.choice(["Baseline", "Strict"])
        meta.append(
            make_meta_record(export_id, webapp_id, first_day, days, policy_name=policy)
        )
    meta += [
        {**make_meta_record(60 + i, "app-1"), **overrides}
        for i, overrides in enumerate(edge_cases)
    ]
    return meta + [
        {**make_meta_record(rng.randint(1, 43), "app-2"), **overrides}
        for overrides in edge_cases
    ]


def _generate_edge_case_config(
    rng: random.Random, attack_types: list[str]
) -> dict[str, list[dict]]:
    nicknames = ["http", "sql-guard", "sql_guard", "xss", "bot-net-guard"]
    flags = (["True", "True", "False"], [None, "", "true", "TRUE", "1", "True "])
    protectors, rules = [], []
    for export_id in rng.sample(range(1, 66), 58):
        for _ in range(rng.choice([0, 4, 6, 8])):
            key = _skewed_choice(rng, nicknames, [None, "", "HTTP"])
            name = rng.choice(["A", "B", None])
            protectors.append(
                protector(key, _skewed_choice(rng, *flags), name, export_id)
            )
        for _ in range(rng.choice([0, 12, 16, 20])):
            key = _skewed_choice(rng, nicknames, [None, "", "gone"])
            name = _skewed_choice(rng, attack_types, [None, *EDGE_CASE_TEXTS[:-1]])
            mode = _skewed_choice(
                rng, ["block_request"], [*MODE_LABELS, None, "", "custom"], 0.5
            )
            rules.append(rule(key, name, _skewed_choice(rng, *flags), mode, export_id))
    return {"protectors": protectors, "rules": rules}


def _generate_edge_case_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    def generate_csv(kind: str, export_id: int) -> str:
        records = [row for row in tables[kind] if row["export_id"] == export_id]
        if export_id % 5:
            records = [
                row
                for row in records
                if row.get("event_time", 0) not in INVALID_TIMESTAMPS
            ]
        headers = list(HEADERS[kind])
        headers += rng.choice(
            [[], [], ["NODE", "é", "Z,\n"], headers[:1], ["NODE", "NODE", ""]]
        )
        rng.shuffle(headers)
        line_end = rng.choice(["\r\n", "\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = as_csv(kind, records, headers, lineterminator=line_end, quoting=quoting)
        edge_cases = [
            "",
            line_end,
            text.removesuffix(line_end),
            line_end + text + line_end * 2,
            text + "short" + line_end,
            text.removesuffix(line_end) + ",surplus,",
            as_csv(kind, []),
            as_csv(kind, [], list(HEADERS[kind])[1:]),
            as_csv(kind, records, list(HEADERS[kind])[:-1]),
        ]
        return _skewed_choice(rng, [text], edge_cases, 0.3)

    uploads = [(100, "notes.txt", "not an export file"), (3, "events.csv.tmp", "a,b\n")]
    for export_id in range(3, 40):
        for kind, name in FILE_NAMES.items():
            num_versions = _skewed_choice(rng, [1], [0, 2, 2, 2], 0.25)
            uploads += [
                (export_id, name, generate_csv(kind, export_id))
                for _ in range(num_versions)
            ]
    files = [
        {
            "file_id": file_id,
            "export_id": export_id,
            "file_name": name,
            "received_at": BASE_TIME + timedelta(hours=rng.randrange(6)),
            "csv_text": text,
        }
        for file_id, (export_id, name, text) in enumerate(uploads)
    ]
    files += rng.sample(files, 20)
    rng.shuffle(files)
    return files
