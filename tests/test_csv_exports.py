"""Test the CSV jobs against the same files parsed individually with Python's csv module."""

import csv
import io
import json
import random
import re
from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import array_size, col, length

from moatwatch.plans.ingest import files, queries
from moatwatch.plans.policy import rollout
from moatwatch.plans.report import queries as report
from moatwatch.plans.report.job import run_report_job
from moatwatch.session import session_settings
from moatwatch.sources.deliveries import unpack_deliveries
from moatwatch.sources.export_folders import ExportFolders, SingleExport
from moatwatch.sources.layout import FILE_NAMES, HEADERS, KINDS
from moatwatch.sources.load_folders import LoadFolders
from moatwatch.sources.tables import read_deliveries
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_typed_views,
    rows_of,
)
from tests.tables import as_csv, event, make_meta_record, read_rows, rule, write_export


@dataclass
class CsvFile:
    kind: str
    text: str
    file_id: int = 0

    def __post_init__(self):
        lines = [
            fields
            for fields in csv.reader(io.StringIO(self.text, newline=""))
            if fields
        ]
        self.header, *self.lines = lines or [[]]
        self.missing = sorted(set(HEADERS[self.kind]) - set(self.header))
        self.extra = sorted(set(self.header) - set(HEADERS[self.kind]))

    def records(self, export_id) -> list[dict]:
        padding = [None] * len(self.header)
        rows = (dict(zip(self.header, fields + padding)) for fields in self.lines)
        return [
            {
                "seq": seq,
                "export_id": export_id,
                **{
                    column: row.get(name) for name, column in HEADERS[self.kind].items()
                },
                "extras": [(name, row[name]) for name in self.extra],
                "missing_headers": self.missing,
            }
            for seq, row in enumerate(rows, 1)
        ]


class Inbox:
    """The latest delivered version of each export file in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        deliveries = sorted(
            read_rows(data_dir, "files"), key=lambda row: row["file_id"]
        )
        self.export_ids = {row["export_id"] for row in deliveries}
        self.files = {
            (row["export_id"], kind): CsvFile(kind, row["csv_text"], row["file_id"])
            for row in deliveries
            for kind, name in FILE_NAMES.items()
            if row["file_name"] == name
        }

    def records(self, kind: str, require_all_headers: bool = True) -> list[dict]:
        return [
            record
            for (export_id, _), file in self.files.items()
            if file.kind == kind and not (require_all_headers and file.missing)
            for record in file.records(export_id)
        ]


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def inbox(request):
    return Inbox(request.getfixturevalue(request.param))


@pytest.fixture
def parsed_dir(inbox, data):
    """Write raw tables from the inbox files that have all required headers."""
    return data(**{kind: inbox.records(kind) for kind in KINDS})


def test_csv_scan_maps_columns_by_each_files_header(spark, inbox):
    assert_same_rows(
        queries.csv_scan(spark, inbox.data_dir), inbox.records("events", False)
    )


def test_file_check(spark, inbox):
    def validate_file(file: CsvFile | None) -> tuple:
        if file is None:
            return None, None, None, None, None, "absent"
        ragged_count = sum(len(fields) != len(file.header) for fields in file.lines)
        conditions = {
            "empty": not file.lines,
            "bad_header": file.missing,
            "ragged": ragged_count,
        }
        status = next((name for name in conditions if conditions[name]), "ok")
        return (
            file.file_id,
            len(file.lines),
            ragged_count,
            file.missing,
            file.extra,
            status,
        )

    expected = [
        (export_id, name, *validate_file(inbox.files.get((export_id, kind))))
        for export_id in inbox.export_ids
        for kind, name in FILE_NAMES.items()
    ]
    assert_same_rows(queries.export_file_check(spark, inbox.data_dir), expected)


def test_event_ingest(spark, inbox, parsed_dir):
    extras = {
        (row["export_id"], row["seq"]): row["extras"] for row in inbox.records("events")
    }
    typed_rows = query_typed_views(
        parsed_dir,
        """SELECT export_id, seq, ts, attack_type, severity, client_ip, country, browser, user_agent
        FROM typed_events""",
    )
    expected = [(*row, extras[row[:2]]) for row in typed_rows]
    assert_same_rows(queries.events_csv_ingest(spark, inbox.data_dir), expected)


def test_config_ingest(spark, inbox, parsed_dir):
    expected = query_typed_views(
        parsed_dir,
        """SELECT export_id, r.seq, protector, r.enabled, rule_name, rule_mode, protector_name,
            p.enabled AS protector_enabled
        FROM typed_rules AS r LEFT JOIN deciding_protectors AS p USING (export_id, protector)""",
    )
    assert_same_rows(queries.config_csv_ingest(spark, inbox.data_dir), expected)


def test_report_job_writes_reports_for_valid_exports_only(
    spark, inbox, parsed_dir, data, tmp_path
):
    base_query = (
        "SELECT export_id FROM usable_meta EXCEPT SELECT export_id FROM typed_events"
    )
    valid_ids = {
        export_id
        for (export_id,) in query_typed_views(
            parsed_dir, f"{base_query} WHERE ts IS NULL"
        )
        if all(
            (file := inbox.files.get((export_id, kind)))
            and not (file.lines and file.missing)
            for kind in KINDS
        )
    }
    assert valid_ids and valid_ids != inbox.export_ids
    valid_records = {
        kind: [row for row in inbox.records(kind) if row["export_id"] in valid_ids]
        for kind in KINDS
    }
    valid_dir = data(**valid_records)
    rule_counts = Counter(
        query_typed_views(valid_dir, "SELECT export_id FROM rules_in_force")
    )

    def summarize_export(export_id: int) -> tuple:
        events = [
            row for row in valid_records["events"] if row["export_id"] == export_id
        ]
        severity_counts = Counter(row["event_severity"] for row in events)
        counters = [
            Counter(row[name] for row in events) for name in ("event_id", "client_ip")
        ]
        pairs = {(row["event_id"], row["client_useragent"]) for row in events}
        return (
            *(severity_counts[level] for level in ("high", "medium", "low", "info")),
            *(
                max(sorted(set(counts) - {None}), key=counts.get, default=None)
                for counts in counters
            ),
            rule_counts[(export_id,)],
            sum(None not in pair for pair in pairs),
        )

    headers = query_typed_views(
        valid_dir,
        "SELECT export_id, 'ok', webapp, start_date, end_date FROM usable_meta",
    )
    expected = [(*header, *summarize_export(header[0])) for header in headers]
    expected += [
        (export_id, "failed", *[None] * 11)
        for export_id in inbox.export_ids - valid_ids
    ]

    source = str(tmp_path / "exports")
    output = str(tmp_path / "output")
    unpack_deliveries(read_deliveries(spark, inbox.data_dir), source)
    summaries = run_report_job(
        spark, source, output, user_agents=True, id_type="bigint"
    )
    assert_same_rows(summaries, expected)
    reports_df = spark.read.parquet(f"{output}/reports")
    assert_matches_definition(reports_df, report.report_dataset, valid_dir)


def test_report_job_records_failure_reasons_and_removes_stale_reports(spark, tmp_path):
    source = tmp_path / "in put"
    output = tmp_path / "output"
    write_export(source / "spoiled")
    run_report_job(spark, str(source), str(output), report_format="json")

    write_export(source / "2024" / "café + 100%", events="")
    write_export(source / "spoiled", events=as_csv("events", [event(), event("soon")]))
    write_export(
        source / "partial",
        meta=as_csv("meta", [make_meta_record(range_days="week")]),
        protectors=None,
        rules=as_csv("rules", [rule("http", "scan")], ["name", "protector"]),
    )
    run_report_job(spark, str(source), str(output), report_format="json")

    assert rows_of(spark.read.parquet(str(output / "status"))) == [
        ("2024/café + 100%", "ok", ()),
        (
            "partial",
            "failed",
            (
                "meta.csv has no usable first record",
                "protectors.csv is absent",
                "rules.csv lacks enabled, mode",
            ),
        ),
        (
            "spoiled",
            "failed",
            ("events.csv has unreadable times: 1, the first in record 2",),
        ),
    ]
    lines = b"".join(
        path.read_bytes() for path in output.glob("reports/*.json")
    ).splitlines()
    assert [json.loads(line)["export_id"] for line in lines] == ["2024/café + 100%"]
    assert not (output / "user_agents").exists()


def test_files_with_missing_headers_are_rejected_with_reason(spark, tmp_path):
    write_export(tmp_path / "in" / "good")
    write_export(
        tmp_path / "in" / "bad",
        protectors="",
        rules="name,mode,Enabled\nscan,count,True",
    )
    config_df = files.ingest_config(
        ExportFolders(spark, str(tmp_path / "in")), str(tmp_path)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_config_files"))
    assert rows_of(config_df.select("export_id")) == [("good",)]
    assert rows_of(rejected_df.drop("path")) == [
        ("bad", "protectors.csv", "lacks enabled, name, nickname"),
        ("bad", "rules.csv", "lacks enabled, protector"),
    ]


def test_large_files_are_split_across_tasks_even_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic fields: some exceed the block size, and some have a quote inside an unquoted field.
    fields = [
        "a",
        "",
        '"b,c"',
        '"d""\n""e"',
        '"\r\n\n"',
        '"' + "f,g\n" * 150 + '"',
        '5" disk',
        '""',
    ]
    texts = {"small": as_csv("rules", [rule("http", "scan")])}
    for name, line_end in (("unix", "\n"), ("windows", "\r\n")):
        records = [",".join(rng.choices(fields, k=rng.randrange(7))) for _ in range(60)]
        texts[name] = line_end.join(
            ["", 'name,"x\ny",mode,protector,enabled', *records]
        )
    for name, text in texts.items():
        write_export(tmp_path / name, rules=text)

    settings = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, settings):
        folders = ExportFolders(spark, str(tmp_path), whole_file_limit=1000)
        expected = [
            row for name in texts for row in CsvFile("rules", texts[name]).records(name)
        ]
        expected_with_flags = [(*row.values(), False, False) for row in expected]
        assert_same_rows(folders.records("rules"), expected_with_flags)
        assert rows_of(folders.files("rules").select("missing_headers")) == [((),)] * 3


def test_whole_file_and_split_reads_return_same_records_and_errors(spark, tmp_path):
    header = "name,mode,protector,enabled"
    line = "a,count,http,True"
    # Synthetic files with edge cases at the start or end.
    texts = {
        "marked [1]": f"\ufeff{header}\r\n{line}\r\n",
        "lone + cr": f"{header}\nb\r{line}\n{line}\r",
        "no end%20": f"{header}\n{line}",
        "deep/er/still": f"{header}\n{line}\n\r",
        "blank": "\n\r\n",
        "open": f'{header}\n{line}\n"' + f"{line}\n" * 200,
        "open header": f'"{header}\n{line}\n',
    }
    for name, text in texts.items():
        write_export(tmp_path / "in" / name, rules=text)
    whole_file_reader, split_reader = (
        ExportFolders(spark, str(tmp_path / "in"), whole_file_limit=limit)
        for limit in (10**6, 0)
    )
    assert_same_rows(split_reader.records("rules"), whole_file_reader.records("rules"))
    assert_same_rows(split_reader.files("rules"), whole_file_reader.files("rules"))

    config_df = files.ingest_config(whole_file_reader, str(tmp_path))
    assert rows_of(config_df.select("export_id", "rule_name", "enabled")) == [
        ("deep/er/still", "a", True),
        ("lone + cr", "a", True),
        ("lone + cr", "b\ra", True),
        ("marked [1]", "a", True),
        ("no end%20", "a", True),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_config_files"))
    assert rows_of(rejected_df.select("export_id", "reason")) == [
        ("blank", "lacks enabled, mode, name, protector"),
        ("open", "has a quote that is never closed"),
        ("open header", "has a quote that is never closed"),
    ]


def test_file_check_ignores_byte_order_mark(spark, data):
    text = "\ufeff" + as_csv("events", [event()])
    data_dir = data(
        files=[dict(file_id=1, export_id=1, file_name="events.csv", csv_text=text)]
    )
    assert (
        queries.export_file_check(spark, data_dir).where("status = 'ok'").count() == 1
    )


def test_lists_thousands_of_folders_including_empty_files(spark, tmp_path, capsys):
    file_variants = [
        ("events.csv", as_csv("events", [event()])),
        ("events.csv", ""),
        ("stray", ""),
    ]
    for export_id in range(3000):
        name, text = file_variants[export_id % 3]
        (tmp_path / str(export_id)).mkdir()
        (tmp_path / str(export_id) / name).write_text(text)
    folders = ExportFolders(spark, str(tmp_path), id_type="bigint")
    files_df = folders.listing.join(
        folders.files("events"), folders.listing.columns, "left"
    )
    grouped = files_df.groupBy(
        col("export_id") % 3, "file_name", array_size("missing_headers")
    )
    assert rows_of(grouped.count()) == [
        (0, "events.csv", 0, 1000),
        (1, "events.csv", 7, 1000),
        (2, "stray", None, 1000),
    ]
    records_df = folders.records("events")
    records_df.explain()
    plan = capsys.readouterr().out
    assert records_df.count() == 1000
    assert "FileScan binaryFile" in plan and not re.search(
        "Arrow|Python|Exchange", plan
    )


def test_all_steps_support_hadoop_only_paths(spark, awkward_dir, tmp_path):
    mount_key = "fs.viewfs.mounttable.exports.link./disk"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    unpack_deliveries(
        read_deliveries(spark, awkward_dir), "viewfs://exports/disk/in [1]"
    )
    summaries = run_report_job(
        spark,
        "viewfs://exports/disk/in [1]",
        "viewfs://exports/disk/out",
        user_agents=True,
        id_type="bigint",
    )
    assert_matches_definition(summaries, report.report_job, awkward_dir)
    split_reader = ExportFolders(
        spark, "viewfs://exports/disk/in [1]", FILE_NAMES, "bigint", 600
    )
    config_df = files.ingest_config(split_reader, "viewfs://exports/disk/out")
    assert_matches_definition(config_df, queries.config_csv_ingest, awkward_dir)


def test_rejects_file_with_oversized_record_between_stray_quotes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("moatwatch.sources.csv_files.MAX_RECORD_BYTES", 2000)
    line = "a,count,http,True\n"
    # Synthetic files in which two rule names each begin with a stray quote.
    for name, distance in (("near", 50), ("far", 500)):
        text = f'name,mode,protector,enabled\n{line * 99}"{line * distance}"{line * 99}'
        write_export(tmp_path / name, rules=text)
    folders = ExportFolders(spark, str(tmp_path), whole_file_limit=1000)
    assert rows_of(
        files.find_rejected_files(folders, ["rules"])["export_id", "reason"]
    ) == [("far", "has a record of over 2000 bytes in quotes")]
    valid_counts = (
        files.read_valid_records(folders, "rules").groupBy("export_id").count()
    )
    assert rows_of(valid_counts) == [("near", 198)]


def test_rerun_refreshes_own_datasets_and_preserves_unrelated_files(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    write_export(source / "good")
    write_export(source / "spoiled")
    (output / "user_agents").mkdir(parents=True)
    (output / "user_agents" / "notes.txt").write_text("somebody else's")
    run_report_job(spark, str(source), str(output), documents=True)
    write_export(source / "spoiled", events=as_csv("events", [event()]) + '"')
    run_report_job(spark, str(source), str(output))
    assert [path.name for path in output.glob("documents/export_id=*")] == [
        "export_id=good"
    ]
    assert [path.name for path in output.glob("user_agents/*")] == ["notes.txt"]


def test_rollout_preview_accepts_arbitrary_paths_and_recomputes_on_rerun(
    spark, tmp_path
):
    events = as_csv("events", [event(kind="scan"), event(0, "sqli", "high")])
    write_export(tmp_path / "in" / "1", events=events)
    write_export(tmp_path / "in" / "2", rules="name\nscan")
    paths = {
        "protectors": tmp_path / "in" / "1" / "protectors.csv",
        "rules": tmp_path / "new.txt",
    }
    folders = ExportFolders(spark, str(tmp_path / "in"), id_type="bigint")
    output = LoadFolders(spark, str(tmp_path / "out"))
    for name in ("scan", "sqli"):
        text = f"name,mode,protector,enabled,owner\n{name},block_ip,http,True,ops"
        paths["rules"].write_text(text)
        candidate = SingleExport(
            spark, 9, {kind: str(path) for kind, path in paths.items()}
        )
        preview = rollout.preview_rollout(folders, candidate, output)
    assert rows_of(preview) == [
        (1, "scan", 9, 1, 0, True, False, None, None, None),
        (1, "sqli", 9, 1, 1, False, True, "http", "block_ip", (("owner", "ops"),)),
        (2, "scan", 9, 1, 1, False, False, None, None, None),
    ]
    assert rows_of(output.read(rollout.REJECTED_FILES_TABLE).drop("path")) == [
        (2, "rules.csv", "lacks enabled, mode, protector")
    ]


def test_loads_large_record_with_balanced_quotes(spark, tmp_path):
    # A synthetic rule with a 34 MB multiline name.
    name = ("x" * 99_999 + "\n") * 340
    text = f'name,mode,protector,enabled\n"{name}",count,http,True\nb,count,http,True\n'
    write_export(tmp_path / "huge", rules=text)
    rules_df = files.read_valid_records(ExportFolders(spark, str(tmp_path)), "rules")
    name_lengths = rules_df.select("seq", length(HEADERS["rules"]["name"]))
    assert rows_of(name_lengths) == [(1, len(name)), (2, 1)]
