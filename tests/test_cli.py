"""End-to-end tests for the CLI, from arguments to output files."""

import json

import pyarrow.parquet as pq
import pytest

from moatwatch.catalog import QUERIES, STREAMS
from moatwatch.cli import main
from moatwatch.sources.tables import read_events
from tests.support import rows_of
from tests.tables import as_csv, as_table, event, datetime_at, write_export

pytestmark = pytest.mark.usefixtures("spark")


def test_report_on_single_export_with_custom_file_names(tmp_path):
    source = tmp_path / "march"
    output = tmp_path / "out"
    write_export(source, events=None)
    (source / "log 1.csv").write_bytes(
        as_csv("events", [event(severity="high")] * 2).encode()
    )

    options = ["--events", "log 1.csv", "--user-agents", "--documents"]
    assert main(["report", str(source), str(output), *options]) == 0
    report = json.loads(
        b"".join(path.read_bytes() for path in output.glob("reports/*.json"))
    )
    assert (report["export_id"], report["num_of_high_attacks"]) == ("march", 2)
    assert report["protectors"][0]["rules"] == [
        {"rule_name": "scan", "mode_label": "Блокировка запроса"}
    ]
    (agents_file,) = output.glob("user_agents/export_id=march/part-*")
    assert (
        agents_file.read_bytes()
        == b"EVENT_ID;CLIENT_USERAGENT;count\r\nscan;probe/1.0;2\r\n"
    )
    (document,) = output.glob("documents/export_id=march/part-*")
    assert document.read_bytes().startswith(b"# Attacks on shop.example")


def test_failed_export_sets_exit_status(tmp_path, capsys):
    write_export(tmp_path / "march", meta=None)
    assert main(["report", str(tmp_path / "march"), str(tmp_path / "out")]) == 1
    assert "1 failed" in capsys.readouterr().out


def test_invalid_input_prints_error_message(data, tmp_path, capsys):
    assert main(["load", data(events=[event("soon")]), str(tmp_path), "--strict"]) == 2
    data_dir = data(events=[event("4/3/2024")])
    assert (
        main(["load", data_dir, str(tmp_path), "--strict", "--time-format", "d/M/yyyy"])
        == 0
    )
    assert main(["report", str(tmp_path / "nowhere"), str(tmp_path)]) == 2
    stderr = capsys.readouterr().err
    assert "'soon' is not an ISO-8601 time" in stderr and "nowhere" in stderr


def test_ingest(spark, tmp_path):
    write_export(tmp_path / "march")
    main(["ingest", str(tmp_path / "march"), str(tmp_path)])
    for dataset in ("events", "config"):
        assert spark.read.parquet(str(tmp_path / dataset)).count() == 1


def test_import_appends_only_new_exports_and_makes_them_queryable(spark, tmp_path):
    source = tmp_path / "exports"
    data_dir = str(tmp_path / "data")
    for export_id, kinds in ((20, "ab"), (3, "cde"), (10, "f")):
        write_export(
            source / str(export_id),
            events=as_csv("events", [event(0, k) for k in kinds]),
        )
        if export_id != 3:
            main(["import", str(source), data_dir])
    events = read_events(spark, data_dir).select("seq", "export_id", "attack_type")
    assert rows_of(events) == list(zip(range(1, 7), [20, 20, 3, 3, 3, 10], "abcdef"))
    assert QUERIES["active_rules"](spark, data_dir).count() == 3


def test_stream_resumes_with_new_files(spark, tmp_path, capsys):
    input_dir = tmp_path / "waf_events.parquet"
    output = str(tmp_path / "job")
    input_dir.mkdir()
    for name, rows in (("first", [event(0)]), ("second", [event(0), event(1)])):
        pq.write_table(as_table("events", rows), input_dir / f"{name}.parquet")
        main(["stream", "stream_event_dedup", str(tmp_path), output])
    main(["compact", "stream_event_dedup", str(tmp_path), output])
    assert len(capsys.readouterr().out.splitlines()) == 2
    events = STREAMS["stream_event_dedup"](spark, output).read()
    assert events.count() == 2 and len(events.inputFiles()) == 1


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_exports_can_share_rules_file_and_preserve_extra_columns(spark, tmp_path):
    for name in ("march", "april"):
        write_export(tmp_path / "in" / name, rules=None)
    shared_rules_path = tmp_path / "in" / "rules.csv"
    shared_rules_path.write_text(
        "name,mode,protector,enabled,owner\nscan,custom,http,True,ops\n"
    )
    options = [
        "--rules",
        str(shared_rules_path),
        "--rule-extras",
        "--format",
        "parquet",
    ]
    assert main(["report", str(tmp_path / "in"), str(tmp_path), *options]) == 0
    reports = spark.read.parquet(str(tmp_path / "reports"))
    expected_rules = (("scan", "custom", (("owner", "ops"),)),)
    assert rows_of(reports.select("protectors.rules")) == [((expected_rules,),)] * 2


def test_custom_time_format_is_parsed_as_utc_in_typed_and_raw_tables(spark, tmp_path):
    write_export(
        tmp_path / "1", events=as_csv("events", [event("03/03/2024 21:00"), event(0)])
    )
    for command in ("ingest", "import"):
        main(
            [
                command,
                str(tmp_path / "1"),
                str(tmp_path),
                "--time-format",
                "dd/MM/yyyy HH:mm",
            ]
        )
    for events in (
        spark.read.parquet(str(tmp_path / "events")),
        read_events(spark, str(tmp_path)),
    ):
        assert rows_of(events.select("ts")) == [(datetime_at(0),)] * 2


def test_report_parses_iso_variants_and_renders_in_requested_time_zone(tmp_path):
    timestamps = ["20240304T100000Z", "2024-W10-1T12:30+01", "2024-064T24:00:00"]
    write_export(tmp_path / "1", events=as_csv("events", list(map(event, timestamps))))
    options = ["--time-format", "iso", "--zone", "Asia/Tokyo", "--documents"]
    assert main(["report", str(tmp_path / "1"), str(tmp_path / "out"), *options]) == 0
    (document,) = tmp_path.glob("out/documents/*/part-*")
    assert (
        "2024-03-04 19:00:00 to 2024-03-05 09:00:00, Asia/Tokyo"
        in document.read_text("utf-8")
    )
