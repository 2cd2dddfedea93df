"""Tests that task, state and file sizes stay bounded as input grows. All data is synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from moatwatch.plans.attackers.behaviour import find_peak_rates
from moatwatch.plans.attackers.defences import simulate_rate_limits
from moatwatch.plans.estimates.sampling import sample_per_type
from moatwatch.plans.fleet.queries import event_quality_profile
from moatwatch.plans.ingest import queries as ingest
from moatwatch.plans.policy.queries import config_rollout_preview
from moatwatch.plans.policy.rollout import find_latest_configuration, preview_rollout
from moatwatch.plans.report import queries as report
from moatwatch.plans.report.documents import write_documents
from moatwatch.session import session_settings
from moatwatch.sources import sinks
from moatwatch.sources.deliveries import unpack_deliveries, unpack_to_export_folders
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import HEADERS
from moatwatch.sources.load_folders import LoadFolders
from moatwatch.sources.sinks import write_csv_per_export
from moatwatch.sources.tables import read_deliveries, read_events
from moatwatch.sources.text_files import write_text_files
from moatwatch.streaming import alerts
from moatwatch.streaming.ban_commands import BanCommands
from moatwatch.streaming.dedup import DistinctEvents
from moatwatch.streaming.escalation import ProbedStrikes
from moatwatch.streaming.feeds import replay_in_order
from moatwatch.streaming.hourly import OPEN_HOURS, HourlyCounts
from moatwatch.workspace import new_scratch_path, temporary_folders
from tests.support import assert_matches_definition, rows_of
from tests.tables import event, datetime_at, make_meta_record

HOUR = 3600


def test_backlog_join_bypasses_state_store(spark, tmp_path, deliver):
    job = ProbedStrikes(spark, str(tmp_path / "job"))
    probes = [
        event(seconds, ip="a") for seconds in (0, 8 * HOUR, 8 * HOUR + 1, 9 * HOUR)
    ]
    strikes = [
        event(seconds, ip="a", severity="high") for seconds in (300, 8 * HOUR + 2)
    ]
    expected = [
        ("a", datetime_at(300), datetime_at(0), datetime_at(0), 1),
        (
            "a",
            datetime_at(8 * HOUR + 2),
            datetime_at(8 * HOUR),
            datetime_at(8 * HOUR + 1),
            2,
        ),
    ]
    for _ in range(2):
        assert rows_of(deliver(job, probes + strikes)) == expected
    checkpoint_path = f"{job.path}/progress/{job.table.name}"
    state_df = spark.read.load(
        checkpoint_path, "statestore", joinSide="right", batchId=0
    )
    buffered_probes_df = state_df.select("value.probe_at").distinct()
    assert rows_of(buffered_probes_df) == [
        (datetime_at(8 * HOUR + 1),),
        (datetime_at(9 * HOUR),),
    ]


def _make_deliveries(num_exports: int) -> list[dict]:
    csv_texts = {
        "events.csv": ",".join([*HEADERS["events"], "NODE"])
        + "\nsoon,scan,high,a,,,,edge",
        "protectors.csv": "enabled,nickname,name\nTrue,http,Module",
        "rules.csv": "protector,enabled,name,mode\nhttp,True,scan,block_ip",
    }
    files = [
        (export_id, name) for export_id in range(num_exports) for name in csv_texts
    ]
    return [
        {
            "file_id": file_id,
            "export_id": export_id,
            "file_name": name,
            "csv_text": csv_texts[name],
        }
        for file_id, (export_id, name) in enumerate(files)
    ]


def test_tasks_unpack_deliveries_directly_to_final_paths(spark, data, tmp_path):
    unpack_deliveries(
        read_deliveries(spark, data(files=_make_deliveries(2))), str(tmp_path / "in")
    )
    for delivery in _make_deliveries(2):
        path = (
            "in/export_id={export_id}/file_name={file_name}/part-00000000.txt".format(
                **delivery
            )
        )
        assert (tmp_path / path).read_text() == delivery["csv_text"] + "\n"
    assert [path.name for path in tmp_path.rglob("_*")] == ["_SUCCESS"]


def test_text_output_is_identical_on_mounted_and_remote_filesystems(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.texts.link./disk"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    partition_values = [None, "plain", "../up", "a b+c%2F", "x=[1]{2}^#'\"*:?\\"]
    rows = [
        (key, position, f"é\n{position}")
        for key in partition_values
        for position in (2, 0, 1)
    ]
    df = spark.createDataFrame(
        rows, "key string, position int, line string"
    ).repartition("key")

    def write_and_read_back(path: str, name: str) -> list[tuple]:
        write_text_files(
            df, f"{path}/{name}", ["key"], line_end="\r\n", lines_per_file=2
        )
        files = sorted(tmp_path.glob(f"{name}/*/part-*"))
        return [(file.parent.name, file.read_bytes()) for file in files]

    mounted_files = write_and_read_back(str(tmp_path), "mounted")
    assert len(mounted_files) == 2 * len(partition_values)
    assert mounted_files == write_and_read_back("viewfs://texts/disk", "remote")


def test_distributed_temp_dir_cleanup_does_not_follow_symlinks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("moatwatch.folders.MANY_ENTRIES", 2)
    (tmp_path / "kept").touch()
    with temporary_folders():
        scratch_dir = Path(new_scratch_path(spark, "exports"))
        for name in "abc":
            (scratch_dir / name / "inner").mkdir(parents=True)
        (scratch_dir / "link").symlink_to(tmp_path)
    assert not scratch_dir.exists() and (tmp_path / "kept").exists()


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Target ten rows per task and yield the session's default parallelism."""
    monkeypatch.setattr("moatwatch.task_sizes.ROWS_PER_TASK", 10)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        yield spark.sparkContext.defaultParallelism


def test_peak_rate_parallelism_scales_with_event_count(spark, data, small_tasks):
    events = [event(seconds, ip=f"ip{n}") for n in range(100) for seconds in (0, 59)]
    rates_df = find_peak_rates(read_events(spark, data(events=events)))
    assert len(rates_df.inputFiles()) > 2 * small_tasks
    assert rows_of(rates_df) == sorted(
        (f"ip{n}", 2, 2, datetime_at(59)) for n in range(100)
    )


def test_rollout_preview_reads_each_rule_file_once(spark, data, tmp_path):
    unpack_deliveries(
        read_deliveries(spark, data(files=_make_deliveries(2))), str(tmp_path / "in")
    )
    folders = ExportFolders(
        spark, str(tmp_path / "in"), id_type="bigint", stage_texts=True
    )
    candidate = find_latest_configuration(folders)
    (already_read_path,) = tmp_path.glob("in/export_id=0/file_name=rules.csv/part-*")
    already_read_path.write_text("made unreadable for the test")
    preview_df = preview_rollout(
        folders, candidate, LoadFolders(spark, str(tmp_path / "out"))
    )
    assert rows_of(preview_df["export_id", "blocked_now"]) == [(0, True), (1, True)]


@pytest.fixture
def open_file_limits(spark, monkeypatch):
    """Record each partitioned write's concurrent writer limit, above which a task must sort."""
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        limits.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return limits


def test_replay_partitions_table_into_batches_without_sorting(
    spark, data, open_file_limits
):
    path = f"{data(events=[event(seconds) for seconds in range(9)])}/waf_events.parquet"
    batches = list(replay_in_order(spark, path, "seq"))
    (limit,) = open_file_limits
    assert limit > len(batches)


def test_hourly_counts_parallelism_scales_with_batch_size(
    spark, tmp_path, deliver, small_tasks
):
    job = HourlyCounts(spark, str(tmp_path / "job"))
    hourly_df = deliver(job, [event(export_id=n) for n in range(200)])
    assert len(job.folders.read(OPEN_HOURS).inputFiles()) > 2 * small_tasks
    assert rows_of(hourly_df) == [
        (n, datetime_at(0), 1, 0, 0, False) for n in range(200)
    ]


def test_ips_in_same_shard_are_banned_and_evicted_independently(
    spark, tmp_path, deliver
):
    job = BanCommands(spark, str(tmp_path / "job"), shards=1)
    for offences in ({"a": 0, "b": 0.5}, {"a": 2, "c": 26}):
        rows = [
            event(hours * HOUR, severity="high", ip=ip)
            for ip, hours in offences.items()
        ]
        commands_df = deliver(job, rows)
    assert rows_of(commands_df) == [
        ("a", "ban", datetime_at(0), 1),
        ("a", "ban", datetime_at(2 * HOUR), 2),
        ("a", "lift", datetime_at(HOUR), 1),
        ("a", "lift", datetime_at(4 * HOUR), 2),
        ("b", "ban", datetime_at(0.5 * HOUR), 1),
        ("b", "lift", datetime_at(1.5 * HOUR), 1),
        ("c", "ban", datetime_at(26 * HOUR), 1),
    ]
    state_df = spark.read.load(f"{job.path}/progress/commands", "statestore")
    ((tracked_ips,),) = rows_of(state_df.select("value.groupState.client_ips"))
    assert sorted(tracked_ips) == ["a", "c"]


def test_quality_profile_parallelism_scales_with_event_count(spark, data, small_tasks):
    data_dir = data(events=[event(export_id=n // 2) for n in range(200)])
    profile_df = event_quality_profile(spark, data_dir)
    assert len(profile_df.inputFiles()) > 2 * small_tasks
    assert_matches_definition(profile_df, event_quality_profile, data_dir)


def test_deduplication_relies_only_on_stored_events(spark, tmp_path, deliver):
    job = DistinctEvents(spark, str(tmp_path / "job"))
    deliver(job, [event(seconds, agent=None) for seconds in range(5)])
    events_df = deliver(
        job, [event(1, agent=None), event(2, agent=""), event(3, agent=None)] * 2
    )
    expected = [
        (datetime_at(2), ""),
        *((datetime_at(seconds), None) for seconds in range(5)),
    ]
    assert rows_of(events_df["ts", "user_agent"]) == rows_of(expected)
    assert spark.read.parquet(*events_df.inputFiles()).columns == events_df.columns


@pytest.fixture
def costly_files(spark):
    """Configure one scan task per two files and yield the maximum task count for a small scan."""
    settings = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.maxPartitionBytes": "8m",
    }
    with session_settings(spark, settings):
        yield 2 * spark.sparkContext.defaultParallelism


def test_csv_round_trips_any_export_id_with_bounded_partitions(
    spark, tmp_path, costly_files
):
    export_ids = [*map(str, range(40)), "007", "2024/march", "a b+c%2F", "x=[1]"]
    df = spark.createDataFrame(
        [(export_id, "rule") for export_id in export_ids],
        "export_id string, name string",
    )
    written_df = write_csv_per_export(
        df, str(tmp_path), "rules", {"name": "name"}, ["name"]
    )
    assert written_df.rdd.getNumPartitions() <= costly_files
    assert rows_of(written_df) == rows_of(df)


def test_events_are_partitioned_by_severity_without_sorting(
    spark, data, open_file_limits
):
    severities = ["low", "high", "info", "medium"]
    data_dir = data(events=[event(severity=severity) for severity in severities * 2])
    assert_matches_definition(
        ingest.severity_split(spark, data_dir), ingest.severity_split, data_dir
    )
    (limit,) = open_file_limits
    assert limit > len(severities)


def test_config_ingest_compacts_small_files(spark, data, costly_files):
    data_dir = data(files=_make_deliveries(40))
    query = ingest.config_csv_ingest
    result_df = query(spark, data_dir)
    assert len(result_df.inputFiles()) <= costly_files
    assert_matches_definition(result_df, query, data_dir)


def test_user_agent_files_are_read_with_bounded_partitions(spark, data, costly_files):
    data_dir = data(events=[event(export_id=n) for n in range(40)])
    written_df = report.user_agent_export(spark, data_dir)
    assert written_df.rdd.getNumPartitions() <= costly_files
    assert_matches_definition(written_df, report.user_agent_export, data_dir)


def test_event_ingest_compacts_small_files(spark, data, costly_files):
    data_dir = data(files=_make_deliveries(40))
    query = ingest.events_csv_ingest
    result_df = query(spark, data_dir)
    assert len(result_df.inputFiles()) <= costly_files
    assert_matches_definition(result_df, query, data_dir)


def test_tasks_write_documents_directly_to_final_paths(spark, data, tmp_path):
    reports_df = report.report_dataset(
        spark, data(meta=[make_meta_record(1), make_meta_record(2)])
    )
    write_documents(reports_df, str(tmp_path))
    ((_, document),) = rows_of(
        write_documents(reports_df.where("export_id = 2"), str(tmp_path))
    )
    (file,) = tmp_path.glob("documents/*/*")
    assert file == tmp_path / "documents/export_id=2/part-00000000.txt"
    assert file.read_text("utf-8") == document + "\n"


def test_ips_are_joined_only_to_reported_waves(spark, tmp_path, deliver, monkeypatch):
    joined_types, original_lookup = [], alerts.lookup

    def spy_lookup(df, lookup_df, on, *how):
        if "slot" in on:
            joined_types.extend(rows_of(lookup_df.select("attack_type")))
        return original_lookup(df, lookup_df, on, *how)

    monkeypatch.setattr(alerts, "lookup", spy_lookup)
    rows = [
        *(event(seconds, "large", ip=f"ip{seconds % 3}") for seconds in range(10)),
        event(0, "small"),
    ]
    waves_df = deliver(alerts.AttackWaves(spark, str(tmp_path / "job")), rows)
    assert rows_of(waves_df) == [(1, "large", datetime_at(0), datetime_at(9), 10, 3)]
    assert joined_types == [("large",)]


def test_extra_fields_query_compacts_small_files(spark, data, costly_files):
    data_dir = data(files=_make_deliveries(40))
    query = ingest.event_extra_fields
    result_df = query(spark, data_dir)
    assert len(result_df.inputFiles()) <= costly_files
    assert_matches_definition(result_df, query, data_dir)


def test_attacked_paths_query_compacts_small_files(spark, data, costly_files):
    data_dir = data(files=_make_deliveries(40))
    query = ingest.attacked_paths
    result_df = query(spark, data_dir)
    assert len(result_df.inputFiles()) <= costly_files
    assert_matches_definition(result_df, query, data_dir)


def test_sample_is_independent_of_parallelism(spark, data, small_tasks, monkeypatch):
    events_df = read_events(
        spark, data(events=[event(kind=f"type{n % 60}") for n in range(240)])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sample_df = sample_per_type(events_df, size=2)
    assert len(sample_df.inputFiles()) > 2 * small_tasks
    monkeypatch.undo()
    assert rows_of(sample_df) == rows_of(sample_per_type(events_df, size=2))


def test_rate_limit_simulation_parallelism_scales_with_event_count(
    spark, data, small_tasks
):
    events_df = read_events(spark, data(events=[event(n / 10) for n in range(200)]))
    impact_df = simulate_rate_limits(
        events_df.selectExpr("*", "1 AS copies"), range(1, 61)
    )
    assert len(impact_df.inputFiles()) > 2 * small_tasks
    assert rows_of(impact_df["rate_limit", "stopped_events"]) == [
        (n, 200 - n) for n in range(1, 61)
    ]


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the columns and initial physical plan of every DataFrame that is written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        df.explain()
        plans.append((df.columns, capsys.readouterr().out))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return plans


def test_each_export_is_unpacked_to_one_directory(spark, data):
    folders = unpack_to_export_folders(
        spark, data(files=_make_deliveries(2)), "events", "protectors", "rules"
    )
    paths = [Path(path) for (path,) in rows_of(folders.listing.select("path"))]
    assert len(paths) == 6 and len({path.parent for path in paths}) == 2
    assert rows_of(folders.records("rules")["export_id", "rule_name"]) == [
        (0, "scan"),
        (1, "scan"),
    ]


def test_rollout_preview_splits_records_once_and_avoids_broadcast(
    spark, data, written_plans
):
    data_dir = data(files=_make_deliveries(3))
    query = config_rollout_preview
    assert_matches_definition(query(spark, data_dir), query, data_dir)
    (plan,) = [plan for columns, plan in written_plans if "blocked_now" in columns]
    assert "Broadcast" not in plan
    # One split per file type: three in the exports and two in the candidate configuration.
    assert plan.count("split(record#") == 5


def test_protectors_are_not_auto_broadcast_based_on_file_size(
    spark, data, written_plans
):
    data_dir = data(files=_make_deliveries(3))
    query = ingest.config_csv_ingest
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert_matches_definition(query(spark, data_dir), query, data_dir)
    (plan,) = [
        plan for columns, plan in written_plans if "protector_enabled" in columns
    ]
    assert "Join" in plan and "Broadcast" not in plan
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_only_multi_file_exports_are_ranked(spark, tmp_path, monkeypatch):
    ranked_ids = []
    original_rank = sinks.with_overall_rank

    def spy_rank(df, order):
        ranked_ids.extend(rows_of(df.select("export_id").distinct()))
        return original_rank(df, order)

    monkeypatch.setattr(sinks, "with_overall_rank", spy_rank)
    names = {1: "b", 2: "cab", 3: "gcdafeb", 4: "dcba"}
    rows = [(export_id, name) for export_id in names for name in names[export_id]]
    df = spark.createDataFrame(rows, "export_id bigint, name string")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        written_df = write_csv_per_export(
            df, str(tmp_path), "rules", {"name": "N"}, ["name"], 3
        )
    assert ranked_ids == [(3,), (4,)] and rows_of(written_df) == sorted(rows)
    csv_texts = [
        file.read_bytes().decode() for file in sorted(tmp_path.glob("rules/*/part-*"))
    ]
    expected_parts = ["b", "abc", "abc", "def", "g", "abc", "d"]
    assert csv_texts == ["\r\n".join(["N", *part, ""]) for part in expected_parts]


def test_unpack_parallelism_scales_with_event_file_count(
    spark, data, written_plans, monkeypatch
):
    monkeypatch.setattr("moatwatch.sources.deliveries.FILES_PER_TASK", 2, raising=False)
    data_dir = data(files=_make_deliveries(20))
    query = ingest.events_csv_ingest
    assert_matches_definition(query(spark, data_dir), query, data_dir)
    (plan,) = [plan for _, plan in written_plans if "MapInArrow" in plan]
    assert re.findall(r"hashpartitioning\(export_id#\w+, (\d+)\)", plan) == ["10"]


def test_extra_fields_at_all_nesting_levels_are_extracted_in_one_scan(
    spark, data, capsys
):
    events_file, *_ = _make_deliveries(1)
    text = (
        events_file["csv_text"]
        + "\nsoon,scan,high,a,,,,/find?q=1&q=2&r=\nsoon,scan,high,a,,,,"
    )
    data_dir = data(files=[{**events_file, "csv_text": text}])
    query = ingest.event_extra_fields
    result_df = query(spark, data_dir)
    result_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert (("NODE", "parameters", "q"),) in rows_of(result_df.select("field"))
    assert_matches_definition(result_df, query, data_dir)


def test_request_target_is_parsed_once(spark, data, written_plans):
    events_file, *_ = _make_deliveries(1)
    text = (
        events_file["csv_text"].replace("NODE", "NODE,REQUEST_PATH")
        + ",/find?q=1&r=2&q=3"
    )
    paths_df = ingest.attacked_paths(
        spark, data(files=[{**events_file, "csv_text": text}])
    )
    assert rows_of(paths_df) == [("edge", "/find", 1, 1, 1)]
    (plan,) = [plan for columns, plan in written_plans if "record_no" in columns]
    assert plan.count(r"\?(.*)") == plan.count("&([^&=]*+)=") == 1
