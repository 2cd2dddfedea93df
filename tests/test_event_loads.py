"""Tests for writing events to partitioned Parquet."""

import pytest
from pyspark.sql.functions import day, lit

from moatwatch.plans.ingest.events import (
    TimestampParseError,
    split_by_severity,
    store_events,
)
from moatwatch.sources.records import parse_events
from moatwatch.sources.tables import read_events, read_exports
from tests.support import assert_same_rows, rows_of
from tests.tables import event, read_rows


@pytest.fixture
def folder(data):
    return data(
        events=[
            event(-1),
            event(0, severity="high"),
            event("10:00:00", severity="HIGH"),
        ]
    )


def _list_subfolders(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_load_partitions_by_local_day_and_quarantines_invalid_rows(
    spark, folder, tmp_path
):
    for _ in range(2):
        loaded_df = store_events(read_events(spark, folder), str(tmp_path))
    assert rows_of(loaded_df.select("seq")) == [(1,), (2,)]
    assert _list_subfolders(tmp_path / "events") == [
        "local_day=2024-03-03",
        "local_day=2024-03-04",
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine_df, read_rows(folder, "events")[2:])


def test_strict_load_fails_before_overwriting_existing_output(
    spark, folder, data, tmp_path
):
    store_events(read_events(spark, data(events=[event()])), str(tmp_path), strict=True)
    with pytest.raises(TimestampParseError, match="row 3: '10:00:00'"):
        store_events(read_events(spark, folder), str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path / "events")).count() == 1


def test_load_preserves_extra_columns_and_accepts_custom_time_zone(
    spark, folder, tmp_path
):
    raw_df = read_exports(spark, folder).raw("events").withColumn("node", lit("edge"))
    loaded_df = store_events(parse_events(raw_df), str(tmp_path), zone="UTC")
    assert rows_of(loaded_df.select(day("local_day"), "node")) == [
        (3, "edge"),
        (3, "edge"),
    ]


def test_split_by_severity_overwrites_only_its_own_output(
    spark, folder, data, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    split_by_severity(
        read_events(spark, data(events=[event(severity="info")])), str(tmp_path)
    )
    split_by_severity(read_events(spark, folder), str(tmp_path))
    assert _list_subfolders(tmp_path / "by_severity") == [
        "severity=high",
        "severity=low",
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"
    high_row = read_rows(folder, "events")[1]
    del high_row["event_severity"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "by_severity/severity=high")), [high_row]
    )


def test_load_refuses_to_overwrite_unmanaged_folder(spark, folder, tmp_path):
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        store_events(read_events(spark, folder), str(tmp_path))
    assert (tmp_path / "events" / "notes.txt").read_text() == "mine"
