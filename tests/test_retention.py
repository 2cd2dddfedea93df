"""Tests that events past the retention period are aggregated to counts and purged from storage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day

from moatwatch.folders import Folder
from moatwatch.plans.incremental.retention import EventRetention
from moatwatch.sources.tables import read_exports
from tests.support import rows_of
from tests.tables import event


@pytest.fixture
def loads(spark, data):
    """Return three loads: two initial days, a day that expires the first, and a late event."""
    events = [
        *[event("2024-03-04T23:59:59+03:00", ip="expiring")] * 2,
        event("2024-03-04T21:00:00Z", ip="oldest kept"),
        event("soon", ip="undated"),
        event("2024-03-18T23:59:59+03:00", ip="newest", export_id=2),
        event("2024-03-04T12:00:00+03:00", ip="late", export_id=3),
    ]
    exports = read_exports(spark, data(events=events))
    return [
        exports.narrowed(lambda df, n=n: df.where(f"export_id = {n}"))
        for n in (1, 2, 3)
    ]


def _read_stored_ips(directory: Path) -> set[str]:
    tables = map(pq.read_table, directory.rglob("*.parquet"))
    return {
        row["client_ip"]
        for table in tables
        for row in table.to_pylist()
        if "client_ip" in row
    }


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0)])
def test_events_past_14_day_retention_are_aggregated_and_purged(
    spark, loads, tmp_path, order
):
    job = EventRetention(spark, str(tmp_path))
    for load_index in order:
        job.apply(loads[load_index])
    stored_df = job.read().select(
        "tier", "export_id", day("local_day"), "seq", "num_of_events"
    )
    assert rows_of(stored_df) == [
        ("count", 1, None, None, 1),
        ("count", 1, 4, None, 2),
        ("count", 3, 4, None, 1),
        ("event", 1, 5, 3, 1),
        ("event", 2, 18, 5, 1),
    ]
    assert _read_stored_ips(tmp_path) == {"oldest kept", "newest"}
    assert job.overdue_folders() == []


def test_expired_directories_from_previous_run_are_reported_not_deleted(
    spark, loads, tmp_path
):
    EventRetention(spark, str(tmp_path)).apply(loads[0])
    restarted_job = EventRetention(spark, str(tmp_path))
    restarted_job.apply(loads[1])
    (expired_dir,) = restarted_job.overdue_folders()
    assert _read_stored_ips(Path(expired_dir)) == {"expiring"}
    assert restarted_job.read().where("client_ip = 'expiring'").isEmpty()


def test_failed_load_leaves_no_events_in_storage(spark, loads, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Folder, "publish_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        EventRetention(spark, str(tmp_path)).apply(loads[0])
    assert _read_stored_ips(tmp_path) == set()
