"""Tests that incremental loads are order-independent, idempotent and safe to interrupt."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day

from moatwatch.catalog import QUERIES, STORED_TABLES
from moatwatch.folders import Folder
from moatwatch.plans.incremental.configuration import ProtectorHistory
from moatwatch.plans.incremental.summaries import DailyRollup
from moatwatch.sources.load_folders import LoadFolders, StoredTable, partition_by_hash
from moatwatch.sources.tables import read_exports
from tests.support import assert_matches_definition, rows_of
from tests.tables import event, make_meta_record, protector, rule

DAY = 86400


def _filter_exports(exports, condition: str):
    return exports.narrowed(lambda df: df.where(condition))


def _raise_interrupt(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("name", STORED_TABLES)
def test_handles_out_of_order_overlapping_and_interrupted_loads(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    exports = read_exports(spark, awkward_dir)

    def reopen_table():
        return STORED_TABLES[name](spark, str(tmp_path))

    assert reopen_table().apply(_filter_exports(exports, "export_id % 2 = 0"))
    rows_before = rows_of(reopen_table().read())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", _raise_interrupt)
        reopen_table().apply(exports)
    assert rows_of(reopen_table().read()) == rows_before

    assert reopen_table().apply(_filter_exports(exports, "export_id % 3 = 0"))
    reopen_table().compact()
    assert reopen_table().apply(exports)
    assert not reopen_table().apply(exports)
    assert_matches_definition(reopen_table().read(), QUERIES[name], awkward_dir)


def test_larger_export_replaces_its_day_without_rewriting_other_partitions(
    spark, data, tmp_path
):
    events = [event(0, "old"), event(DAY, "kept"), *[event(5, "new", export_id=2)] * 2]
    exports = read_exports(
        spark, data(events=events, meta=[make_meta_record(1), make_meta_record(2)])
    )
    rollup = DailyRollup(spark, str(tmp_path))
    rollup.apply(_filter_exports(exports, "export_id = 1"))
    files_before = set(rollup.read().inputFiles())
    rollup.apply(_filter_exports(exports, "export_id = 2"))

    stored_df = rollup.read().select(
        day("local_day"), "attack_type", "export_id", "num_of_events"
    )
    assert rows_of(stored_df) == [(4, "new", 2, 2), (5, "kept", 1, 1)]
    files_after = set(rollup.read().inputFiles())
    (added_file,) = files_after - files_before
    assert files_before < files_after and "local_day=2024-03-04" in added_file
    rollup.compact()
    compacted_df = spark.read.parquet(*rollup.read().inputFiles())
    assert rows_of(compacted_df.select("attack_type")) == [("kept",), ("new",)]


def test_newer_export_closes_validity_interval_and_late_arrival_splits_it(
    spark, data, tmp_path
):
    flags = {1: "True", 2: "False", 3: "True"}
    protectors = [
        protector("http", flag, export_id=export_id)
        for export_id, flag in flags.items()
    ]
    protectors.append(protector("xss", export_id=4))
    meta = [make_meta_record(export_id) for export_id in range(1, 5)]
    exports = read_exports(spark, data(protectors=protectors, meta=meta))
    history = ProtectorHistory(spark, str(tmp_path))

    def load_and_get_intervals(condition: str):
        history.apply(_filter_exports(exports, condition))
        return [row[2:] for row in rows_of(history.read().where("protector = 'http'"))]

    assert load_and_get_intervals("export_id IN (1, 3)") == [(1, None, "on")]
    assert load_and_get_intervals("export_id = 4") == [
        (1, 4, "on"),
        (4, None, "absent"),
    ]
    assert load_and_get_intervals("export_id = 2")[:3] == [
        (1, 2, "on"),
        (2, 3, "off"),
        (3, 4, "on"),
    ]


def test_history_load_does_not_read_files_of_other_applications(spark, data, tmp_path):
    meta = [
        make_meta_record(1, "shop"),
        make_meta_record(2, "blog"),
        make_meta_record(3, "blog"),
    ]
    protectors = [protector("http", export_id=export_id) for export_id in (1, 2, 3)]
    exports = read_exports(spark, data(protectors=protectors, meta=meta))
    history = ProtectorHistory(spark, str(tmp_path))
    history.apply(_filter_exports(exports, "export_id = 1"))
    for path in tmp_path.glob("protector_*/**/*.parquet"):
        path.write_text("made unreadable for the test")
    assert history.apply(_filter_exports(exports, "export_id = 2")) and history.apply(
        exports
    )


def test_conflicting_commit_fails_and_its_files_are_listed_as_unused(spark, tmp_path):
    table = StoredTable("numbers", "id bigint")
    folders = LoadFolders(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folders.load() as slow_load:
        slow_load.write(table, spark.range(5))
        with folders.load() as fast_load:
            fast_load.write(table, spark.range(1))
    assert rows_of(folders.read(table)) == [(0,)]
    (unused_path,) = folders.unused_folders(table)
    assert spark.read.parquet(unused_path).count() == 5


def test_stored_table_is_standard_partitioned_parquet(spark, tmp_path):
    table = StoredTable("numbers", "id bigint", partition_by_hash("id", 4))
    folders = LoadFolders(spark, str(tmp_path))
    for batch_df in (spark.range(60), spark.range(0), spark.range(60, 100)):
        with folders.load() as load:
            assert rows_of(load.write(table, batch_df)) == rows_of(batch_df)
    raw_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert (
        rows_of(raw_df.select("id"))
        == rows_of(folders.read(table))
        == rows_of(spark.range(100))
    )
    partition_rows = rows_of(
        folders.read(table, table.split.touched_by(spark.range(1)))
    )
    assert (0,) in partition_rows and len(partition_rows) < 50


def test_compaction_merges_committed_loads_during_concurrent_write(spark, tmp_path):
    total = StoredTable(
        "total", "id bigint", combine=lambda df: df.groupBy().sum().toDF("id")
    )
    latest = StoredTable("last", "id bigint", is_rewritten=True)
    folders = LoadFolders(spark, str(tmp_path))
    for load_number in range(1, 5):
        with folders.load() as load:
            for table in (total, latest):
                load.write(table, spark.range(load_number, load_number + 1))
            if load_number == 4:
                folders.compact([total, latest])
                assert rows_of(folders.read(latest)) == [(3,)]
                assert folders.path_of(total, load.id) not in folders.unused_folders(
                    total
                )
    assert list(map(rows_of, folders.read_together(total, latest))) == [[(10,)], [(4,)]]
    assert rows_of(spark.read.parquet(*folders.read(total).inputFiles())) == [
        (4,),
        (6,),
    ]
    assert len(folders.unused_folders(total)) == 3
