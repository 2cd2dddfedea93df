"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from moatwatch.catalog import QUERIES
from moatwatch.operators.joins import lookup
from moatwatch.plans.report.dataset import build_reports
from moatwatch.session import session_settings
from moatwatch.sources.tables import read_events, read_exports
from moatwatch.streaming.dedup import DistinctEvents
from moatwatch.workspace import stage

# Disable auto-broadcast and lower the skew thresholds so tiny inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_between_two_aggregations(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 30_000, 1, 8).select(key, xxhash64("id").alias("value"))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        min_df = df.groupBy("key").agg(F.min("value").alias("lowest"))
        counts_df = (
            lookup(df, min_df, ["key"]).where("value > lowest").groupBy("key").count()
        )
        counts_df.collect()
    assert "skew=true" in plan_of(counts_df)


def test_top_n_prunes_columns_and_limits_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["top_country_shares"](spark, small_dir))
    assert "ReadSchema: struct<export_id:bigint,client_country_name:string>" in plan
    assert "Not(EqualTo(client_country_name,))" in plan
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert plan.count("Exchange") == 2


def test_peak_rates_scan_parse_and_shuffle_once_for_low_volume_ips(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["attacker_peak_rates"](spark, small_dir))
    assert (
        plan.count("FileScan") == plan.count("try_cast(") == plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "attack_dynamics",
        "top_attack_types",
        "active_rules",
        "severity_escalation",
        "approx_gap_quantiles",
        "subnet_rollup",
        "attack_spikes",
        "event_quality_profile",
        "fleet_severity_rollup",
        "events_by_action",
    ],
)
def test_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, small_dir, plan_of, name
):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Pandas", plan
    )


def test_report_scans_events_four_times(spark, small_dir, plan_of, monkeypatch):
    staged_dfs = []

    def record_and_stage(df: DataFrame) -> DataFrame:
        staged_dfs.append(df)
        return stage(df)

    for module in ("dataset", "timeline"):
        monkeypatch.setattr(f"moatwatch.plans.report.{module}.stage", record_and_stage)
    exports = read_exports(spark, small_dir)
    reports_df = build_reports(
        exports.events, exports.meta, exports.protectors, exports.rules
    )
    plans = "".join(map(plan_of, [reports_df, *staged_dfs]))
    assert plans.count("waf_events.parquet") == 4


def test_heavy_agents_builds_partial_sketch_in_each_scan_task(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["approx_heavy_agents"](spark, small_dir))
    assert "partial_approx_top_k" in plan and "Coalesce" not in plan


def test_concentration_broadcasts_only_one_row_per_range(spark, small_dir, plan_of):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = plan_of(QUERIES["attacker_concentration"](spark, small_dir))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["_range"]
    assert set(re.findall(r"HashAggregate\(keys=\[(\w+)", plan)) == {"_range"}


def test_stream_deduplicates_before_shuffle_without_python_udf(
    spark, small_dir, tmp_path, plan_of
):
    job = DistinctEvents(spark, str(tmp_path))
    plan = plan_of(job.condense(job.changes(read_events(spark, small_dir))))
    assert re.search(r"Exchange.*\n.*HashAggregate", plan) and not re.search(
        "Arrow|Python", plan
    )
