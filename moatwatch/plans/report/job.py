"""Batch job that writes reports from CSV export folders. Failures are isolated per export."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    format_string,
    get,
    lit,
    size,
    sort_array,
    when,
)

from moatwatch.functions.cells import MODE_LABELS, SEVERITY_COLUMNS
from moatwatch.functions.times import LOCAL_ZONE
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import DEFAULT_TOP_N
from moatwatch.plans.report.attacks import write_user_agents
from moatwatch.plans.report.dataset import build_reports
from moatwatch.plans.report.documents import write_documents
from moatwatch.sources import records
from moatwatch.sources.csv_files import file_rejection_reason
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import FILE_NAMES, KINDS
from moatwatch.sources.sinks import is_managed_dataset, write_dataset
from moatwatch.workspace import stage, temporary_folders


@temporary_folders()
def run_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    file_names: Mapping[str, str] = FILE_NAMES,
    user_agents: bool = False,
    documents: bool = False,
    report_format: str = "parquet",
    top_size: int = DEFAULT_TOP_N,
    time_format: str | None = None,
    zone: str = LOCAL_ZONE,
    rule_extras: bool = False,
    mode_labels: Mapping[str, str] = MODE_LABELS,
    id_type: str = "string",
) -> DataFrame:
    """Build reports for all exports in or below ``input_dir`` and return one summary row for each.

    Overwrites these datasets in ``output_dir``:

    * ``status``: ``ok`` or ``failed`` for every export, with the failure ``reasons``;
    * ``reports``: the full report of every ``ok`` export;
    * ``user_agents`` (optional): their counts by attack type and user agent, as CSV;
    * ``documents`` (optional): their reports as Markdown, with times in ``zone``.

    The optional datasets are also refreshed if a previous run wrote them, to keep all outputs
    consistent. With ``rule_extras``, each rule in a report includes its file's extra columns.
    ``time_format`` accepts one additional event timestamp format, or all ISO-8601 with ``ANY_ISO``.

    The summary is read from the written output. Its ``agent_rows`` is null without ``user_agents``.
    """
    user_agents = user_agents or is_managed_dataset(spark, output_dir, "user_agents")
    documents = documents or is_managed_dataset(spark, output_dir, "documents")
    folders = ExportFolders(spark, input_dir, file_names, id_type, stage_texts=True)
    tables = {kind: folders.records(kind).drop("extras") for kind in KINDS}
    if rule_extras:
        tables["rules"] = folders.records("rules")
    tables["events"] = records.parse_events(tables["events"], time_format).drop(
        "event_time"
    )
    # Validation and reporting rescan these tables, so stage them to parse CSV and timestamps once.
    parsed = {kind: stage(df) for kind, df in tables.items()}
    meta = records.parse_meta(parsed["meta"])
    status = write_dataset(
        _validate(folders, parsed, meta), output_dir, "status", replace=True
    )
    valid_ids = status.where(col("status") == "ok").select("export_id")
    reports = build_reports(
        parsed["events"],
        meta.join(valid_ids, "export_id", "left_semi"),
        records.parse_protectors(parsed["protectors"]),
        records.parse_rules(parsed["rules"], mode_labels),
        top_size,
    )
    saved = write_dataset(
        reports, output_dir, "reports", file_format=report_format, replace=True
    )
    if documents:
        write_documents(saved, output_dir, zone)
    summaries = _summarise(saved)
    if user_agents:
        valid_events = lookup(parsed["events"], valid_ids, ["export_id"], "left_semi")
        agent_rows = (
            write_user_agents(valid_events, output_dir).groupBy("export_id").count()
        )
        summaries = summaries.join(
            agent_rows.toDF("export_id", "agent_rows"), "export_id", "left"
        )
        summaries = summaries.fillna(0, ["agent_rows"])
    else:
        summaries = summaries.withColumn("agent_rows", lit(None).cast("bigint"))
    return status.drop("reasons").join(summaries, "export_id", "left")


def _validate(
    folders: ExportFolders, parsed: dict[str, DataFrame], meta: DataFrame
) -> DataFrame:
    """Return each export's ``status``. Each check adds at most one reason per export and file."""
    file_names = folders.file_names

    def format_errors(df: DataFrame, template: str, *values: Column) -> DataFrame:
        return df.select("export_id", format_string(template, *values).alias("reason"))

    exports = folders.listing.groupBy("export_id").agg(
        collect_set("file_name").alias("present")
    )
    missing_files = exports.withColumn(
        "name", explode(array_except(lit(list(file_names.values())), "present"))
    )
    invalid_meta = exports.where(array_contains("present", file_names["meta"])).join(
        meta.where("usable"), "export_id", "left_anti"
    )
    invalid_timestamps = (
        parsed["events"]
        .where(col("ts").isNull())
        .groupBy("export_id")
        .agg(count("*").alias("count"), F.min("seq").alias("first"))
    )
    errors = [
        format_errors(missing_files, "%s is absent", col("name")),
        format_errors(
            invalid_meta, "%s has no usable first record", lit(file_names["meta"])
        ),
        format_errors(
            invalid_timestamps,
            "%s has unreadable times: %d, the first in record %d",
            lit(file_names["events"]),
            col("count"),
            col("first"),
        ),
    ]
    for kind, df in parsed.items():
        rejected = (
            df.select("export_id", file_rejection_reason().alias("fault"))
            .dropna()
            .distinct()
        )
        errors.append(
            format_errors(rejected, "%s %s", lit(file_names[kind]), col("fault"))
        )
    reasons = sort_array(collect_list("reason"))
    status = when(count("reason") == 0, "ok").otherwise("failed")
    return (
        reduce(DataFrame.unionByName, errors)
        .unionByName(exports.select("export_id"), allowMissingColumns=True)
        .groupBy("export_id")
        .agg(status.alias("status"), reasons.alias("reasons"))
    )


def _summarise(reports: DataFrame) -> DataFrame:
    active_rules = flatten(array_compact(col("protectors.rules")))
    return reports.select(
        "export_id",
        "webapp",
        "start_date",
        "end_date",
        *SEVERITY_COLUMNS.values(),
        get("attacks_by_type", 0)["attack_type"].alias("top_attack_type"),
        get("top_ips", 0)["ip"].alias("top_ip"),
        size(active_rules).cast("bigint").alias("active_rules"),
    )
