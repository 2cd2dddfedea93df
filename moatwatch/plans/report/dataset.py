"""Build each export's full report as one nested record, ready for a document template."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    sort_array,
    struct,
    zeroifnull,
)

from moatwatch.functions.cells import SEVERITIES, SEVERITY_COLUMNS
from moatwatch.functions.measures import count_by_severity
from moatwatch.operators.ranking import DEFAULT_TOP_N
from moatwatch.plans.report import attacks, protection, timeline
from moatwatch.sources.records import Exports
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage, temporary_folders


def build_report_headers(meta: DataFrame) -> DataFrame:
    """Return the application name and reporting period of each export with usable metadata.

    The period is for display only and is never used to filter events.
    """
    return meta.where("usable").select("export_id", "webapp", "start_date", "end_date")


def build_reports(
    events: DataFrame,
    meta: DataFrame,
    protectors: DataFrame,
    rules: DataFrame,
    top_size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Build one record per export with usable metadata. Missing input gives zeros and empty arrays.

    Events are scanned four times, reading only a few columns each time: for totals and time
    extents, the timeline, attack types, and the other top lists. Each section is aggregated to one
    row per export before the joins, so the join size does not depend on the number of events.
    """
    totals = stage(timeline.compute_time_extents(events, *count_by_severity()))
    sections = {
        "attack_dynamics": (
            timeline.count_per_bin(events, meta, totals),
            "bin",
            ["bin", "bin_start", *SEVERITIES],
        ),
        "attacks_by_type": (
            attacks.rank_attack_types(events, top_size),
            "rank",
            ["attack_type", "num_of_events", "severity"],
        ),
        "protectors": (
            protection.nest_rules(protectors, rules),
            "protector",
            ["protector", "enabled", "rules"],
        ),
    }
    headers = build_report_headers(meta)
    top_lists = attacks.build_top_lists(events, top_size)
    reports = headers.join(totals, "export_id", "left").join(
        top_lists, "export_id", "left"
    )
    for name, (section_df, sort_key, fields) in sections.items():
        entry = struct(sort_key, struct(*fields).alias("entry"))
        nested_df = section_df.groupBy("export_id").agg(
            sort_array(collect_list(entry))["entry"].alias(name)
        )
        reports = reports.join(nested_df, "export_id", "left")
    array_columns = [
        "attack_dynamics",
        "attacks_by_type",
        *top_lists.columns[1:],
        "protectors",
    ]
    return reports.select(
        *headers.columns,
        *(zeroifnull(name).alias(name) for name in SEVERITY_COLUMNS.values()),
        *(coalesce(name, array()).alias(name) for name in array_columns),
    )


@temporary_folders()
def write_reports(
    exports: Exports, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the ``reports`` dataset and return the written rows.

    A missing input column raises ``MissingColumnsError`` before existing output is modified.
    """
    reports = build_reports(
        exports.events, exports.meta, exports.protectors, exports.rules
    )
    return write_dataset(
        reports, output_dir, "reports", file_format=file_format, replace=True
    )
