"""Preview the impact of rolling out one shared configuration to all exports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from moatwatch.functions.measures import count_events, count_high_severity
from moatwatch.operators.joins import lookup
from moatwatch.plans.ingest.files import read_valid_records, find_rejected_files
from moatwatch.plans.policy.effect import (
    ATTACK_KEY,
    resolve_effective_rules,
    is_blocked,
)
from moatwatch.session import adaptive_broadcasts_only
from moatwatch.sources import records
from moatwatch.sources.csv_files import file_rejection_reason
from moatwatch.sources.export_folders import ExportFolders, SingleExport
from moatwatch.sources.load_folders import LoadFolders, StoredTable

CONFIG_KINDS = ("protectors", "rules")

PREVIEW_TABLE = StoredTable(
    "rollout_preview",
    "export_id bigint, attack_type string, candidate_export_id bigint, num_of_events bigint, "
    "num_high bigint, blocked_now boolean, blocked_after boolean, protector string, "
    "rule_mode string, rule_extras array<struct<header: string, cell: string>>",
    is_rewritten=True,
)
REJECTED_FILES_TABLE = StoredTable(
    "rejected_files",
    "export_id bigint, file_name string, path string, reason string",
    is_rewritten=True,
)


def preview_rollout(
    folders: ExportFolders, candidate: SingleExport, output: LoadFolders
) -> DataFrame:
    """Compare which attack types the current and candidate configurations block in each export.

    The candidate's two files can be at any path. The protector, mode and extra columns come from
    its effective rule. Invalid files are treated as missing and recorded in ``rejected_files``.
    Both output tables are overwritten on each run.
    """
    events = records.parse_events(read_valid_records(folders, "events"))
    attacks = (
        events.dropna(subset="attack_type")
        .groupBy(*ATTACK_KEY)
        .agg(count_events(), count_high_severity())
    )
    current_rules = _load_effective_rules(folders).select(
        *ATTACK_KEY, is_blocked().alias("blocked_now")
    )
    candidate_rules = _load_effective_rules(candidate, "extras").drop("export_id")
    preview = lookup(
        attacks.join(current_rules, ATTACK_KEY, "left"),
        candidate_rules,
        ["attack_type"],
        "left",
    ).withColumns(
        {
            "candidate_export_id": lit(candidate.export_id),
            "blocked_now": coalesce("blocked_now", lit(False)),
            "blocked_after": is_blocked(),
            "rule_extras": col("extras"),
        }
    )
    inputs = ((folders, ["events", *CONFIG_KINDS]), (candidate, CONFIG_KINDS))
    rejected = reduce(
        DataFrame.union, (find_rejected_files(*args) for args in inputs)
    ).distinct()
    with adaptive_broadcasts_only(preview.sparkSession), output.load() as load:
        load.write(REJECTED_FILES_TABLE, rejected)
        return load.write(PREVIEW_TABLE, preview)


def find_latest_configuration(folders: ExportFolders) -> SingleExport | None:
    """Return the config files of the highest export ID with both protectors and rules, or None."""
    valid_dfs = (
        folders.record_texts(kind).where(file_rejection_reason().isNull())
        for kind in CONFIG_KINDS
    )
    export_ids = reduce(
        DataFrame.union, (df.select("export_id").distinct() for df in valid_dfs)
    )
    complete_exports = (
        export_ids.groupBy("export_id").count().where(col("count") == len(CONFIG_KINDS))
    )
    (export_id,) = complete_exports.agg(F.max("export_id")).first()
    if export_id is None:
        return None
    kind_by_name = {folders.file_names[kind]: kind for kind in CONFIG_KINDS}
    is_latest_config = (col("export_id") == export_id) & col("file_name").isin(
        *kind_by_name
    )
    files = folders.listing.where(is_latest_config)
    paths = {kind_by_name[file.file_name]: file.path for file in files.collect()}
    return SingleExport(files.sparkSession, export_id, paths)


def _load_effective_rules(folders: ExportFolders, *extra_cols: str) -> DataFrame:
    protectors, rules = (read_valid_records(folders, kind) for kind in CONFIG_KINDS)
    return resolve_effective_rules(
        records.parse_protectors(protectors), records.parse_rules(rules), extra_cols
    )
