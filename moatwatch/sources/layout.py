"""Schemas for an export's four kinds of record, each stored as a CSV file or a raw table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Maps CSV headers to raw table columns for each kind of record.
HEADERS = {
    "events": {
        "TIMESTAMP": "event_time",
        "EVENT_ID": "event_id",
        "EVENT_SEVERITY": "event_severity",
        "CLIENT_IP": "client_ip",
        "CLIENT_COUNTRY_NAME": "client_country_name",
        "CLIENT_BROWSER": "client_browser",
        "CLIENT_USERAGENT": "client_useragent",
    },
    "meta": {
        "webapp_id": "webapp_id",
        "end_date": "end_date",
        "range": "range_days",
        "policy": "policy_name",
        "webapp": "webapp",
        "start_date": "start_date",
    },
    "protectors": {
        "enabled": "enabled",
        "nickname": "nickname",
        "name": "protector_name",
    },
    "rules": {
        "protector": "protector",
        "enabled": "enabled",
        "name": "rule_name",
        "mode": "rule_mode",
    },
}

KINDS = tuple(HEADERS)

FILE_NAMES = {kind: f"{kind}.csv" for kind in KINDS}

DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "export_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "csv_text": "string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def raw_columns(kind: str) -> dict[str, str]:
    """Return a raw table's column names and types. ``seq`` orders the records in an export."""
    string_columns = dict.fromkeys(HEADERS[kind].values(), "string")
    return {"seq": "bigint", "export_id": "bigint", **string_columns}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, failing fast if any required columns are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the {name} input lacks the columns {', '.join(missing)}"
        )
    return df
