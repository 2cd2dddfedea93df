"""Helpers for parsing firewall export cells: blanks, flags, keys, severities and rule modes.

Matching is exact and case-sensitive: ``true`` does not set a flag, and ``HIGH`` is not a severity.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    replace,
    try_element_at,
    when,
)

SEVERITIES = ("info", "low", "medium", "high")

# The report's count columns, most severe first.
SEVERITY_COLUMNS = {level: f"num_of_{level}_attacks" for level in reversed(SEVERITIES)}

# Maps firewall action codes to the Russian labels shown in the report.
MODE_LABELS = {
    "block_request": "Блокировка запроса",
    "block_ip": "Блокировка IP-адреса",
    "block_session": "Блокировка сессии",
    "sanitize": "Санитизация",
    "monitoring": "Мониторинг",
    "count": "Отправка в коррелятор",
    "unknown": "Неизвестный режим",
    "n/a": "Игнорируется (нет действий)",
}

BLOCKING_MODES = ("block_request", "block_ip", "block_session")


def is_not_blank(column: str) -> Column:
    """Return true if the cell is neither null nor empty. Whitespace is not considered blank."""
    return col(column).isNotNull() & (col(column) != "")


def is_blank(column: str) -> Column:
    """Return true if the cell is null or empty."""
    return ~is_not_blank(column)


def blank_as_null(column: str) -> Column:
    """Convert empty strings to null so that aggregates skip them."""
    return when(col(column) != "", col(column))


def parse_flag(text: Column) -> Column:
    """Return true for the exact string ``True`` and false for anything else, including null."""
    return text.eqNullSafe("True")


def normalize_key(text: Column) -> Column:
    """Replace hyphens with underscores in a protector key, since exports mix both forms."""
    return replace(text, lit("-"), lit("_"))


def label_mode(mode: Column, labels: Mapping[str, str] = MODE_LABELS) -> Column:
    """Look up the report label for a rule mode, falling back to the mode itself."""
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(label_map.cast("map<string,string>"), mode), mode)


def is_one_of(text: Column, values: tuple[str, ...]) -> Column:
    """Null-safe ``isin`` that returns false for null, so it can be negated safely."""
    return text.isNotNull() & text.isin(*values)


def has_known_severity() -> Column:
    """Return true if the event's severity is one of the four that reports count."""
    return is_one_of(col("severity"), SEVERITIES)


def is_probe() -> Column:
    """Return true if the event's severity is ``info`` or ``low``."""
    return col("severity").isin("info", "low")


def is_high() -> Column:
    """Return true if the event's severity is ``high``."""
    return col("severity") == "high"
