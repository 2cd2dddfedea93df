"""Column expressions for parsing and formatting CSV text.

Spark's CSV reader applies one header to every file and cannot tell empty cells from missing ones,
and its writer alters embedded line breaks when lines end in CRLF. Column order varies between
exports and user agents must be preserved exactly, so these expressions split and join the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED = r'(?:"(?:[^"]++|"")*+"?+)?+'
_CELL = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\r?\z)({_CELL}(?:,{_CELL})*+)"
_NEXT_CELL = rf"\G({_QUOTED}[^,]*+),"
_LAST_CELL_OPEN = rf'\A(?:{_QUOTED}[^,]*+,)*+"(?:[^"]++|"")*+\z'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split file contents into records, header first, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def has_unclosed_quote(text: Column) -> Column:
    """Return true if the text, parsed from the start of a record, ends inside a quoted cell."""
    return text.contains('"') & text.rlike(_LAST_CELL_OPEN)


def split_cells(record: Column) -> Column:
    """Split a record into its comma-separated cells, preserving quotes."""
    quote_aware_cells = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_CELL), 1)
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def join_cells(values: Sequence[Column], separator: str) -> Column:
    """Join values into a CSV record, quoting only where needed. Nulls become empty cells."""
    return concat_ws(
        separator, *(_quote_if_needed(value, separator) for value in values)
    )


def _quote_if_needed(value: Column, separator: str) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    has_newline = text.contains("\r") | text.contains("\n")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(
        text.contains(separator) | text.contains('"') | has_newline, quoted
    ).otherwise(text)
