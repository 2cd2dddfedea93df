"""Distributed parsing of CSV files that are too large for a single task.

Each file is read as lines, one block per task. Quoted cells can contain line breaks, so a task
cannot know whether its block starts inside quotes. Each block is therefore parsed for both initial
states, and a second pass over one summary row per block resolves the actual state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from moatwatch.functions.csv_text import has_unclosed_quote
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.sources import csv_files
from moatwatch.workspace import stage

_BLOCK_KEY = ("path", "block")

# Open-quote flag and completed record count, for a block starting outside or inside quotes.
_PARSER_STATE_COLUMNS = (
    "open_if_outside",
    "open_if_inside",
    "done_if_outside",
    "done_if_inside",
)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into ``path``, ``seq`` and ``record`` rows, where ``seq`` 0 is the header.

    ``lines`` is a file scan split on line feeds, with each line's block offset in ``block``. A
    record is null if it has an unclosed quote (``open_quote``), or if it spans multiple lines and
    exceeds the size limit (``overlong_record``).
    """
    line_states = stage(
        _with_parser_state(lines.withColumn("line_id", monotonically_increasing_id()))
    )
    begins_inside = col("begins_inside")
    is_open = when(begins_inside, col("open_if_inside")).otherwise(
        col("open_if_outside")
    )
    was_open = when(begins_inside, col("was_if_inside")).otherwise(
        col("was_if_outside")
    )
    completed_count = when(begins_inside, col("done_if_inside")).otherwise(
        col("done_if_outside")
    )
    record_lines = lookup(
        line_states, stage(_block_start_states(line_states)), _BLOCK_KEY
    ).select(
        "path",
        (col("done_before") + completed_count - (~is_open).cast("int")).alias("seq"),
        struct("block", "line_id", "line").alias("piece"),
        (is_open | was_open).alias("is_partial"),
        is_open.alias("is_open"),
    )
    single_line_records = record_lines.where(
        ~col("is_partial") & ~_is_empty(col("piece.line"))
    )
    sorted_lines = sort_array(collect_list("piece"))["line"]
    record_key = ["path", "seq"]
    fragments = record_lines.where("is_partial")
    is_unterminated = every("is_open")
    record_bytes = F.sum(octet_length("piece.line") + 1)
    is_overlong = ~is_unterminated & (record_bytes > csv_files.MAX_RECORD_BYTES)
    error_flags = fragments.groupBy(record_key).agg(is_unterminated, is_overlong)
    malformed_records = error_flags.toDF(*record_key, *csv_files.QUOTE_ERRORS).where(
        "open_quote OR overlong_record"
    )
    malformed_records = stage(malformed_records)
    multiline_groups = lookup(
        fragments, malformed_records, record_key, "left_anti"
    ).groupBy(record_key)
    return (
        single_line_records.select("path", "seq", "piece.line")
        .unionByName(multiline_groups.agg(array_join(sorted_lines, "\n").alias("line")))
        .unionByName(malformed_records, allowMissingColumns=True)
        .withColumn("record", regexp_replace("line", r"\r\z", ""))
        .drop("line")
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _with_quote_state(
    df: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Flag whether a quote is open after each row, for both initial states of the window.

    Each row preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore the last reset value (or the initial state), inverted once per subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_toggled = count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    reset_state = when(from_outside == from_inside, from_outside != col("_swapped"))
    last_reset_state = last(reset_state, ignorenulls=True).over(running_window)
    return df.withColumn("_swapped", is_toggled).withColumns(
        {
            "open_if_outside": coalesce(last_reset_state, lit(False))
            != col("_swapped"),
            "open_if_inside": coalesce(last_reset_state, lit(True)) != col("_swapped"),
        }
    )


def _with_parser_state(lines: DataFrame) -> DataFrame:
    line = col("line")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_id")
    transitions = lines.withColumns(
        {
            "from_outside": has_unclosed_quote(line),
            "from_inside": has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    line_states = _with_quote_state(
        transitions, block_window, col("from_outside"), col("from_inside")
    )
    state_columns = []
    for start_state, initially_open in (("outside", False), ("inside", True)):
        is_open = col(f"open_if_{start_state}")
        state_columns += [
            is_open,
            lag(is_open, default=initially_open)
            .over(block_window)
            .alias(f"was_if_{start_state}"),
            count_if(~is_open & ~_is_empty(line))
            .over(block_window)
            .alias(f"done_if_{start_state}"),
        ]
    return line_states.select(*lines.columns, *state_columns)


def _block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records end before it."""
    file_window = Window.partitionBy("path").orderBy("block")
    block_summaries = last_row_per_group(
        line_states, _BLOCK_KEY, "line_id", _PARSER_STATE_COLUMNS
    ).withColumnsRenamed(
        {"open_if_outside": "from_outside", "open_if_inside": "from_inside"}
    )
    begins_inside = col("begins_inside")
    completed_count = when(begins_inside, col("done_if_inside")).otherwise(
        col("done_if_outside")
    )
    return (
        _with_quote_state(
            block_summaries, file_window, col("from_outside"), col("from_inside")
        )
        .withColumn(
            "begins_inside", lag("open_if_outside", default=False).over(file_window)
        )
        .select(
            *_BLOCK_KEY,
            begins_inside,
            (F.sum(completed_count).over(file_window) - completed_count).alias(
                "done_before"
            ),
        )
    )
