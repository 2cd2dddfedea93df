"""Render report records as Markdown documents, for users without a custom template."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    timestamp_seconds,
    transform,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)

from moatwatch.functions.cells import SEVERITY_COLUMNS
from moatwatch.functions.times import LOCAL_ZONE, MINUTE, SECOND, to_local_timestamp
from moatwatch.session import shuffle_partitions
from moatwatch.sources.sinks import replacing_writer
from moatwatch.sources.text_files import write_text_files

# Ordered from zero events up to the severity's maximum bin count.
_SPARKLINE_CHARS = "·▁▂▃▄▅▆▇█"

# (section heading, column header, array column, struct field) for each top list with shares.
_TOP_LISTS = (
    ("Top addresses", "Address", "top_ips", "ip"),
    ("Top countries", "Country", "top_countries", "cn"),
    ("Top browsers", "Browser", "top_browsers", "ua"),
)


def render_documents(reports: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return ``export_id`` and a Markdown ``document`` for each report, with times in ``zone``."""
    title = format_string(
        "# Attacks on %s\n\n%s to %s",
        _escape_markdown(col("webapp")),
        "start_date",
        "end_date",
    )
    types = _render_table(
        "Top attack types",
        ["Type", "Severity", "Events"],
        col("attacks_by_type"),
        lambda row: [
            _escape_markdown(row.attack_type),
            _escape_markdown(row.severity),
            row.num_of_events,
        ],
    )
    top_lists = [_render_top_list(*spec) for spec in _TOP_LISTS]
    sections = [
        title,
        _render_severity_table(),
        _render_time_axis(zone),
        types,
        *top_lists,
        _render_protection_section(),
    ]
    return reports.select("export_id", concat_ws("\n\n", *sections).alias("document"))


def write_documents(
    reports: DataFrame, output_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write each document to ``documents/export_id=<id>`` and return the documents."""
    repartitioned = reports.repartition(
        shuffle_partitions(reports.sparkSession), "export_id"
    )
    lines = render_documents(repartitioned, zone).withColumnRenamed("document", "line")
    writer = partial(replacing_writer, output_dir=output_dir, name="documents")
    write_text_files(lines, f"{output_dir}/documents", ["export_id"], writer)
    return render_documents(reports, zone)


def _escape_markdown(text: Column) -> Column:
    """Escape Markdown and HTML syntax, since much of the text is attacker-controlled."""
    one_line = regexp_replace(coalesce(text, lit("")), r"\R", " ")
    return regexp_replace(one_line, r"[\\`*_\[\]<>|&#~]", r"\\$0")


def _render_table(
    heading: str,
    columns: Sequence[str],
    rows: Column,
    to_cells: Callable[[Column], list[Column]],
) -> Column:
    header = f"## {heading}\n\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}"
    row_texts = transform(rows, lambda row: concat_ws(" | ", *to_cells(row)))
    lines = transform(row_texts, lambda text: format_string("| %s |", text))
    return concat_ws("\n", lit(header), lines)


def _render_severity_table() -> Column:
    def build_series(level: str, total_col: str) -> Column:
        counts = col("attack_dynamics")[level]
        fields = {
            "level": lit(level),
            "total": col(total_col),
            "peak": array_max(counts),
        }
        aliased = (value.alias(name) for name, value in fields.items())
        return struct(*aliased, counts.alias("bins"))

    def render_sparkline(row: Column) -> Column:
        def render_bar(count: Column) -> Column:
            height = ceil(
                count * (len(_SPARKLINE_CHARS) - 1) / greatest(row.peak, lit(1))
            )
            return substr(lit(_SPARKLINE_CHARS), height + 1, lit(1))

        return array_join(transform(row.bins, render_bar), "")

    return _render_table(
        "Attacks by severity",
        ["Severity", "Events", "Over time"],
        array(
            *(
                build_series(level, total_col)
                for level, total_col in SEVERITY_COLUMNS.items()
            )
        ),
        lambda row: [row.level, row.total, render_sparkline(row)],
    )


def _render_time_axis(zone: str) -> Column:
    """Describe the time range of the sparklines, or return null if there are no bins.

    Bins have equal width, so the end time is derived from their start times.
    """
    starts = col("attack_dynamics.bin_start")
    num_bins = size("attack_dynamics")
    first, last = (unix_micros(try_element_at(starts, lit(index))) for index in (1, -1))
    width = try_divide(last - first, num_bins - 1)

    def format_time(micros: Column) -> Column:
        return to_local_timestamp(
            timestamp_seconds(F.round(micros / SECOND)), zone
        ).cast("string")

    template = (
        f"The bars run from %s to %s, {zone} time. Each of the %d covers %.2f minutes."
    )
    axis = format_string(
        template,
        format_time(first),
        format_time(last + width),
        num_bins,
        width / MINUTE,
    )
    return when(num_bins > 0, axis)


def _render_top_list(
    heading: str, column_header: str, array_col: str, field: str
) -> Column:
    def to_cells(row: Column) -> list[Column]:
        return [
            _escape_markdown(row[field]),
            row.num_of_events,
            format_string("%.1f%%", 100 * row.share),
        ]

    return _render_table(
        heading, [column_header, "Events", "Share"], col(array_col), to_cells
    )


def _render_protection_section() -> Column:
    def render_rule(rule: Column) -> Column:
        return format_string(
            "\n- %s: %s",
            _escape_markdown(rule.rule_name),
            _escape_markdown(rule.mode_label),
        )

    def render_protector(entry: Column) -> Column:
        state = when(entry.enabled, "on").otherwise("off")
        heading = format_string("### %s: %s", _escape_markdown(entry.protector), state)
        return concat_ws("", heading, transform(entry.rules, render_rule))

    return concat_ws(
        "\n\n", lit("## Protection"), transform("protectors", render_protector)
    )
