"""The report's timeline: attack counts per export and severity in equal-width time bins.

Bins cover the time range of all of an export's events, regardless of severity or declared period.
They are half-open, except that the last includes its end. Edges are exact to the microsecond.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from moatwatch.functions.cells import SEVERITIES, has_known_severity
from moatwatch.functions.numbers import div, to_wide_decimal
from moatwatch.functions.times import SECOND
from moatwatch.operators.joins import lookup
from moatwatch.sources.records import filter_valid_timestamps
from moatwatch.workspace import stage

_LARGEST_BIGINT = 2**63 - 1


def compute_time_extents(events: DataFrame, *measures: Column) -> DataFrame:
    """Return each export's ``first`` and ``last`` valid time in microseconds, plus ``measures``."""
    micros = unix_micros("ts")
    return events.groupBy("export_id").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), *measures
    )


def _compute_spans(extents: DataFrame, meta: DataFrame) -> DataFrame:
    """Compute each export's ``origin`` and ``span`` in microseconds.

    A zero-length time range is padded to one second.
    """
    first, last = col("first"), col("last")
    padding = when(first == last, SECOND // 2).otherwise(0)
    return (
        extents.where(first.isNotNull())
        .select("export_id", first - padding, last - first + 2 * padding)
        .toDF("export_id", "origin", "span")
        .join(meta.where("usable").select("export_id", "num_bins"), "export_id")
    )


def _bin_edge(index: Column) -> Column:
    """Return ``origin + index * span / num_bins``, rounded up to a microsecond without overflow."""
    span, num_bins = col("span"), col("num_bins")
    remainder = div(index * (span % num_bins) + num_bins - 1, num_bins)
    return timestamp_micros(col("origin") + index * div(span, num_bins) + remainder)


def _bin_index(ts: Column) -> Column:
    """Return the index of the bin containing ``ts``.

    Slower decimal arithmetic is used only if bigint could overflow, as when an incorrect clock
    makes an export span many years.
    """
    span, num_bins = col("span"), col("num_bins")
    elapsed = unix_micros(ts) - col("origin")
    fits_bigint = span <= div(lit(_LARGEST_BIGINT), num_bins)
    index = when(fits_bigint, div(elapsed * num_bins, span)).otherwise(
        div(to_wide_decimal(elapsed) * num_bins, span)
    )
    return least(index, num_bins - 1).cast("int")


def _explode_bins(spans: DataFrame) -> DataFrame:
    index = col("bin")
    return spans.withColumn(
        "bin", explode(sequence(lit(0), col("num_bins") - 1))
    ).select(
        "export_id",
        "bin",
        _bin_edge(index).alias("bin_start"),
        _bin_edge(index + 1).alias("bin_end"),
    )


def build_time_bins(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Build time bins for each export with usable metadata and at least one valid timestamp."""
    return _explode_bins(
        _compute_spans(compute_time_extents(filter_valid_timestamps(events)), meta)
    )


def count_per_bin(
    events: DataFrame, meta: DataFrame, extents: DataFrame | None = None
) -> DataFrame:
    """Count events per time bin, with one zero-filled column per severity.

    Passing ``extents`` from ``compute_time_extents`` avoids a second scan of the events.
    """
    spans = stage(
        _compute_spans(
            (
                compute_time_extents(filter_valid_timestamps(events))
                if extents is None
                else extents
            ),
            meta,
        )
    )
    counts = (
        lookup(
            filter_valid_timestamps(events.where(has_known_severity())),
            spans,
            ["export_id"],
        )
        .groupBy("export_id", _bin_index(col("ts")).alias("bin"))
        .agg(*(count_if(col("severity") == level).alias(level) for level in SEVERITIES))
    )
    return (
        _explode_bins(spans)
        .join(counts, ["export_id", "bin"], "left")
        .fillna(0, list(SEVERITIES))
    )


def unpivot_severity_counts(bins: DataFrame) -> DataFrame:
    """Unpivot the counts to long format for charting tools, with one row per bin and severity."""
    keys = ["export_id", "bin", "bin_start", "bin_end"]
    return bins.unpivot(keys, list(SEVERITIES), "severity", "num_of_events").select(
        "export_id", "bin", "severity", "bin_start", "bin_end", "num_of_events"
    )
