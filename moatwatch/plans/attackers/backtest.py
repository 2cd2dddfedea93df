"""Backtest a blocklist of IPv4 prefixes against the last week of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from moatwatch.functions.addresses import (
    ipv4_network,
    ipv4_number,
    ipv4_num_addresses,
    format_ipv4,
)
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.functions.times import local_day
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranges import join_narrowest_range
from moatwatch.operators.rows import with_non_null_column
from moatwatch.plans.attackers.networks import find_heavy_hitter_prefixes
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.sources.records import filter_valid_timestamps
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage

PREFIX_COLUMNS = ["network", "prefix_length"]


class InvalidPrefixError(ValueError):
    """An entry of a block list is not an IPv4 prefix."""


def read_prefixes(spark: SparkSession, path: str) -> DataFrame:
    """A block list from lines such as ``192.0.2.0/24`` or ``192.0.2.1``. ``#`` starts a remark."""
    entry = regexp_replace("value", r"\A\s+|\s*(#.*)?\z", "")
    prefix_length = when(
        entry.contains("/"), regexp_extract(entry, "/(.*)", 1)
    ).otherwise("32")
    lines = spark.read.text(path).where(entry != "")
    return lines.select(substring_index(entry, "/", 1), prefix_length).toDF(
        *PREFIX_COLUMNS
    )


def backtest_blocklist(
    events: DataFrame, output_dir: str, prefixes: DataFrame | None = None
) -> DataFrame:
    """Count the events and addresses each prefix would have blocked in the last seven local days.

    ``prefixes`` has a dotted-decimal ``network`` and a ``prefix_length``. It can be any size and
    may contain nested or duplicate entries. It defaults to the narrowest prefixes that each account
    for at least 0.1% of the high-severity events before that week.

    Blocked events are attributed by longest prefix match and written with their prefix to
    ``stopped_events``. ``past_high`` counts earlier high-severity events, attributed the same way.
    ``bystanders`` counts blocked addresses that never sent a high-severity event. Events without a
    valid timestamp are ignored.
    """
    dated_events = filter_valid_timestamps(events).withColumn(
        "local_day", local_day(col("ts"))
    )
    daily_counts = stage(
        dated_events.groupBy("client_ip", "local_day").agg(
            count_events(), count_high_severity()
        )
    )
    week = LastWeek.of(daily_counts)
    addresses = stage(_aggregate_by_address(daily_counts, week))
    if prefixes is None:
        offenders = addresses.where("past_high > 0").select("address", "past_high")
        prefixes = find_heavy_hitter_prefixes(
            offenders.withColumnRenamed("past_high", "num_of_events")
        )
    prefix_ranges = _prefixes_to_ranges(prefixes)

    # Run the range join once per address rather than once per event.
    matched = stage(join_narrowest_range(addresses, prefix_ranges, "address"))
    blocked_events = lookup(
        week.within(dated_events),
        matched.select("client_ip", *PREFIX_COLUMNS),
        ["client_ip"],
    )
    write_dataset(
        blocked_events.select(*events.columns, *PREFIX_COLUMNS),
        output_dir,
        "stopped_events",
    )

    is_blocked = col("stopped_events") > 0
    has_no_high_severity = col("past_high") + col("stopped_high") == 0
    return (
        matched.unionByName(prefix_ranges, allowMissingColumns=True)
        .groupBy(*PREFIX_COLUMNS)
        .agg(
            *sum_counts("past_high", "stopped_events", "stopped_high"),
            count_if(is_blocked).alias("stopped_addresses"),
            count_if(is_blocked & has_no_high_severity).alias("bystanders"),
        )
    )


def _aggregate_by_address(daily_counts: DataFrame, week: LastWeek) -> DataFrame:
    """Sum each IPv4 ``address``'s high-severity events before ``week`` and its counts within it."""
    count_columns = {
        "past_high": when(~week.has_row(), col("num_high")),
        "stopped_events": when(week.has_row(), col("num_of_events")),
        "stopped_high": when(week.has_row(), col("num_high")),
    }
    totals = (
        daily_counts.withColumns(count_columns)
        .groupBy("client_ip")
        .agg(*sum_counts(*count_columns))
    )
    return with_non_null_column(totals, "address", ipv4_number(col("client_ip")))


def _prefixes_to_ranges(prefixes: DataFrame) -> DataFrame:
    """Convert prefixes to distinct address ranges, clearing any host bits."""
    prefix_length = col("prefix_length").try_cast("int")
    low = when(
        prefix_length.between(0, 32),
        ipv4_network(ipv4_number(col("network")), prefix_length),
    )
    parsed = stage(prefixes.select(*PREFIX_COLUMNS, low.alias("low")))
    if invalid := parsed.where(col("low").isNull()).first():
        raise InvalidPrefixError(
            f"{invalid.network}/{invalid.prefix_length} is not an IPv4 prefix"
        )
    ranges = parsed.select(
        format_ipv4(col("low")),
        prefix_length,
        "low",
        col("low") + ipv4_num_addresses(prefix_length),
    )
    return ranges.toDF(*PREFIX_COLUMNS, "low", "high").distinct()
