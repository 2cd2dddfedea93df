"""Aggregate attacks by network rather than by individual address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from moatwatch.functions.addresses import (
    ipv4_network,
    ipv4_number,
    format_ipv4,
    ipv6_full_form,
    is_ipv4,
)
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.operators.rows import expand_dimensions, with_non_null_column

MIN_PREFIX_LENGTH = 8


def roll_up_subnets(events: DataFrame) -> DataFrame:
    """Count events, distinct addresses and exports per IPv4 /24 and IPv6 /64 network.

    Events are pre-aggregated by raw address string, so parsing runs once per address and export.
    """
    raw_ip = col("client_ip")
    address = col("address")
    canonical_ip = when(raw_ip.contains(":"), ipv6_full_form(raw_ip)).when(
        is_ipv4(raw_ip), raw_ip
    )
    is_ipv6 = address.contains(":")
    network = when(is_ipv6, concat(substring_index(address, ":", 4), lit("::/64")))
    network = network.otherwise(concat(substring_index(address, ".", 3), lit(".0/24")))
    address_counts = events.groupBy("client_ip", "export_id").agg(
        count_events(), count_high_severity()
    )
    return (
        with_non_null_column(address_counts, "address", canonical_ip)
        .groupBy(
            network.alias("network"), when(is_ipv6, 6).otherwise(4).alias("ip_version")
        )
        .agg(
            *sum_counts("num_of_events", "num_high"),
            count_distinct(address).alias("num_addresses"),
            count_distinct("export_id").alias("num_exports"),
        )
    )


def propose_blocklist(events: DataFrame, max_entries: int = 1000) -> DataFrame:
    """Return the narrowest IPv4 prefixes that each have at least ``1 / max_entries`` of all events.

    Events covered by a longer selected prefix do not count towards that threshold.
    """
    address_counts = with_non_null_column(
        events.groupBy("client_ip").agg(count_events()),
        "address",
        ipv4_number(col("client_ip")),
    )
    return find_heavy_hitter_prefixes(address_counts, max_entries)


def find_heavy_hitter_prefixes(
    address_counts: DataFrame, max_entries: int = 1000
) -> DataFrame:
    """Find hierarchical heavy hitters from the ``num_of_events`` of each numeric ``address``.

    See ``propose_blocklist`` for the threshold. A prefix's ``own_events`` excludes the events of
    longer selected prefixes. Only prefixes whose total meets the threshold are candidates, and
    there are at most ``max_entries`` of those per length, so they can be resolved in one row
    per /8.
    """
    grand_total = address_counts.agg(F.sum("num_of_events")).scalar()

    def is_heavy_hitter(count: Column) -> Column:
        return count * max_entries >= col("all_events")

    def append_if_heavy_hitter(selected: Column, prefix: Column) -> Column:
        descendants = F.filter(
            selected,
            lambda other: ipv4_network(other.network, prefix.prefix_length)
            == prefix.network,
        )
        own_events = aggregate(
            descendants, prefix.total_events, lambda acc, other: acc - other.own_events
        )
        entry = prefix.withField("own_events", own_events)
        return when(
            is_heavy_hitter(own_events), array_append(selected, entry)
        ).otherwise(selected)

    network = ipv4_network(col("address"), col("prefix_length")).alias("network")
    prefix = struct("prefix_length", "network", "total_events")
    empty_selection = array().cast(
        "array<struct<prefix_length:int, network:bigint, total_events:bigint, own_events:bigint>>"
    )
    return (
        expand_dimensions(address_counts, prefix_length=range(MIN_PREFIX_LENGTH, 33))
        .groupBy("prefix_length", network)
        .agg(F.sum("num_of_events").alias("total_events"))
        .withColumn("all_events", grand_total)
        .where(is_heavy_hitter(col("total_events")))
        .groupBy("all_events", ipv4_network(col("network"), MIN_PREFIX_LENGTH))
        .agg(sort_array(collect_list(prefix), asc=False).alias("longest_first"))
        .select(
            inline(aggregate("longest_first", empty_selection, append_if_heavy_hitter))
        )
        .withColumn("network", format_ipv4(col("network")))
        .select("network", "prefix_length", "own_events", "total_events")
    )
