"""Registry of attacker IP addresses across all applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moatwatch.functions.cells import is_not_blank
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.functions.numbers import pack_sort_key
from moatwatch.sources.load_folders import Load, StoredTable
from moatwatch.sources.records import Exports, filter_valid_events
from moatwatch.workspace import stage

# Distinct counts are not additive across loads, so store the pairs and count them at read time.
TYPES_USED = StoredTable(
    "types_used",
    "client_ip string, attack_type string",
    combine=lambda pairs: pairs.distinct(),
)


def _sighting_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("located").alias("located"),
        *sum_counts("num_of_events", "num_high"),
    ]


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("client_ip").agg(
        *_sighting_aggregates(), *sum_counts("num_exports")
    )
