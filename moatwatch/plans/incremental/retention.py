"""Event retention: keep recent events in full and roll up expired days into counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from moatwatch.folders import Folder
from moatwatch.functions.measures import count_events
from moatwatch.functions.times import local_day
from moatwatch.plans.incremental.loads import IncrementalJob
from moatwatch.sources.load_folders import Load, PartitionSpec, StoredTable
from moatwatch.sources.records import Exports

RETENTION_DAYS = 14

EXPIRED_COUNTS_KEY = ["export_id", "local_day", "attack_type", "severity"]

# Partition values are days since the Unix epoch. Before the first load, the last expired day is a
# sentinel earlier than any valid date.
BY_DAY = PartitionSpec("day", "unix_date(local_day)")
_NONE_EXPIRED = -date.max.toordinal()

LAST_EXPIRED = StoredTable("last_expired", "day int", is_rewritten=True)

# Exports are never partially loaded and days never partially expire, so each count is written
# once and never updated.
EXPIRED_COUNTS = StoredTable(
    "expired_counts",
    "export_id bigint, local_day date, attack_type string, severity string, num_of_events bigint",
)


class EventRetention(IncrementalJob):
    """Retain events for the last ``days`` local days and aggregate older ones into counts.

    The counts contain no IP addresses or user agents. The retention window ends on the latest day
    seen. Events with an unparseable timestamp, and late arrivals for an expired day, are only
    counted. A load reads only the day partitions that it expires.

    The job deletes expired files only if it wrote them itself. Folders written by an earlier run
    are never deleted: they are excluded from the table and listed by ``overdue_folders``.
    """

    needs = "events"
    table = StoredTable(
        "retained_events",
        "seq bigint, export_id bigint, event_time string, ts timestamp, local_day date, "
        "attack_type string, severity string, client_ip string, country string, browser string, "
        "user_agent string",
        BY_DAY,
    )
    side_tables = (EXPIRED_COUNTS, LAST_EXPIRED)

    def __init__(self, spark: SparkSession, path: str, days: int = RETENTION_DAYS):
        if days < 1:
            raise ValueError("at least one day must be retained")
        super().__init__(spark, path)
        self._spark, self._days = spark, days
        self._own_loads: dict[str, int] = {}

    def absorb(self, load: Load, exports: Exports) -> None:
        events = exports.events.withColumn("local_day", local_day(col("ts")))
        prev_cutoff = self._last_expired(self.folders.read(LAST_EXPIRED))
        cutoff_expr = greatest(
            F.max(expr(BY_DAY.value)) - self._days, lit(prev_cutoff)
        ).alias("day")
        cutoff = self._last_expired(load.write(LAST_EXPIRED, events.agg(cutoff_expr)))

        stored = self.folders.read(
            self.table, where=col(BY_DAY.name).between(prev_cutoff + 1, cutoff)
        )
        expired = (
            events.where(~_is_after(cutoff))
            .select(*EXPIRED_COUNTS_KEY)
            .union(stored[EXPIRED_COUNTS_KEY])
        )
        load.write(
            EXPIRED_COUNTS, expired.groupBy(*EXPIRED_COUNTS_KEY).agg(count_events())
        )
        self._own_loads[self.folders.path_of(self.table, load.id)] = load.number
        load.write(self.table, events.where(_is_after(cutoff)))

    def apply(self, exports: Exports) -> bool:
        try:
            return super().apply(exports)
        finally:
            last_committed = self.folders.last_number()
            failed_paths = [
                path
                for path, number in self._own_loads.items()
                if number > last_committed
            ]
            for path in [*failed_paths, *self.overdue_folders()]:
                if path.startswith(tuple(self._own_loads)):
                    Folder(self._spark, path).remove()

    def compact(self) -> list[str]:
        """Return overdue folders without compacting, which would create another copy to purge."""
        return self.overdue_folders()

    def overdue_folders(self) -> list[str]:
        """List event folders that are no longer part of the table, for their owner to delete."""
        last_expired = self._last_expired(self.folders.read(LAST_EXPIRED))
        overdue = self.folders.unused_folders(self.table)
        for path in self.folders.used_folders(self.table):
            for name in Folder(self._spark, path).names():
                partition_col, _, day = name.partition("=")
                if partition_col == BY_DAY.name and int(day) <= last_expired:
                    overdue.append(f"{path}/{name}")
        return sorted(overdue)

    def read(self) -> DataFrame:
        """Return both tiers: ``event`` rows for retained events and ``count`` rows for expired."""
        stored, counts, last_expired = self.folders.read_together(
            self.table, *self.side_tables
        )
        events = stored.where(_is_after(self._last_expired(last_expired))).select(
            lit("event").alias("tier"),
            *EXPIRED_COUNTS_KEY,
            "seq",
            "client_ip",
            "user_agent",
            lit(1).cast("bigint").alias("num_of_events"),
        )
        counts = counts.withColumn("tier", lit("count"))
        return events.unionByName(counts, allowMissingColumns=True)

    @staticmethod
    def _last_expired(df: DataFrame) -> int:
        return max((row.day for row in df.collect()), default=_NONE_EXPIRED)


def _is_after(day: int) -> Column:
    return (expr(BY_DAY.value) > day).eqNullSafe(True)
