"""Track export completeness as files are uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    when,
)

from moatwatch.operators.ranking import last_row_per_group
from moatwatch.operators.rows import deduplicate_within_batches
from moatwatch.sources.deliveries import has_file_kind
from moatwatch.sources.layout import FILE_NAMES, KINDS
from moatwatch.sources.load_folders import Load, StoredTable
from moatwatch.streaming.jobs import LiveTable


def _latest_statuses(statuses: DataFrame) -> DataFrame:
    return last_row_per_group(
        statuses, ["export_id"], "revision", statuses.drop("export_id").columns
    )


class ExportArrivals(LiveTable):
    """Tracks each export's missing files, completion time, and whether it has changed since."""

    reads = "files"
    table = StoredTable(
        "export_arrivals",
        "export_id bigint, num_uploads bigint, missing_files array<string>, first_at timestamp, "
        "last_at timestamp, ready_at timestamp, needs_rebuild boolean, revision bigint",
        combine=_latest_statuses,
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        first_received = {
            name: F.min(when(col("file_name") == name, col("received_at")))
            for name in sorted(FILE_NAMES.values())
        }
        missing_files = array_compact(
            array(
                *(
                    when(received_at.isNull(), name)
                    for name, received_at in first_received.items()
                )
            )
        )
        ready_at = when(size(missing_files) == 0, greatest(*first_received.values()))
        return (
            deduplicate_within_batches(
                stream_df.drop("csv_text").where(has_file_kind(*KINDS))
            )
            .dropDuplicates(["file_id"])
            .groupBy("export_id")
            .agg(
                count("*").alias("num_uploads"),
                missing_files.alias("missing_files"),
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                ready_at.alias("ready_at"),
                coalesce(F.max("received_at") > ready_at, lit(False)).alias(
                    "needs_rebuild"
                ),
            )
        )

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        load.write(self.table, batch_df.withColumn("revision", lit(load.number)))

    def read(self) -> DataFrame:
        return super().read().drop("revision")
