"""Stratified sampling of events for analyst review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, least, lit, xxhash64

from moatwatch.operators.ranking import top_n_per_group
from moatwatch.task_sizes import bounded_tasks
from moatwatch.workspace import stage


def sample_per_type(events: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample events uniformly within each attack type, with weights that sum to its event count.

    The events with the smallest seeded hashes of ``export_id`` and ``seq`` are selected, so the
    same input and seed give the same sample regardless of partitioning.
    """
    valid_events = events.where(col("attack_type").isNotNull())
    columns = ["seq", "export_id", "attack_type", "client_ip", "user_agent"]
    row_hash = xxhash64("export_id", "seq", lit(seed))
    selected = top_n_per_group(
        valid_events.select(*columns),
        ["attack_type"],
        [row_hash.asc(), asc("seq")],
        size,
    )
    counts = valid_events.groupBy("attack_type").agg(count("*").alias("type_events"))
    weight = col("type_events") / least("type_events", lit(size))
    sample = selected.join(counts, "attack_type")
    # Bound the task size, since each task sorts its entire input before emitting the top N per type.
    with bounded_tasks(events):
        return stage(sample.select(*columns, "type_events", weight.alias("weight")))
