"""Queries on the optional columns of event files, exposed as typed VARIANT fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    size,
    struct,
    when,
)

from moatwatch.functions.cells import blank_as_null
from moatwatch.functions.measures import count_events, count_high_severity
from moatwatch.functions.variants import (
    get_variant_field,
    variant_to_map,
    get_variant_type,
)


def list_fields(events: DataFrame, max_depth: int = 3) -> DataFrame:
    """Profile the VARIANT column ``extras``, with one row per field and value type (``kind``).

    ``field`` is the key path accepted by ``get_variant_field``. Nested objects are flattened up to
    ``max_depth`` levels. ``num_values`` counts distinct scalar values, and the first and last
    export IDs show when a field was added, was removed or changed type.
    """
    field = col("field")
    key = col("key")
    value = col("value")
    top_level = events.select("export_id", explode(variant_to_map(col("extras"))))
    fields = top_level.withColumn("field", array(key))
    # Emit each parent field alongside its children so that a single pass covers every depth.
    parent_entry = array(struct(lit(None).cast("string").alias("key"), value))
    for depth in range(1, max_depth):
        child_entries = when(size(field) == depth, map_entries(variant_to_map(value)))
        entries = coalesce(concat(parent_entry, child_entries), parent_entry)
        path = when(key.isNull(), field).otherwise(array_append(field, key))
        fields = fields.select("export_id", field, inline(entries)).withColumn(
            "field", path
        )
    is_scalar = ~col("kind").isin("object", "array")
    return (
        fields.withColumn("kind", get_variant_type(value))
        .withColumn("value", when(is_scalar, get_variant_field(value)))
        .groupBy("field", "kind")
        .agg(
            count_events(),
            count_distinct(value).alias("num_values"),
            F.min("export_id").alias("first_export_id"),
            F.max("export_id").alias("last_export_id"),
        )
    )


def count_attacked_paths(
    events: DataFrame, node_header: str = "NODE", target_header: str = "REQUEST_PATH"
) -> DataFrame:
    """Count attacks per firewall ``node`` and ``request_path``, where ``extras`` has either."""
    extras = col("extras")
    group_cols = {
        "node": get_variant_field(extras, node_header),
        "request_path": get_variant_field(extras, target_header, "path"),
    }
    num_attackers = count_distinct(blank_as_null("client_ip")).alias("num_attackers")
    extracted = events.withColumns(group_cols).dropna("all", subset=list(group_cols))
    return extracted.groupBy(*group_cols).agg(
        count_events(), count_high_severity(), num_attackers
    )
