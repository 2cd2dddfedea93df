"""Helpers for storing a CSV record's extra columns as a single typed VARIANT value.

Firewall versions add columns, so no fixed schema covers them all. A VARIANT handles this schema
drift by preserving each record's fields and types, and queries extract the fields they need.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    split_part,
    struct,
    substring_index,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Numbers with a leading zero, a plus sign or too many digits are treated as codes and stay strings.
_NUMBER = r"\A-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?\z"
_BOOLEAN_LITERALS = ("True", "true", "False", "false")
_JSON = r"(?s)\A(?:\{.*\}|\[.*\])\z"
_REQUEST_TARGET = r"\A/\S*\z"


def parse_extras(extras: Column) -> Column:
    """Build a VARIANT object that maps each entry's header to its ``typed_cell`` value."""
    cells = transform(extras["cell"], typed_cell)
    return to_variant_object(map_from_arrays(extras["header"], cells))


def typed_cell(text: Column) -> Column:
    """Parse a cell as a VARIANT number, boolean, JSON object or array, falling back to a string.

    Blank cells become null. A request target such as ``/find?q=1`` becomes an object with ``path``,
    ``query`` and ``parameters``, without URL decoding. A repeated parameter keeps its last value.
    """
    parsed = (
        when(text.rlike(_NUMBER), try_parse_json(text))
        .when(text.isin(*_BOOLEAN_LITERALS), try_parse_json(lower(text)))
        .when(text.rlike(_JSON), _parse_json_strict(text))
        .when(text.rlike(_REQUEST_TARGET), _parse_request_target(text))
    )
    return when(text != "", coalesce(parsed, text.cast("variant")))


def get_variant_field(variant: Column, *names: str, as_type: str = "string") -> Column:
    """Return the nested field at ``names``, or null if missing or not castable to ``as_type``."""
    path = "".join(f'["{name}"]' if "'" in name else f"['{name}']" for name in names)
    return try_variant_get(variant, f"${path}", as_type)


def variant_to_map(variant: Column) -> Column:
    """Convert a VARIANT object to a map of VARIANT values, returning null for non-objects."""
    return try_variant_get(variant, "$", "map<string, variant>")


def get_variant_type(variant: Column) -> Column:
    """Return the type name: null, boolean, integer, decimal, string, array or object."""
    type_name = lower(regexp_extract(schema_of_variant(variant), r"\A[A-Z]+", 0))
    return (
        when(type_name.isNull() | (type_name == "void"), "null")
        .when(type_name == "bigint", "integer")
        .when(type_name == "double", "decimal")
        .otherwise(type_name)
    )


def _parse_json_strict(text: Column) -> Column:
    """Parse JSON, returning null if there is trailing content.

    Spark stops reading after the first value, so the text is wrapped in an array with a sentinel
    to check that all of it was consumed.
    """
    sentinel = sha2(text, 256)
    wrapped = try_parse_json(format_string('[%s,"%s"]', text, sentinel))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == sentinel
    return when(is_single_value, try_parse_json(text))


def _parse_request_target(text: Column) -> Column:
    """Parse a request target into its path, query string and parameters.

    The query string is bound to a lambda variable so Spark does not re-extract it per parameter.
    """
    query_array = array(regexp_extract(text, r"(?s)\?(.*)", 1))
    path = substring_index(text, "?", 1)
    return get(
        transform(query_array, lambda query: _build_target_variant(path, query)), 0
    )


def _build_target_variant(path: Column, query: Column) -> Column:
    prefixed_query = concat(lit("&"), query)

    def get_last_entry(name: Column) -> Column:
        remainder = split_part(
            prefixed_query, concat(lit("&"), name, lit("=")), lit(-1)
        )
        return struct(
            name.alias("name"), substring_index(remainder, "&", 1).alias("value")
        )

    param_names = array_distinct(
        regexp_extract_all(prefixed_query, lit("&([^&=]*+)="), 1)
    )
    return to_variant_object(
        struct(
            path.alias("path"),
            query.alias("query"),
            map_from_entries(transform(param_names, get_last_entry)).alias(
                "parameters"
            ),
        )
    )
