"""User-agent normalization and tokenization for matching across versions and builds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)


def agent_family(agent: Column) -> Column:
    """Replace each run of ASCII digits with ``#``, e.g. ``scan/10.2`` becomes ``scan/#.#``."""
    return regexp_replace(agent, "[0-9]+", "#")


def _extract_lowercase_matches(agent: Column, pattern: str) -> Column:
    # Match before lowercasing, which turns a few non-ASCII letters into ASCII ones.
    matches = regexp_extract_all(agent, lit(pattern), 0)
    return array_distinct(transform(matches, lambda match: lower(match)))


def agent_tokens(agent: Column) -> Column:
    """Extract distinct lowercase ASCII alphanumeric tokens."""
    return _extract_lowercase_matches(agent, "[A-Za-z0-9]+")


def agent_words(agent: Column) -> Column:
    """Extract distinct lowercase words in any script, excluding versions and build ids."""
    return _extract_lowercase_matches(agent, r"(?<![\p{L}\d])\p{L}++(?!\d)")
