"""Strict IPv4 and IPv6 parsing. Padded or malformed values and address lists parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    call_function,
    concat,
    concat_ws,
    lit,
    lpad,
    regexp_count,
    repeat,
    replace,
    shiftright,
    split,
    transform,
    translate,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

_HEXTET = "[0-9A-Fa-f]{1,4}"
_OPTIONAL_HEXTETS = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6_FULL = rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z"
_IPV6_COMPRESSED = rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z"


def is_ipv4(text: Column) -> Column:
    """Return true for four dot-separated octets from 0 to 255, without leading zeros."""
    return text.rlike(_IPV4)


def ipv4_number(text: Column) -> Column:
    """Convert an IPv4 address to its 32-bit integer value."""
    octets = split(text, r"\.").cast("array<bigint>")
    value = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return when(is_ipv4(text), value)


def format_ipv4(number: Column) -> Column:
    """Format a 32-bit integer in dotted-decimal notation."""
    octets = [shiftright(number, bits).bitwiseAND(255) for bits in (24, 16, 8, 0)]
    return when(number.isNotNull(), concat_ws(".", *octets))


def ipv4_num_addresses(prefix_length: Column | int) -> Column:
    """Return the number of addresses in a CIDR block with the given prefix length."""
    return call_function("shiftleft", lit(1).cast("bigint"), 32 - lit(prefix_length))


def ipv4_network(number: Column, prefix_length: Column | int) -> Column:
    """Return the network address for a numeric IPv4 address and prefix length."""
    return number.bitwiseAND(-ipv4_num_addresses(prefix_length))


def ipv6_full_form(text: Column) -> Column:
    """Expand IPv6 to eight groups of four lowercase hex digits, so equal addresses compare equal.

    Zone ids and embedded dotted IPv4 addresses are not supported.
    """
    num_groups = regexp_count(text, lit(_HEXTET))
    zeros = concat(repeat(lit(":0"), 8 - num_groups), lit(":"))
    expanded = when(text.rlike(_IPV6_FULL), text).when(
        text.rlike(_IPV6_COMPRESSED) & (num_groups < 8),
        btrim(replace(text, lit("::"), zeros), lit(":")),
    )
    groups = split(translate(expanded, "ABCDEF", "abcdef"), ":")
    return array_join(transform(groups, lambda group: lpad(group, 4, "0")), ":")
