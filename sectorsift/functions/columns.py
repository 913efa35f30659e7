"""Column expressions for findings tables.

A finding is identified by `path`, `recursion_prefix`, `byte_offset` and `artifact_class`. The prefix lists
the offset and class of each enclosing container, outermost first, e.g. `512-ZIP-16-GZIP`. The prefix and
offset together form a *location*, e.g. `512-ZIP-16-GZIP-4`.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat_ws,
    explode_outer,
    expr,
    isnull,
    lit,
    lower,
    nullifzero,
    octet_length,
    replace,
    sequence,
    split,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

FINDING_KEY = ("path", "recursion_prefix", "byte_offset", "artifact_class")
FINDING_COLUMNS = (*FINDING_KEY, "artifact", "depth", "payload_size")

MD5 = "[0-9a-f]{32}"
# The possessive quantifier prevents a stack overflow in Java's regex engine on very long locations.
LOCATION_PATTERN = "(?:[0-9]{1,18}-G?ZIP-)*+[0-9]{1,18}"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_email() -> Column:
    """Return whether the finding is an email address."""
    return expr("artifact_class = 'email'")


def is_container() -> Column:
    """Return whether the finding is a zip or gzip stream, even if decompression failed."""
    return expr("artifact_class IN ('zip', 'gzip')")


def is_failed_container() -> Column:
    """Return whether a newly scanned finding is a container that failed to decompress."""
    return is_container() & isnull("payload_size")


def address() -> Column:
    """Return the lowercased email address, or null for non-email findings."""
    return when(is_email(), lower("artifact"))


def payload_md5() -> Column:
    """Return the payload's MD5, or null for failed containers and non-container findings."""
    return when(is_container() & full_match(col("artifact"), MD5), col("artifact"))


def extract_domain(email: Column | str) -> Column:
    """Extract the domain (the text after `@`) from an email address."""
    return substring_index(email, "@", -1)


def finding_location() -> Column:
    """Concatenate the finding's prefix and offset into a location string."""
    return expr("concat_ws('-', nullif(recursion_prefix, ''), byte_offset)")


def inner_prefix() -> Column:
    """Return the recursion prefix of findings inside this container."""
    return concat_ws("-", finding_location(), upper("artifact_class"))


def prefix_depth(prefix: Column | str = "recursion_prefix") -> Column:
    """Return a prefix's nesting depth by counting `Z`, which appears once in each container class."""
    return octet_length(prefix) - octet_length(replace(prefix, lit("Z")))


def explode_layers(prefix: Column | str = "recursion_prefix") -> Column:
    """Explode a prefix into one row per container, numbered from 1. An empty prefix yields one null row."""
    return explode_outer(sequence(lit(1), nullifzero(prefix_depth(prefix))))


def prefix_to_layer(prefix: Column | str = "recursion_prefix") -> Column:
    """The prefix up to the container in the column `layer`: `512-ZIP` for layer 1 of `512-ZIP-16-GZIP`."""
    return call_function("substring_index", prefix, lit("-"), col("layer") * 2)


def outermost_offset() -> Column:
    """Return the file or image offset of the outermost container, or of the finding itself if not nested."""
    return substring_index(finding_location(), "-", 1).cast("bigint")


def finding_sort_key() -> Column:
    """Return a sort key that orders findings by offset, with each container directly before its contents."""
    return split(finding_location(), "-G?ZIP-").cast("array<bigint>")


def normalize_term(text: Column | str) -> Column:
    """Normalize user input by trimming spaces and lowercasing ASCII letters only."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def escape_field(text: Column) -> Column:
    """Escape backslashes, tabs and newlines so the field stays on one line."""
    for char, escaped in (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n")):
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape_field(text: Column) -> Column:
    """Reverse `escape_field`, parsing left to right. Unrecognized escape sequences are left unchanged."""

    def unescape(segment: Column) -> Column:
        return replace(replace(segment, lit(r"\t"), lit("\t")), lit(r"\n"), lit("\n"))

    return when(
        text.contains("\\"), array_join(transform(split(text, r"\\\\"), unescape), "\\")
    ).otherwise(text)


def format_report_line() -> Column:
    """Format the finding as a tab-separated report line: path, location, class and artifact."""
    return concat_ws(
        "\t",
        escape_field(col("path")),
        finding_location(),
        "artifact_class",
        escape_field(col("artifact")),
    )
