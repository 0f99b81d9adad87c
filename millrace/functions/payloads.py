"""Serialize and parse message payloads as JSON objects or RFC 4180 CSV records."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    to_csv,
    to_json,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
RFC_4180 = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_FIELD = '"(?:[^"]++|"")*+"'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that a payload cannot spoof the end-of-input marker.
_END_SENTINEL = secrets.token_hex(6)


def select_json(
    df: DataFrame, payload_col: str, schema: StructType, *columns: str
) -> DataFrame:
    """Select from the columns of ``df``, the fields of a JSON payload, and ``well_formed``.

    Only the selected fields are parsed. A field of the wrong type becomes null without affecting
    the others. Unless the payload is exactly one UTF-8 JSON object, ``well_formed`` is false and
    all its fields are null.
    """
    pruned_schema = StructType([field for field in schema if field.name in columns])
    text = try_validate_utf8(col(payload_col).cast("string"))
    # from_json ignores anything after the first value, and "{}" looks the same as a parse error.
    # Wrapping the payload as the first of two map entries rejects trailing content and gives a
    # non-null value only for an object.
    wrapped_json = concat(lit('{"body":'), text, lit(',"' + _END_SENTINEL + '":{}}'))
    entries = from_json(
        wrapped_json, MapType(StringType(), pruned_schema), _STRICT_JSON
    )
    # Use a generator (explode) so the payload is parsed once. With a plain projection, every
    # filter on a field would be pushed down and parse the payload again.
    parsed_df = df.withColumn("_entries", explode(array(entries)))
    body = when(
        map_keys("_entries") == lit(["body", _END_SENTINEL]), col("_entries")["body"]
    )
    parsed_cols = {name: col("_body")[name] for name in pruned_schema.names}
    parsed_cols["well_formed"] = col("_body").isNotNull()
    return parsed_df.withColumn("_body", body).withColumns(parsed_cols).select(*columns)


def to_json_message(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving their order and omitting nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"})


def to_csv_message(*fields: Column | str) -> Column:
    """Serialize the fields as an RFC 4180 record, writing nulls as empty fields."""
    return to_csv(struct(*fields), RFC_4180)


def parse_csv_message(message: Column, schema: str) -> Column:
    """Parse an RFC 4180 record into a struct, reading empty fields as nulls."""
    return from_csv(message, schema, RFC_4180)


def split_csv_line(line: Column, num_fields: int, separator: str) -> Column:
    """Split a CSV line into its first ``num_fields`` fields plus any remainder, preserving quotes.

    A field with malformed quoting ends at the next separator.
    """
    if not separator or '"' in separator:
        raise ValueError("a separator can neither be empty nor hold a quote")
    field_pattern = lit(f"(?s)({_QUOTED_FIELD}|.*?){re.escape(separator)}")
    quote_aware_split = regexp_extract_all(concat(line, lit(separator)), field_pattern)
    simple_split = split(line, re.escape(separator), num_fields + 1)
    return when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def has_sound_quoting(raw_field: Column) -> Column:
    """Check whether a field has no quotes, or is fully quoted with all inner quotes doubled."""
    return ~raw_field.contains('"') | raw_field.rlike(rf"\A{_QUOTED_FIELD}\z")


def unquote_field(raw_field: Column) -> Column:
    """Unquote a field, returning null if it is empty or the raw text if its quoting is invalid."""
    unescaped = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    value = when(raw_field.startswith('"') & has_sound_quoting(raw_field), unescaped)
    return when(~raw_field.isin("", '""'), value.otherwise(raw_field))


def fingerprint(*fields: str) -> Column:
    """Hash the fields with SHA-256, distinguishing field boundaries and null from empty strings."""
    return unhex(sha2(to_json_message(*fields), 256))
