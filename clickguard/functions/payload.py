"""Expressions that turn raw message text into click fields.

Producers double-encode the click object: the JSON object is serialized and
then written again as a JSON string.  Two decoders are offered.

* The lenient decoder deletes every backslash and keeps what lies between a
  leading double quote and the last double quote of the first line.  It
  accepts the common malformed shape whose final quote is itself escaped, but
  it corrupts JSON escapes and yields nothing for a plain (not re-quoted)
  object.
* The strict decoder follows JSON: it parses the text, parses a string's
  content once more, and uses an object as it is.  Escapes such as ``\\u00e9``
  decode correctly; invalid text yields nulls.

Both stay inside Spark's JVM expressions, so they are code-generated and run
at scan speed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.schemas import WIRE_SCHEMA

# A leading double quote, then the longest run up to the last double quote
# on the first line (Java's '.' stops at line terminators).
_QUOTED = r'^"(.+)"'

# The wire schema with the time as the whole number that producers send.
_WHOLE_SECONDS = T.ArrayType(
    T.StructType([T.StructField(f.name, T.LongType() if f.name == "event_time" else f.dataType) for f in WIRE_SCHEMA.fields])
)
# The same with the time as it stands, be it a number or a string.
_TEXT_TIMES = T.ArrayType(
    T.StructType([T.StructField(f.name, T.StringType() if f.name == "event_time" else f.dataType) for f in WIRE_SCHEMA.fields])
)
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Timestamps count microseconds in 64 bits.
_MOST_SECONDS = (2**63 - 1) // 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_payload(text: Column | str) -> Column:
    """Unwrap a re-quoted payload: drop backslashes, keep the quoted part.

    Text that does not start with a double quote gives the empty string;
    null stays null.
    """
    return F.regexp_extract(F.translate(_col(text), "\\", ""), _QUOTED, 1)


def parse_click(payload: Column | str) -> Column:
    """Parse payload text against the wire schema.

    Missing fields are null and extra fields ignored.  ``event_time`` must be
    a JSON integer of epoch seconds; a quoted, fractional, null or
    unrepresentable time is null while the other fields stay.  Text that is
    not exactly one JSON object gives nulls.
    """
    return _one_click(payload, _WHOLE_SECONDS, lambda time: time)


def _one_click(payload: Column | str, schema: T.ArrayType, whole_seconds: Callable[[Column], Column]) -> Column:
    """The wire struct of text that is one JSON object, else null."""
    # A parser stops after the first value.  Between brackets and before a mark,
    # text of one object gives a list of that object and the mark.  The mark is
    # the text's checksum, which text that closes the list itself doesn't hold.
    text = _col(payload)
    mark = F.crc32(text.cast("binary"))
    listed = F.concat(F.lit("["), text, F.lit(',{"event_time":'), mark.cast("string"), F.lit("}]"))
    found = F.from_json(listed, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The lambda binds the list, so that each payload is parsed once.
    return F.transform(F.array(found), lambda x: _only_click(x, mark, whole_seconds)).getItem(0)


def _only_click(found: Column, mark: Column, whole_seconds: Callable[[Column], Column]) -> Column:
    click = found.getItem(0)
    seconds = whole_seconds(click.getField("event_time"))
    time = F.when(seconds.between(-_MOST_SECONDS, _MOST_SECONDS), F.timestamp_seconds(seconds))
    fields = [(time if f.name == "event_time" else click.getField(f.name)).alias(f.name) for f in WIRE_SCHEMA.fields]
    return F.when((F.size(found) == 2) & (found.getItem(1).getField("event_time").cast("long") == mark) & click.isNotNull(), F.struct(*fields))


def strict_click(text: Column | str) -> Column:
    """Decode a payload by JSON rules, quoted or plain.

    A JSON string is parsed once more; a JSON object is used directly;
    anything else (invalid JSON, numbers, arrays, null) gives nulls.
    """
    return parse_click(_strict_payload(text))


def _strict_payload(text: Column | str) -> Column:
    variant = F.try_parse_json(_col(text))
    kind = F.schema_of_variant(variant)
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(variant, "$", "string"))
        .when(kind.startswith("OBJECT"), _col(text))
    )


def repaired_click(text: Column | str) -> Column:
    """The click of text that either decoder finds an object in, the strict one first.

    Unlike the decoders, this also reads a time that is fractional, written with
    an exponent, or a string that is exactly a JSON number; it is rounded down
    to a whole second.  Text without an object gives null.
    """
    strict, lenient = (_one_click(payload(text), _TEXT_TIMES, _floored_seconds) for payload in (_strict_payload, lenient_payload))
    return F.coalesce(strict, lenient)


def _floored_seconds(time: Column) -> Column:
    # More decimals than fit would be rounded, perhaps up to the next second.
    digits = F.regexp_replace(time, r"(\.[0-9]{18})[0-9]+", "$1")
    seconds = F.floor(F.when(time.rlike(_JSON_NUMBER), digits).try_cast("decimal(38,18)"))
    return seconds.try_cast("long")


def explode_click(parsed: Column | str) -> Column:
    """Generator spreading a parsed wire struct into ``url, ip, event_time, type``.

    Exactly one row per input row, all nulls for a null struct.  Going
    through a one-element generator keeps Spark from splitting the parse
    into one ``from_json`` per field, so each payload is parsed once.
    """
    return F.inline(F.array(_col(parsed)))


def wire_to_event_columns(parsed: Column | str) -> list[Column]:
    """Flatten a parsed wire struct into the event columns, renaming ``type``."""
    p = _col(parsed)
    return [
        p.getField("url").alias("url"),
        p.getField("ip").alias("ip"),
        p.getField("event_time").alias("event_time"),
        p.getField("type").alias("event_type"),
    ]


def clean_key(key_text: Column | str) -> Column:
    """Delete every backslash and double quote from a message key."""
    return F.translate(_col(key_text), '\\"', "")
