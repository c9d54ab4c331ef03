"""Parsing one CSV text line into fields with Spark's regex functions.

Fields are split on commas outside double quotes; a quoted section loses its
quotes and a doubled quote inside it becomes one quote.  An unterminated
quote runs to the end of the line.  Possessive quantifiers keep the Java
regex engine from backtracking (or recursing deeply) on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match after a leading comma: unquoted runs, or quoted
# sections where "" stands for a quote and the closing quote may be missing.
FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|$))*+)'
QUOTED_SECTION = r'"((?:[^"]++|"")*+)(?:"|$)'

HEADER = "uid,time,interaction,channel,conversion"
BYTE_ORDER_MARK = "﻿"

# Event times as landed: 'yyyy-MM-dd HH:mm:ss', a 'T' allowed for the space,
# up to six fraction digits and a trailing 'Z'; always UTC.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?$"
INT_PATTERN = r"^[+-]?\d+$"


def drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def drop_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def is_blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"^[ \t\r\n]*$"))


def is_header(line: Column) -> Column:
    return F.lower(line) == HEADER


def raw_fields(line: Column) -> Column:
    """The line's fields, still quoted, as array<string> (at least one field)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove quoting: sections lose their quotes, doubled quotes become one."""
    return F.regexp_replace(F.regexp_replace(field, QUOTED_SECTION, "$1"), '""', '"')


def split_fields(line: Column) -> Column:
    """The line's unquoted fields as array<string>."""
    return F.transform(raw_fields(line), unquote)


def parse_time(text: Column) -> Column:
    """UTC instant of a landed time text, or NULL if not a valid calendar time in the accepted forms."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i)

    ok = text.isNotNull() & F.regexp_like(text, F.lit(TIME_PATTERN))
    seconds = F.concat(part(6), part(7)).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                              part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"))
    return F.when(ok & (part(6).cast("int") < 60), ts)


def parse_int(text: Column) -> Column:
    """The integer of an optional sign followed by digits that fits an int, else NULL."""
    return F.when(F.regexp_like(text, F.lit(INT_PATTERN)), text.try_cast("int"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
