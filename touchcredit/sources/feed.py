"""Landed touchpoint CSV files, one row per text line, to typed touches.

The feed arrives as (file_name, arrived_at, line_no, line).  Parsing is a
projection per line, so it scales with the number of lines and never needs
a file in one task.  Three readings are offered:

* ``csv_raw_read``: the preview read (first line of each file taken as the
  header, every field as text, by position);
* ``csv_typed_read``: the same rows with the declared types, bad values NULL;
* ``classify_lines``: the validating ingest, marking each line skipped,
  accepted or rejected with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.csvline import (
    drop_byte_order_mark, drop_trailing_cr, empty_to_null, is_blank, is_header, parse_int, parse_time,
    split_fields,
)
from touchcredit.functions.channels import strip_space

FIELDS = ("uid", "time", "interaction", "channel", "conversion")

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"
# Validation checks in the order they are applied; a rejected line carries the first that fails.
REASONS = ("field_count", "missing_uid", "bad_time", "bad_conversion")


def _by_position(fields_col: str) -> list:
    return [empty_to_null(F.try_element_at(F.col(fields_col), F.lit(i + 1))).alias(name)
            for i, name in enumerate(FIELDS)]


def csv_raw_read(feed: DataFrame) -> DataFrame:
    """Preview rows: header line skipped, blank lines skipped, five text fields by position."""
    lines = feed.select("file_name", "line_no", drop_trailing_cr(F.col("line")).alias("line"))
    body = lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
    return body.select("file_name", "line_no", split_fields(F.col("line")).alias("f")) \
        .select("file_name", "line_no", *_by_position("f"))


def csv_typed_read(feed: DataFrame) -> DataFrame:
    """The preview rows with the declared schema; unparseable values become NULL."""
    raw = csv_raw_read(feed)
    return raw.select("file_name", "line_no", "uid", parse_time(F.col("time")).alias("time"),
                      "interaction", "channel", parse_int(F.col("conversion")).alias("conversion"))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with ``status``, ``reason`` and, when accepted, its typed touch.

    Columns: file_name, arrived_at, line_no, line (original text), status,
    reason, uid, time, interaction, channel, conversion.
    """
    clean = drop_byte_order_mark(drop_trailing_cr(F.col("line")))
    base = feed.select("file_name", "arrived_at", "line_no", "line", clean.alias("clean"))
    parsed = once(base, f=split_fields(F.col("clean")))

    def f(i: int):
        return F.try_element_at("f", F.lit(i))

    timed = once(parsed, time=parse_time(f(2)), flag=strip_space(f(5)),
                 skipped=is_blank(F.col("clean")) | is_header(F.col("clean")))
    reason = (F.when(F.size("f") != 5, "field_count")
              .when(f(1) == "", "missing_uid")
              .when(F.col("time").isNull(), "bad_time")
              .when((f(5) != "") & ~F.col("flag").isin("0", "1"), "bad_conversion"))
    status = F.when(F.col("skipped"), SKIPPED).when(reason.isNull(), ACCEPTED).otherwise(REJECTED)
    accepted = status == ACCEPTED
    return timed.select(
        "file_name", "arrived_at", "line_no", "line", status.alias("status"),
        F.when(~F.col("skipped"), reason).alias("reason"),
        F.when(accepted, empty_to_null(f(1))).alias("uid"),
        F.when(accepted, F.col("time")).alias("time"),
        F.when(accepted, empty_to_null(f(3))).alias("interaction"),
        F.when(accepted, empty_to_null(f(4))).alias("channel"),
        F.when(accepted & (f(5) != ""), F.col("flag").cast("int")).alias("conversion"))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later steps and filters use them.

    The optimiser copies a projected expression into everything that refers to it; it does not look
    into a generator, here one that makes a single row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def accepted_touches(classified: DataFrame) -> DataFrame:
    """Accepted lines as touches with their origin (file_name, line_no)."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *FIELDS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first failing check."""
    return classified.where(F.col("status") == REJECTED).select("file_name", "line_no", "line", "reason")


def late_arrival_report(classified: DataFrame, lateness_seconds: int = 86400) -> DataFrame:
    """Per landed file: accepted touches, how many were over a day late, and the worst lateness."""
    accepted = F.col("status") == ACCEPTED
    micros = F.unix_micros("arrived_at") - F.unix_micros("time")
    lateness = F.floor(micros / 1_000_000).cast("long")
    return classified.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(accepted & (micros > lateness_seconds * 1_000_000), 1)).alias("late"),
        F.max(F.when(accepted, lateness)).alias("max_lateness_seconds"))
