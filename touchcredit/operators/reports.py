"""Reports over touchpoints and journeys: conversion rates, trends, data quality.

All of them are grouped aggregates that Spark combines map-side before the
shuffle; none builds per-user arrays except the path reports, which group
journeys by their channel sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.channels import RESERVED_STATES, resolve_channel, strip_space
from touchcredit.functions.rounding import half_up_integer_ratio, half_up_ratio, hundredths
from touchcredit.operators.journeys import order_key, resolved_touches
from touchcredit.operators.touch import FIRST_TOUCH

CONVERSION_LABEL = "Conversion"
IMPRESSION_LABEL = "Impression"
TOUCH_COLUMNS = ("uid", "time", "interaction", "channel", "conversion")


def base_conversion_rate(summary: DataFrame) -> DataFrame:
    """Journeys that converted (flag 1) versus not, with their percent of all journeys."""
    label = F.when(F.col("conversion") == 1, F.lit(CONVERSION_LABEL)).otherwise(F.lit(IMPRESSION_LABEL))
    counts = summary.groupBy(label.alias("interaction_type")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("interaction_type", "count",
                         half_up_ratio("count", total, digits=2, scale=100).alias("percent"))


def conversions_by_date(touchpoints: DataFrame) -> DataFrame:
    """Conversion events (rows with flag 1) per UTC date; empty days absent."""
    return (touchpoints.where((F.col("conversion") == 1) & F.col("time").isNotNull())
            .groupBy(F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("date", F.lit(CONVERSION_LABEL).alias("interaction_type"), "count"))


def attributed_conversions(shares: DataFrame, summary: DataFrame) -> DataFrame:
    """Share (2 decimals) x converting journeys, rounded half-up to a whole number, as a double."""
    return _conversions_of(shares, summary.where(F.col("conversion") == 1).agg(F.count(F.lit(1)).alias("converting")))


def attributed_from_credits(shares: DataFrame, credits: DataFrame) -> DataFrame:
    """The same from ``credits``, where every converting journey has one first touch, if only a NULL one."""
    first = credits.where(F.col("attribution_model") == FIRST_TOUCH)
    return _conversions_of(shares, first.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("converting")))


def _conversions_of(shares: DataFrame, total: DataFrame) -> DataFrame:
    """``total`` is a one-row aggregate, attached by a window-free broadcast join of size one."""
    conv = half_up_integer_ratio(hundredths("attribution_percent") * F.col("converting"), F.lit(100))
    return (shares.join(F.broadcast(total), how="cross")
            .select("attribution_model", "channel", conv.cast("double").alias("conversions_attributed")))


def touch_dedup(touchpoints: DataFrame) -> DataFrame:
    """One row per distinct touchpoint row (NULL equal to NULL) with its number of copies."""
    return touchpoints.groupBy(*TOUCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def touch_quality_report(touchpoints: DataFrame) -> DataFrame:
    """Failing-row counts for ten data-quality checks, in one pass plus one distinct count."""
    trimmed = strip_space("channel")
    checks = [
        ("null_uid", F.col("uid").isNull()),
        ("null_time", F.col("time").isNull()),
        ("null_channel", F.col("channel").isNull()),
        ("blank_channel", trimmed == ""),
        ("reserved_channel", trimmed.isin(*RESERVED_STATES)),
        ("untrimmed_channel", (trimmed != "") & (trimmed != F.col("channel"))),
        ("null_conversion", F.col("conversion").isNull()),
        ("bad_conversion", F.col("conversion").isNotNull() & ~F.col("conversion").isin(0, 1)),
    ]
    counts = touchpoints.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks],
                             F.count(F.lit(1)).alias("total_rows"))
    distinct = touchpoints.select(*TOUCH_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = counts.join(F.broadcast(distinct), how="cross")
    names = [n for n, _ in checks]
    stacked = F.explode(F.array(
        *[F.struct(F.lit(n).alias("check"), F.col(n).alias("failing")) for n in names],
        F.struct(F.lit("repeated_row").alias("check"),
                 (F.col("total_rows") - F.col("distinct_rows")).alias("failing")),
        F.struct(F.lit("total_rows").alias("check"), F.col("total_rows").alias("failing"))))
    return both.select(stacked.alias("c")).select("c.check", F.col("c.failing").cast("long").alias("failing"))


def channel_name_variants(touchpoints: DataFrame) -> DataFrame:
    """Each distinct raw channel spelling, what it resolves to, its lower-case fold and touches."""
    counts = (touchpoints.where(F.col("channel").isNotNull())
              .groupBy(F.col("channel").alias("raw_channel"))
              .agg(F.count(F.lit(1)).alias("touches")))
    resolved = resolve_channel("raw_channel")
    return counts.select("raw_channel", resolved.alias("channel"), F.lower(resolved).alias("folded"),
                         "touches")


def channel_touch_summary(touchpoints: DataFrame) -> DataFrame:
    """Per resolved channel (NULL its own row): touches, distinct users, conversion events."""
    t = touchpoints.select("uid", "conversion", resolve_channel("channel").alias("channel"))
    return t.groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.countDistinct("uid").alias("users"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("conversions"))


def daily_touches_by_channel(touchpoints: DataFrame) -> DataFrame:
    """Touches and conversion events per (UTC date, resolved channel)."""
    t = touchpoints.where(F.col("time").isNotNull())
    return t.groupBy(F.to_date("time").alias("date"), resolve_channel("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("touches"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("conversions"))


def long_journey_users(touchpoints: DataFrame, threshold: int = 200) -> DataFrame:
    """Users with at least ``threshold`` touch rows (automated traffic and other outliers)."""
    t = touchpoints.where(F.col("uid").isNotNull())
    return (t.groupBy("uid").agg(
        F.count(F.lit(1)).alias("touches"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("conversions"),
        F.countDistinct(resolve_channel("channel")).alias("distinct_channels"))
        .where(F.col("touches") >= threshold))


def approx_distinct_users_by_channel_day(touchpoints: DataFrame, registers: int = 14) -> DataFrame:
    """Estimated number of distinct users per (UTC date, resolved channel), within about 1%.

    Each group keeps a HyperLogLog sketch of at most 2^registers registers, however many users it
    sees; a small group's sketch is small and close to exact.
    """
    t = touchpoints.where(F.col("time").isNotNull() & F.col("uid").isNotNull())
    return t.groupBy(F.to_date("time").alias("date"), resolve_channel("channel").alias("channel")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", registers)).cast("double").alias("users"))


def approx_journey_length_quantiles(summary: DataFrame,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of touches per journey, plus the exact maximum."""
    agg = summary.agg(F.percentile_approx("touches", list(quantiles), accuracy).alias("qs"),
                      F.max("touches").alias("max_touches"))
    return agg.select(F.posexplode("qs").alias("i", "touches"), "max_touches").select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("touches").cast("double").alias("touches"),
        F.col("max_touches").cast("long").alias("max_touches"))


def journey_length_histogram(summary: DataFrame) -> DataFrame:
    """Journeys (and converting journeys) per number of touches."""
    return summary.groupBy(F.col("touches").cast("long").alias("touches")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("converting"))


def conversion_rate_by_first_channel(summary: DataFrame) -> DataFrame:
    """Journeys, conversions and unrounded conversion rate per first channel (NULL its own row)."""
    g = summary.groupBy(F.col("first_interaction").alias("channel")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("conversions"))
    return g.withColumn("conversion_rate", (F.col("conversions") / F.col("journeys")).cast("double"))


def time_to_conversion(summary: DataFrame) -> DataFrame:
    """Per converting user: first channel, first touch time, last conversion time, seconds between."""
    conv = summary.where((F.col("conversion") == 1) & F.col("uid").isNotNull())
    seconds = F.col("last_conversion_time").cast("long") - F.col("first_time").cast("long")
    return conv.select("uid", F.col("first_interaction").alias("first_channel"), "first_time",
                       F.col("last_conversion_time").alias("conversion_time"), seconds.alias("seconds"))


def post_conversion_touches(touchpoints: DataFrame, summary: DataFrame) -> DataFrame:
    """Users with a touch after a conversion, and how many touches followed the last one.

    A user who converts twice and then stops has a touch, the second conversion, after the first.
    Touches are ordered as in journeys; exact copies of the last conversion do not follow it.  The
    order is looked at within each (user, hour), so a user with a large share of all touches is
    spread over many tasks; users are then put together from one row per hour.
    """
    hour = F.coalesce(F.date_trunc("hour", "time"), F.lit("0001-01-01").cast("timestamp"))
    t = resolved_touches(touchpoints).where(F.col("uid").isNotNull()).withColumn("hour", hour)
    key = order_key()
    converted = F.col("conversion") == 1
    last = F.max(F.when(converted, key)).over(Window.partitionBy("uid", "hour"))
    hours = (t.withColumn("after", F.coalesce(key > last, F.lit(False))).groupBy("uid", "hour").agg(
        F.count("*").alias("touches"), F.count(F.when(converted, 1)).alias("conversions"),
        F.count(F.when(F.col("after"), 1)).alias("after")))
    # Hours after the last one with a conversion count in full.
    later = F.sum("conversions").over(Window.partitionBy("uid").orderBy(F.col("hour").desc()))
    follows = (F.when(later == 0, F.col("touches"))
               .when(later == F.col("conversions"), F.col("after")).otherwise(0))
    users = hours.select("uid", "conversions", follows.alias("follows")).groupBy("uid").agg(
        F.sum("conversions").alias("conversion_touches"), F.sum("follows").alias("touches_after"))
    flags = summary.select("uid", F.col("conversion").alias("journey_conversion"))
    kept = ((F.col("touches_after") > 0) & (F.col("conversion_touches") > 0)) | (F.col("conversion_touches") > 1)
    return (users.where(kept).join(flags, "uid", "left")
            .select("uid", "conversion_touches", "touches_after", "journey_conversion"))


def journey_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that compares journeys before and after a merge of the same users.

    inserted and updated: users without and with a journey before.  newly_converting and no_longer_converting: those
    whose outcome changed; a user with several rows before converted if any of them did.
    """
    converts = F.coalesce(F.col("conversion") == 1, F.lit(False)).alias("converts")
    sides = (before.select("uid", F.lit(True).alias("old"), converts)
             .unionByName(after.select("uid", F.lit(False).alias("old"), converts)))
    users = sides.groupBy("uid").agg(F.bool_or("old").alias("held"), F.bool_or(F.col("old") & F.col("converts")).alias("was"),
                                     F.bool_or(~F.col("old") & F.col("converts")).alias("now"))
    return users.agg(F.count_if(~F.col("held")).alias("inserted"), F.count_if("held").alias("updated"),
                     F.count_if(F.col("now") & ~F.col("was")).alias("newly_converting"),
                     F.count_if(F.col("was") & ~F.col("now")).alias("no_longer_converting"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column its type, the table's rows, NULLs and distinct values; maps have no distinct values.

    Values are grouped column by column, so each scan reads one column and equal values are combined before the shuffle.
    """
    found = []
    for table, rows in tables.items():
        for position, column in enumerate(rows.schema, 1):
            value = F.col(f"`{column.name}`").alias("value")
            if isinstance(column.dataType, T.MapType):
                counts, distinct = rows.select(value.isNull().alias("value")).groupBy("value"), F.lit(None)
                missing = F.col("value")
            else:
                counts, distinct = rows.select(value).groupBy("value"), F.count("value")
                missing = F.col("value").isNull()
            found.append(counts.agg(F.count("*").alias("n")).agg(
                F.lit(table).alias("table_name"), F.lit(column.name).alias("column_name"), F.lit(position).alias("position"),
                F.lit(column.dataType.simpleString()).alias("data_type"), F.coalesce(F.sum("n"), F.lit(0)).alias("num_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("nulls"), distinct.cast("long").alias("distinct_values")))
    return reduce(DataFrame.unionByName, found)
