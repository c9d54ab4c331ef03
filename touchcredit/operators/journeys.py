"""Touchpoints to customer journeys.

A journey is every touch of one journey key (the user, by default) in touch
order: event time, then conversion flag, then resolved channel, NULL first in
each.  Its channels are the non-NULL resolved channels in that order, and it
converted when the last touch that carries a flag says 1.

Two shapes are offered.  ``user_journeys`` materialises the ordered arrays
(one row per user, which is what a journey table stores).  ``journey_summary``
gives first/last channel, flag, touch counts and times with ``min_by`` /
``max_by`` aggregates only: Spark combines those map-side, so a user holding a
large share of all touches costs no more than any other key, and every
aggregate report is built on it instead of on the arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import CONVERSION, NULL_STATE, START, resolve_channel

# Sort key of a touch inside its journey; NULL sorts first in each field.
ORDER_FIELDS = ("time", "conversion", "channel")
PATH_SEPARATOR = " > "
# From so many touches on, a journey is put together from pieces.
BUSY_TOUCHES = 250_000
# About so many touches are put in order by one task.
TASK_TOUCHES = 500_000
COUNT_GROUPS = 16_384


def resolved_touches(touchpoints: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """The columns journeys need, with the channel resolved (``interaction`` is pruned)."""
    return touchpoints.select(*keys, "time", F.col("conversion").cast("int").alias("conversion"),
                              resolve_channel("channel").alias("channel"))


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def visit_order(touchpoints: DataFrame) -> DataFrame:
    """Every touchpoint row with ``visit_order``: dense rank of ``time`` within ``uid``.

    Equal times share a rank, NULL time ranks first, NULL uids form one group.
    The rank is computed per (uid, hour of time) and offset by the number of
    distinct times in the user's earlier hours, so a user with a large share
    of all rows is ranked by many tasks; the offsets come from a window over
    one row per (uid, hour).
    """
    rows = touchpoints.select("uid", "time", "interaction", "channel",
                              F.col("conversion").cast("int").alias("conversion"),
                              F.date_trunc("hour", "time").alias("bucket"))
    w_in = Window.partitionBy("uid", "bucket").orderBy(F.col("time").asc_nulls_first())
    ranked = rows.withColumn("local_rank", F.dense_rank().over(w_in))
    per_bucket = rows.groupBy("uid", "bucket").agg(
        F.when(F.col("bucket").isNull(), F.lit(1)).otherwise(F.countDistinct("time")).alias("times"))
    w_b = (Window.partitionBy("uid").orderBy(F.col("bucket").asc_nulls_first())
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(F.col("uid").alias("o_uid"), F.col("bucket").alias("o_bucket"),
                                F.coalesce(F.sum("times").over(w_b), F.lit(0)).alias("offset"))
    joined = ranked.join(offsets, ranked["uid"].eqNullSafe(offsets["o_uid"])
                         & ranked["bucket"].eqNullSafe(offsets["o_bucket"]), "inner")
    return joined.select("uid", "time", "interaction", "channel", "conversion",
                         (F.col("offset") + F.col("local_rank")).cast("int").alias("visit_order"))


def terminal_state(conversion: Column) -> Column:
    return F.when(conversion == 1, F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE))


def render_path(channels: Column, conversion: Column) -> Column:
    """'Start > c1 > ... > cn > Conversion' (or '> Null' unless the flag is 1)."""
    states = F.concat(F.array(F.lit(START)), channels, F.array(terminal_state(conversion)))
    return F.array_join(states, PATH_SEPARATOR)


def user_journeys(touchpoints: DataFrame, keys: Sequence[str] = ("uid",),
                  resolved: bool = False, busy: int | None = BUSY_TOUCHES, ranges: int = 0) -> DataFrame:
    """One row per journey key with path, first/last channel, flag, visit ranks and channels.

    The rank window and the grouping share one hash partitioning on the key,
    so the plan has a single event-sized shuffle.  Keys with more than ``busy``
    touches are found by a count beforehand; their touches are ordered per hour,
    by many tasks, and only the finished pieces come together in one.  Without ``busy`` there are known to be none.

    With ``ranges`` the touches are dealt into so many ranges of the key, so journeys come out clustered and sorted by
    it without being moved; those of busy keys come apart from the others.
    """
    keys = list(keys)
    t = touchpoints if resolved else resolved_touches(touchpoints, keys)
    long, short = (None, t) if busy is None else busy_apart(t, keys, busy)
    if ranges:
        order = [F.col(k).asc_nulls_first() for k in keys]
        whole = _whole_journeys(short.repartitionByRange(ranges, *order), keys).sortWithinPartitions(*order)
    else:
        whole = _whole_journeys(short, keys)
    # The largest rows come first, so that no other task is left waiting for theirs.
    return whole if long is None else joined_pieces(journey_pieces(long, keys), keys).unionByName(whole)


def dealt(touches: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Touches in partitions that hold all of a key and about ``TASK_TOUCHES`` in all, however long the log is.

    Touches take up many times more memory while they are put in order than they do in a shuffle, so partitions that are
    merged up to a certain shuffled size can be too large for a task.  ``rows`` is how many touches there are, if known.
    """
    rows = touches.count() if rows is None else rows
    return touches.repartition(partitions_for(touches.sparkSession, rows), *keys)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions hold about ``TASK_TOUCHES`` of so many touches each, and keep all cores busy."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_TOUCHES))


def busy_apart(touches: DataFrame, keys: Sequence[str], most: int) -> tuple[DataFrame | None, DataFrame]:
    """The touches of keys with more than ``most`` of them, or None if there are none, and those of all other keys, ``dealt``."""
    long, rows = busy_keys(touches, keys, most), touches.count()
    if long is None:
        return None, dealt(touches, keys, rows)
    return _of_keys(touches, long, "left_semi"), dealt(_of_keys(touches, long, "left_anti"), keys, rows)


def busy_keys(touches: DataFrame, keys: Sequence[str], most: int) -> DataFrame | None:
    """The keys with more than ``most`` touches, or None if there are none.

    Touches are counted per group of keys first.  That shuffles only small counts, and single keys need to be counted
    in groups above the limit alone.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(COUNT_GROUPS))
    full = touches.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).collect()
    if not full:
        return None
    counts = touches.where(group.isin([r["group"] for r in full])).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = counts.where(F.col("n") > most).select(*keys)
    rows = found.collect()  # a key in ``most`` touches at most
    return touches.sparkSession.createDataFrame(rows, found.schema) if rows else None


def _of_keys(touches: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with a few keys, NULL matching NULL."""
    few = F.broadcast(wanted.select(*[F.col(c).alias(f"__k_{c}") for c in wanted.columns]))
    return touches.join(few, reduce(and_, [touches[c].eqNullSafe(few[f"__k_{c}"]) for c in wanted.columns]), how)


def _ordered(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the channels, visit ranks and last flag of its touches in order."""
    w = Window.partitionBy(*keys).orderBy(F.col("time").asc_nulls_first())
    ranked = t.withColumn("rank", F.dense_rank().over(w).cast("int"))
    grouped = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*ORDER_FIELDS, "rank"))).alias("touches"))
    channels = F.filter(F.transform("touches", lambda x: x["channel"]), lambda c: c.isNotNull())
    return grouped.select(
        *keys,
        channels.alias("channels"),
        _last_flag("touches").alias("conversion"),
        F.transform("touches", lambda x: x["rank"]).alias("visiting_order"))


def _last_flag(parts: str) -> Column:
    flags = F.filter(F.transform(parts, lambda x: x["conversion"]), lambda c: c.isNotNull())
    return F.try_element_at(flags, F.lit(-1))


def _whole_journeys(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _ordered(t, keys).select(
        *keys,
        render_path(F.col("channels"), F.col("conversion")).alias("path"),
        F.try_element_at("channels", F.lit(1)).alias("first_interaction"),
        F.try_element_at("channels", F.lit(-1)).alias("last_interaction"),
        "conversion", "visiting_order", "channels")


def journey_pieces(t: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """The ordered touches of journeys, a row per key and hour of time; touches without a time are the first piece."""
    return _ordered(t.withColumn("hour", F.date_trunc("hour", "time")), [*keys, "hour"])


def joined_pieces(pieces: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Journeys as in ``user_journeys``, put together from all their ``journey_pieces``."""
    text = F.when(F.size("channels") > 0, F.array_join("channels", PATH_SEPARATOR))
    piece = F.struct("hour", "conversion", text.alias("text"), "channels", "visiting_order")
    grouped = pieces.groupBy(*keys).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    # Ranks go on from the last one of the hour before.
    before = F.aggregate("pieces", F.array(F.lit(0)),
                         lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + F.element_at(x["visiting_order"], -1))))
    ranks = F.zip_with("pieces", F.slice(before, F.lit(1), F.size("pieces")),
                       lambda x, earlier: F.transform(x["visiting_order"], lambda r: r + earlier))
    joined = grouped.select(
        *keys,
        F.transform("pieces", lambda x: x["text"]).alias("texts"),
        _last_flag("pieces").alias("conversion"),
        F.flatten(ranks).alias("visiting_order"),
        F.flatten(F.transform("pieces", lambda x: x["channels"])).alias("channels"))
    return joined.select(
        *keys,
        render_path(F.col("texts"), F.col("conversion")).alias("path"),
        F.try_element_at("channels", F.lit(1)).alias("first_interaction"),
        F.try_element_at("channels", F.lit(-1)).alias("last_interaction"),
        "conversion", "visiting_order", "channels")


def journey_summary(touchpoints: DataFrame, keys: Sequence[str] = ("uid",),
                    resolved: bool = False) -> DataFrame:
    """Per journey key, without building arrays.

    Columns: first_interaction, last_interaction, conversion (as in
    ``user_journeys``), touches (rows), channel_touches (rows with a channel),
    first_time and last_time (non-NULL extremes), last_conversion_time
    (latest time among rows with flag 1).
    """
    keys = list(keys)
    t = touchpoints if resolved else resolved_touches(touchpoints, keys)
    key = order_key()
    has_channel = F.col("channel").isNotNull()
    has_flag = F.col("conversion").isNotNull()
    return t.groupBy(*keys).agg(
        F.min_by("channel", F.when(has_channel, key)).alias("first_interaction"),
        F.max_by("channel", F.when(has_channel, key)).alias("last_interaction"),
        F.max_by("conversion", F.when(has_flag, key)).alias("conversion"),
        F.count(F.lit(1)).alias("touches"),
        F.count("channel").alias("channel_touches"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max(F.when(F.col("conversion") == 1, F.col("time"))).alias("last_conversion_time"))


def visit_journeys(touchpoints: DataFrame, pause: str = "12 hours") -> DataFrame:
    """One row per visit: a user's touches up to a pause longer than ``pause``, with path and outcome of these alone.

    Touches without a time are left out; NULL uids are one user.  Visits are numbered from 1 per user in time order.
    A visit's touches are gathered, never a user's whole history.
    """
    # A session ends when nothing comes within the gap, so a pause of exactly ``pause`` has to lie within it.
    session = F.session_window("time", f"{pause} 1 microsecond")
    visits = (resolved_touches(touchpoints).where(F.col("time").isNotNull()).groupBy("uid", session)
              .agg(F.sort_array(F.collect_list(order_key())).alias("touches")))
    channels = F.filter(F.transform("touches", lambda x: x["channel"]), lambda c: c.isNotNull())
    flags = F.filter(F.transform("touches", lambda x: x["conversion"]), lambda c: c.isNotNull())
    shaped = visits.select("uid", F.col("session_window.start").alias("start_time"), F.try_element_at("touches", F.lit(-1))["time"].alias("end_time"),
                           F.size("touches").cast("long").alias("touches"), channels.alias("channels"),
                           F.try_element_at(flags, F.lit(-1)).alias("conversion"))
    return shaped.select(
        "uid", F.row_number().over(Window.partitionBy("uid").orderBy("start_time")).cast("long").alias("visit"), "start_time", "end_time",
        "touches", render_path(F.col("channels"), F.col("conversion")).alias("path"),
        F.try_element_at("channels", F.lit(1)).alias("first_interaction"),
        F.try_element_at("channels", F.lit(-1)).alias("last_interaction"), "conversion")
