"""Channel credit from counts: exact shares, lookback windows, folded names, standard errors, fractions.

Single-touch models need how many converting journeys each channel opened or closed (``credits``:
attribution_model, channel, n), the Markov model how often each hop occurs (``hops``: start_state,
end_state, cnt).  Both are small however long the log is, so variants of the models are worked out
from these counts and not from the touches again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import CONVERSION, NULL_STATE, START, resolve_channel
from touchcredit.functions.rounding import half_up_ratio
from touchcredit.operators import markov as M
from touchcredit.operators.journeys import BUSY_TOUCHES, ORDER_FIELDS, busy_apart, order_key, resolved_touches
from touchcredit.operators.touch import FIRST_TOUCH, LAST_TOUCH, MARKOV_CHAIN, stack_models

DAY = 24 * 60 * 60 * 1_000_000  # microseconds
PARTS = 16


def single_touch_credits(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Converting journeys per (by..., attribution_model, channel); journeys without a channel have a NULL one."""
    models = F.array(*[F.struct(F.lit(model).alias("attribution_model"), F.col(column).alias("channel"))
                       for model, column in ((FIRST_TOUCH, "first_interaction"), (LAST_TOUCH, "last_interaction"))])
    return (summary.where(F.col("conversion") == 1).select(*by, F.inline(models))
            .groupBy(*by, "attribution_model", "channel").agg(F.count(F.lit(1)).alias("n")))


def _with_total(credits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy(*by, "attribution_model"))
    return credits.withColumn("total", total).where(F.col("channel").isNotNull())


def rounded_shares(credits: DataFrame, hops: DataFrame, method: str = M.DEPTH_FIRST) -> DataFrame:
    """First-touch, last-touch and Markov shares, rounded half-up to 2 decimals."""
    single = _with_total(credits).withColumn("attribution_percent", half_up_ratio("n", "total"))
    return stack_models(single, markov_from_hops(hops, method))


def markov_from_hops(hops: DataFrame, method: str = M.DEPTH_FIRST) -> DataFrame:
    """Markov shares (attribution_model, channel, attribution_percent) from hop counts."""
    shares = M.markov_shares(M.removal_effects(M.conversion_probability(M.transition_matrix(hops), method)))
    return shares.select("attribution_model", "channel", "attribution_percent")


def exact_shares(credits: DataFrame, hops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same shares with no rounding at any step: (by..., attribution_model, channel, share).

    Markov shares are NULL where the removal effects are unknown or sum to zero.
    """
    by = list(by)
    single = _with_total(credits, by).select(*by, "attribution_model", "channel", (F.col("n") / F.col("total")).alias("share"))
    graph = Window.partitionBy(*by)
    full = F.max(F.when(F.col("removed_channel").isNull(), F.col("probability"))).over(graph)
    effects = (M.conversion_probability(M.transition_matrix(hops, by), by=by)
               .withColumn("effect", F.when(full != 0, (full - F.col("probability")) / full))
               .where(F.col("removed_channel").isNotNull()))
    total = F.sum("effect").over(graph)
    markov = effects.select(*by, F.lit(MARKOV_CHAIN).alias("attribution_model"), F.col("removed_channel").alias("channel"),
                            F.when(total != 0, F.col("effect") / total).alias("share"))
    return single.unionByName(markov)


def window_hops(touchpoints: DataFrame, days: int = 30, busy: int = BUSY_TOUCHES) -> DataFrame:
    """Hop counts over journeys that look back ``days`` from each conversion: (start_state, end_state, converting, cnt).

    Every conversion ends a journey of its own; a user without any has one journey that ends with
    the last touch.  Journeys overlap, but are never laid out.  A touch opens or passes on as many
    journeys as end at or after it and within the window, which is a difference of two running counts.

    Touches are shuffled once, to the others of their user.  Those of users with more than ``busy`` are counted by the
    hour instead, by many tasks.
    """
    long, short = busy_apart(resolved_touches(touchpoints).where(F.col("time").isNotNull()), ["uid"], busy)
    found = _window_hops_in_order(short, days * DAY)
    if long is not None:
        found = found.unionByName(_window_hops_by_hour(long, days * DAY))
    return found.groupBy("start_state", "end_state", "converting").agg(F.sum("cnt").alias("cnt"))


def _window_hops_in_order(touches: DataFrame, back: int) -> DataFrame:
    """Hops with counts, from touches with a time that are put in order by one task per user."""
    user, first, known = Window.partitionBy("uid"), Window.unboundedPreceding, F.col("channel").isNotNull()
    order = user.orderBy("at", F.col("conversion").asc_nulls_first(), F.col("channel").asc_nulls_first())
    before, touch = order.rowsBetween(first, -1), F.struct("at", "channel", "reached")
    won = F.coalesce(F.col("conversion") == 1, F.lit(False)).cast("long")
    counted = (touches.select("uid", F.unix_micros("time").alias("at"), "conversion", "channel", won.alias("won"))
               .withColumn("closes", F.lead("at").over(order).isNull().cast("long"))
               .withColumn("converting", F.max("won").over(user) > 0)
               .withColumn("ends", F.when(F.col("converting"), F.col("won")).otherwise(F.col("closes")))
               .withColumn("ended", F.coalesce(F.sum("ends").over(before), F.lit(0)))
               .withColumn("reached", F.coalesce(F.sum("ends").over(user.orderBy("at").rangeBetween(first, back)), F.lit(0)))
               .withColumn("previous", F.last(F.when(known, touch), ignorenulls=True).over(before))
               .withColumn("last", F.when(known, touch).otherwise(F.col("previous"))))
    return _window_hops_of(counted, back)


def _window_hops_by_hour(touches: DataFrame, back: int) -> DataFrame:
    """The same for users with very many touches.

    The counts run within a (user, hour) and start from sums over the user's other hours, so no task holds
    all touches of a user.  Ends of journeys are counted in the hour that lies ``back`` before them.
    """
    user, in_hour, first = Window.partitionBy("user"), Window.partitionBy("user", "hour"), Window.unboundedPreceding
    by_hour = user.orderBy("hour")
    order = in_hour.orderBy("at", F.col("conversion").asc_nulls_first(), F.col("channel").asc_nulls_first())
    before, up_to = (order.rowsBetween(first, end) for end in (-1, 0))
    earlier = by_hour.rowsBetween(first, -1)
    known, touch = F.col("channel").isNotNull(), F.struct("at", "conversion", "channel", "reached")
    hour = F.col("at") - F.pmod("at", F.lit(DAY // 24))

    touches = (touches
               .select(F.coalesce(F.concat(F.lit("u"), "uid"), F.lit("")).alias("user"), F.unix_micros("time").alias("at"),
                       "conversion", "channel", F.lit(0).alias("stops"))
               .withColumn("hour", hour).withColumn("won", F.coalesce(F.col("conversion") == 1, F.lit(False)).cast("long")))
    spans = (touches.groupBy("user", "hour").agg(F.sum("won").alias("wins"), F.max("at").alias("latest"))
             .withColumn("converting", F.max("wins").over(user) > 0)
             .withColumn("last_hour", F.col("hour") == F.max("hour").over(user))
             .withColumn("hour_ends", F.when(F.col("converting"), F.col("wins")).otherwise(F.col("last_hour").cast("long")))
             .withColumn("ended_before", F.coalesce(F.sum("hour_ends").over(earlier), F.lit(0)))
             .withColumn("reached_before", F.sum("hour_ends").over(by_hour.rangeBetween(first, back - 1))))
    stops = (touches.where("won = 1").select("user", "at")
             .union(spans.where("last_hour and not converting").select("user", "latest"))
             .select("user", (F.col("at") - back).alias("at"), F.lit(1).alias("stops")).withColumn("hour", hour))
    counted = (touches.unionByName(stops, allowMissingColumns=True)
               .withColumn("stopped", F.sum("stops").over(in_hour.orderBy("at").rangeBetween(first, 0)))
               .where("stops = 0").join(spans.drop("wins", "latest", "hour_ends"), ["user", "hour"])
               .withColumn("reached", F.col("reached_before") + F.col("stopped")))
    carried = (counted.groupBy("user", "hour")
               .agg(F.max(F.when(known, touch)).alias("latest"))
               .select("user", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried")))
    touches = (counted.join(carried, ["user", "hour"])
               .withColumn("ends", F.when(F.col("converting"), F.col("won"))
                           .otherwise((F.col("last_hour") & F.lead("at").over(order).isNull()).cast("long")))
               .withColumn("ended", F.col("ended_before") + F.coalesce(F.sum("ends").over(before), F.lit(0)))
               .withColumn("last", F.coalesce(F.last(F.when(known, touch), ignorenulls=True).over(up_to), "carried"))
               .withColumn("previous", F.coalesce(F.last(F.when(known, touch), ignorenulls=True).over(before), "carried")))
    return _window_hops_of(touches, back)


def _window_hops_of(touches: DataFrame, back: int) -> DataFrame:
    """The hops that each touch adds, with how many journeys make them.

    ``reached`` journeys end no later than ``back`` after a touch, ``ended`` ones before it and ``ends`` with it; ``last`` and
    ``previous`` are the latest touches with a channel up to it and before it.
    """
    known = F.col("channel").isNotNull()
    passed = F.coalesce(F.greatest(F.col("previous.reached") - F.col("ended"), F.lit(0)), F.lit(0))

    def hop(start, end, count):
        return F.struct(start.alias("start_state"), end.alias("end_state"), count.cast("long").alias("cnt"))

    hops = F.array(
        hop(F.col("previous.channel"), F.col("channel"), F.when(known, passed)),
        hop(F.lit(START), F.col("channel"), F.when(known, F.col("reached") - F.col("ended") - passed)),
        hop(F.when(F.col("last.at") >= F.col("at") - back, F.col("last.channel")).otherwise(F.lit(START)),
            F.when(F.col("converting"), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)), F.col("ends")))
    return touches.select("converting", F.inline(hops)).where(F.col("cnt") > 0)


def window_attribution(hops: DataFrame) -> DataFrame:
    """Shares of the three models from the counts of ``window_hops``, rounded half-up to 2 decimals."""
    won = hops.where("converting")
    opened = won.where(F.col("start_state") == START).select(
        F.lit(FIRST_TOUCH).alias("attribution_model"),
        F.when(F.col("end_state") != CONVERSION, F.col("end_state")).alias("channel"), F.col("cnt").alias("n"))
    closed = won.where(F.col("end_state") == CONVERSION).select(
        F.lit(LAST_TOUCH).alias("attribution_model"),
        F.when(F.col("start_state") != START, F.col("start_state")).alias("channel"), F.col("cnt").alias("n"))
    return rounded_shares(opened.unionByName(closed),
                          hops.groupBy("start_state", "end_state").agg(F.sum("cnt").alias("cnt")))


def folded_shares(credits: DataFrame, hops: DataFrame) -> DataFrame:
    """Shares with channels merged that differ only in case, next to what their main spelling gets alone.

    Folding renames states and keeps every hop, so the merged counts are sums of the given ones.
    """
    states = (START, CONVERSION, NULL_STATE)

    def fold(state):
        return F.when(F.col(state).isin(*states), F.col(state)).otherwise(F.lower(state)).alias(state)

    merged = credits.groupBy("attribution_model", F.lower("channel").alias("channel")).agg(F.sum("n").alias("n"))
    merged_hops = hops.groupBy(fold("start_state"), fold("end_state")).agg(F.sum("cnt").alias("cnt"))
    spellings = (M.channel_states(hops).groupBy(F.lower("removed_channel").alias("channel"))
                 .agg(F.count(F.lit(1)).alias("spellings")))
    alone = (exact_shares(credits, hops).groupBy("attribution_model", F.lower("channel").alias("channel"))
             .agg(F.max("share").alias("main_share")))
    key = ["attribution_model", "channel"]
    return (rounded_shares(merged, merged_hops)
            .join(exact_shares(merged, merged_hops).withColumnRenamed("share", "merged_share"), key, "left")
            .join(alone, key, "left").join(spellings, "channel", "left")
            .select(*key, "attribution_percent", "merged_share", "main_share", "spellings"))


def user_part():
    """The part, 0 to 15, that a user belongs to: the first hexadecimal digit of the MD5 of the uid; 0 without one."""
    return F.coalesce(F.conv(F.substring(F.md5("uid"), 1, 1), 16, 10).cast("int"), F.lit(0))


def standard_errors(credits: DataFrame, hops: DataFrame) -> DataFrame:
    """Jackknife standard errors of exact shares, from credits and hops counted per ``part`` of the users.

    Shares are computed from all parts (``left_out`` -1) and then leaving out each part in turn.
    """
    def scenarios(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
        left_out = F.explode(F.sequence(F.lit(-1), F.lit(PARTS - 1)))
        return (counts.withColumn("left_out", left_out).where(F.col("left_out") != F.col("part"))
                .groupBy("left_out", *keys).agg(F.sum(value).alias(value)))

    key = ["attribution_model", "channel"]
    shares = M.settle(exact_shares(scenarios(credits, key, "n"), scenarios(hops, ["start_state", "end_state"], "cnt"),
                                   ["left_out"]))
    partial = (shares.where("left_out >= 0").groupBy(*key)
               .agg(F.collect_list("share").alias("found")))  # at most one a part
    found = F.coalesce("found", F.array().cast("array<double>"))
    padded = F.array_sort(F.concat(found, F.array_repeat(F.lit(0.0), F.lit(PARTS) - F.size(found))))
    mean = F.aggregate("shares", F.lit(0.0), lambda total, x: total + x) / PARTS
    squares = F.aggregate("shares", F.lit(0.0), lambda total, x: total + (x - F.col("mean")) * (x - F.col("mean")))
    return (shares.where("left_out = -1").join(partial, key, "left")
            .withColumn("shares", padded).withColumn("mean", mean)
            .select(*key, "share", F.when(F.col("share").isNotNull(), F.sqrt(squares * ((PARTS - 1) / PARTS)))
                    .alias("standard_error")))


def fractional_shares(touchpoints: DataFrame, half_life_days: int = 7) -> DataFrame:
    """Linear, time-decay and Shapley shares: each conversion is spread over the channels that led to it.

    Touches are first summed per user, channel and day, with weights relative to the day's start, so
    a heavy user is combined before the shuffle.  Touches without a time count as the user's earliest.
    """
    half_life = half_life_days * DAY

    def decay(micros):
        return F.pow(F.lit(2.0), micros / half_life)

    day = F.unix_micros(F.date_trunc("day", "time"))
    cells = (resolved_touches(touchpoints).withColumn("day", day).groupBy("uid", "channel", "day").agg(
        F.count(F.lit(1)).alias("touches"), F.sum(decay(F.unix_micros("time") - F.col("day"))).alias("weight"),
        F.min(F.unix_micros("time")).alias("earliest"), F.max(F.unix_micros("time")).alias("latest"),
        F.max(F.when(F.col("conversion").isNotNull(), order_key())).alias("flag")))
    user = Window.partitionBy("uid")
    order = user.orderBy("channel", "day")
    known = F.col("channel").isNotNull()
    latest, earliest = F.max(F.when(known, F.col("latest"))).over(user), F.min(F.when(known, F.col("earliest"))).over(user)
    untimed = F.col("touches") * F.coalesce(decay(earliest - latest), F.lit(1.0))
    weighed = (cells.withColumn("conversion", F.max("flag").over(user)["conversion"])
               .withColumn("time_decay", F.when(known, F.coalesce(F.col("weight") * decay(F.col("day") - latest), untimed)))
               .withColumn("linear", F.when(known, F.col("touches")))
               .withColumn("shapley", F.when(known & ~F.lag("channel").over(order).eqNullSafe(F.col("channel")), 1))
               .withColumn("journeys", (F.row_number().over(order) == 1).cast("long"))
               .where(F.col("conversion") == 1))
    models = ("linear", "time_decay", "shapley")
    credit = (weighed.select("channel", "journeys", *[(F.col(m) / F.sum(m).over(user)).alias(m) for m in models])
              .groupBy("channel").agg(F.sum("journeys").alias("journeys"), *[F.sum(m).alias(m) for m in models]))
    rows = F.array(*[F.struct(F.lit(m).alias("attribution_model"), F.col(m).alias("credit")) for m in models])
    return (credit.withColumn("total", F.sum("journeys").over(Window.partitionBy())).where(known)
            .select("channel", "total", F.inline(rows))
            .select("attribution_model", "channel", F.round(F.col("credit") / F.col("total"), 2).alias("attribution_percent")))


def moved_shares(before: DataFrame, after: DataFrame, removed: DataFrame) -> DataFrame:
    """Exact shares before and after some touches were ``removed``, and how many of them each channel lost.

    A channel without a row on one side has a NULL share there.
    """
    key = ["attribution_model", "channel"]
    lost = removed.groupBy(resolve_channel("channel").alias("channel")).agg(F.count("*").alias("touches_removed"))
    return (before.withColumnRenamed("share", "share_before").join(after.withColumnRenamed("share", "share_after"), key, "full")
            .join(lost, "channel", "left")
            .select(*key, "share_before", "share_after", F.coalesce("touches_removed", F.lit(0)).cast("long").alias("touches_removed")))


def touch_credits(touchpoints: DataFrame, half_life_days: int = 7, busy: int = BUSY_TOUCHES) -> DataFrame:
    """The credit of every touch with a channel in a converting journey: first touch, last touch, linear and time decay.

    Each of the four adds up to 1 per journey.  Positions count from 1 in touch order.  A touch without a time weighs as
    much as the user's earliest one.  Touches of users with more than ``busy`` are put in order by the hour, by many tasks.
    """
    long, short = busy_apart(resolved_touches(touchpoints), ["uid"], busy)
    weighed = _weighed_in_order(short, half_life_days * DAY)
    if long is not None:
        weighed = _weighed_by_hour(long, half_life_days * DAY).unionByName(weighed)
    return weighed.select("uid", "position", "time", "channel", (F.col("position") == 1).cast("double").alias("first_touch"),
                          (F.col("position") == F.col("n")).cast("double").alias("last_touch"), (1 / F.col("n")).alias("linear"),
                          (F.col("weight") / F.col("total")).alias("time_decay"))


def _weighed_in_order(touches: DataFrame, half_life: int) -> DataFrame:
    """(uid, position, time, channel, n, weight, total) of the touches that get credit, ``n`` and ``total`` being their user's."""
    user = Window.partitionBy("uid")
    order = user.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_FIELDS])
    flagged = F.max(F.when(F.col("conversion").isNotNull(), order_key())).over(user)
    credited = (touches.withColumn("outcome", flagged["conversion"])
                .where((F.col("outcome") == 1) & F.col("channel").isNotNull()).withColumn("at", F.unix_micros("time")))
    age = F.max("at").over(user) - F.coalesce("at", F.min("at").over(user))
    weighed = (credited.withColumn("position", F.row_number().over(order).cast("long")).withColumn("n", F.count("*").over(user))
               .withColumn("weight", F.coalesce(F.pow(F.lit(2.0), -age / half_life), F.lit(1.0))))
    return weighed.select("uid", "position", "time", "channel", "n", "weight", F.sum("weight").over(user).alias("total"))


def _weighed_by_hour(touches: DataFrame, half_life: int) -> DataFrame:
    """The same for users with very many touches: windows run within an hour, and one row per hour tells what the others hold."""
    known, user = F.col("channel").isNotNull(), Window.partitionBy("user")
    # Touches without a time come first, as an hour before all others.
    hour = F.coalesce(F.unix_micros(F.date_trunc("hour", "time")), F.lit(-(1 << 62)))
    placed = (touches.withColumn("user", F.coalesce(F.concat(F.lit("u"), "uid"), F.lit(""))).withColumn("hour", hour)
              .withColumn("at", F.unix_micros("time")))
    since = F.pow(F.lit(2.0), (F.col("at") - F.col("hour")) / half_life)
    hours = placed.groupBy("user", "hour").agg(
        F.count("channel").alias("held"), F.min(F.when(known, F.col("at"))).alias("first"), F.max(F.when(known, F.col("at"))).alias("last"),
        F.sum(F.when(known, since)).alias("sum"), F.max(F.when(F.col("conversion").isNotNull(), order_key())).alias("flag"))
    latest, earliest = F.max("last").over(user), F.min("first").over(user)
    untimed = F.coalesce(F.pow(F.lit(2.0), (earliest - latest) / half_life), F.lit(1.0))
    timed = F.col("sum") * F.pow(F.lit(2.0), (F.col("hour") - latest) / half_life)
    earlier = user.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    told = (hours.withColumn("outcome", F.max("flag").over(user)["conversion"]).withColumn("latest", latest).withColumn("untimed", untimed)
            .withColumn("n", F.sum("held").over(user)).withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .withColumn("total", F.sum(F.coalesce(timed, F.col("held") * untimed)).over(user)).where("outcome = 1")
            .select("user", "hour", "latest", "untimed", "n", "before", "total"))
    order = Window.partitionBy("user", "hour").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_FIELDS])
    return (placed.where(known).withColumn("place", F.row_number().over(order)).join(told, ["user", "hour"])
            .select("uid", (F.col("before") + F.col("place")).alias("position"), "time", "channel", "n",
                    F.coalesce(F.pow(F.lit(2.0), (F.col("at") - F.col("latest")) / half_life), "untimed").alias("weight"), "total"))
