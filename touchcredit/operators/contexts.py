"""Markov models whose next step depends on the last few states, not only on the last one.

A hop's *context* is the list of the latest states before it, ``Start`` included.  Counts per context and next state are all
that the models need.  There can be very many contexts, so conversion probabilities are not found by inverting a
matrix: the probability mass at ``Start`` is passed on along the edges until next to nothing is left on the
way, which is also a bound on the error.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import CONVERSION, NULL_STATE, START
from touchcredit.operators.journeys import (
    BUSY_TOUCHES, ORDER_FIELDS, busy_apart, journey_summary, order_key, resolved_touches, terminal_state,
)
from touchcredit.session import settle

# The solver runs inside Python workers; shipped by value it needs numpy and pandas there, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEFT = 1e-12


def _latest(states: Column, n: int) -> Column:
    """The last ``n`` elements of an array, or all if it has fewer."""
    return F.slice(states, F.greatest(F.size(states) - (n - 1), F.lit(1)), n)


def context_hops(touchpoints: DataFrame, order: int, busy: int = BUSY_TOUCHES) -> DataFrame:
    """One row per hop: (uid, context, end_state), the context being up to ``order`` latest states.

    Touches are shuffled once, to the others of their user.  Users with more than ``busy`` touches are followed by the hour
    instead, by many tasks.
    """
    long, short = busy_apart(resolved_touches(touchpoints), ["uid"], busy)
    found = _hops_in_order(short, order)
    return found if long is None else found.unionByName(_hops_by_hour(long, order))


def _hops_in_order(touches: DataFrame, order: int) -> DataFrame:
    """Hops of users whose touches are put in order by one task each."""
    user = Window.partitionBy("uid")
    # Touches without a channel are no states, so they come before all others; their flags count all the same.
    placed = user.orderBy(F.col("channel").isNotNull(), *[F.col(c).asc_nulls_first() for c in ORDER_FIELDS])
    flagged = F.max(F.when(F.col("conversion").isNotNull(), order_key())).over(user)
    before = F.array_compact(F.array(F.lit(START), *[F.lag("channel", back).over(placed) for back in range(order, 0, -1)]))
    rows = touches.select("uid", "channel", before.alias("before"), flagged["conversion"].alias("conversion"),
                          F.lead(F.lit(1)).over(placed).isNull().alias("closes"))
    hop = F.struct(_latest(F.col("before"), order).alias("context"), F.col("channel").alias("end_state"))
    end = F.struct(_latest(F.array_compact(F.concat("before", F.array("channel"))), order).alias("context"),
                   terminal_state(F.col("conversion")).alias("end_state"))
    return rows.select("uid", F.inline(F.when(F.col("closes"), F.array(hop, end)).otherwise(F.array(hop)))).where("end_state IS NOT NULL")


def _hops_by_hour(touches: DataFrame, order: int) -> DataFrame:
    """The same hops for users with very many touches.

    Touches are put in order per user and hour, so a user with a large share of them is spread over many tasks.
    What the hours before contribute are their last few channels, carried on by a window over one row per hour.
    """
    known = touches.where(F.col("channel").isNotNull()).withColumn("hour", F.date_trunc("hour", "time"))
    hour = Window.partitionBy("uid", "hour").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_FIELDS])
    before = F.array_compact(F.array(*[F.lag("channel", back).over(hour) for back in range(order, 0, -1)]))
    rows = known.select("uid", "hour", F.col("channel").alias("end_state"), before.alias("within"),
                        F.lead("channel").over(hour).isNull().alias("closes"))
    # The journey's end is a row of its own after all hours.
    ends = journey_summary(touches, resolved=True).select(
        "uid", F.lit(None).cast("timestamp").alias("hour"), terminal_state(F.col("conversion")).alias("end_state"),
        F.array().cast("array<string>").alias("within"), F.lit(False).alias("closes"), F.lit(True).alias("final"))
    hours = (rows.where("closes").select("uid", "hour", _latest(F.concat("within", F.array("end_state")), order).alias("tail"))
             .withColumn("final", F.lit(False))
             .unionByName(ends.select("uid", "hour", "final", F.array().cast("array<string>").alias("tail"))))
    by_hour = Window.partitionBy("uid").orderBy("final", F.col("hour").asc_nulls_first())
    tails = F.flatten(F.array(*[F.coalesce(F.lag("tail", back).over(by_hour), F.array().cast("array<string>"))
                                for back in range(order, 0, -1)]))
    carried = hours.select(F.col("uid").alias("h_uid"), F.col("hour").alias("h_hour"), F.col("final").alias("h_final"), tails.alias("carried"))
    joined = rows.withColumn("final", F.lit(False)).unionByName(ends).join(
        carried, F.col("uid").eqNullSafe(F.col("h_uid")) & F.col("hour").eqNullSafe(F.col("h_hour")) & (F.col("final") == F.col("h_final")))
    # With fewer than ``order`` touches before it, a hop's context reaches back to Start.
    return joined.select("uid", _latest(F.concat(F.array(F.lit(START)), "carried", "within"), order).alias("context"), "end_state")


def context_counts(hops: DataFrame) -> DataFrame:
    """(context, end_state, cnt)."""
    return hops.groupBy("context", "end_state").agg(F.count("*").alias("cnt"))


def passed_on(source: np.ndarray, target: np.ndarray, p: np.ndarray, start: int, states: int, converted: int) -> float:
    """The probability of reaching state ``converted`` from ``start`` along edges source -> target.

    Mass that takes no edge is lost.  Steps from a state to itself only delay, so they are taken out and the others scaled up.
    """
    stays = np.zeros(states)
    itself = source == target
    np.add.at(stays, source[itself], p[itself])
    source, target, p = source[~itself], target[~itself], p[~itself]
    p = p / np.where(stays < 1, 1 - stays, 1)[source]
    mass, found = np.zeros(states), 0.0
    mass[start] = 1.0
    while mass.sum() > LEFT:
        mass = np.bincount(target, weights=mass[source] * p, minlength=states)
        found += mass[converted]
        mass[converted] = 0.0
    return float(found)


def conversion_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """(removed_channel, probability): of ending in Conversion, with all channels (NULL) and without each one.

    Without a channel every step to it leads to Null instead.  Each case is solved by a task of its own, from edges
    between hashes of contexts; the result is within 1e-12 of the exact one.
    """
    total = F.sum("cnt").over(Window.partitionBy("context"))
    ends = F.col("end_state").isin(CONVERSION, NULL_STATE)
    onward = F.when(ends, F.array("end_state")).otherwise(_latest(F.concat("context", F.array("end_state")), order))
    edges = (counts.withColumn("p", F.col("cnt") / total).where(F.col("end_state") != NULL_STATE)
             .select(F.xxhash64("context").alias("source"), F.xxhash64(onward).alias("target"), "end_state", "p"))
    channels = edges.where(F.col("end_state") != CONVERSION).select(F.col("end_state").alias("removed_channel")).distinct()
    cases = channels.unionByName(counts.sparkSession.createDataFrame([(None,)], "removed_channel string"))
    marks = counts.sparkSession.range(1).select(F.xxhash64(F.array(F.lit(START))), F.xxhash64(F.array(F.lit(CONVERSION)))).first()

    def solve(case: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ids, places = np.unique(np.concatenate([frame["source"], frame["target"], marks]), return_inverse=True)
        n = len(frame)
        found = passed_on(places[:n], places[n:2 * n], frame["p"].to_numpy(), places[-2], len(ids), places[-1])
        return pd.DataFrame({"removed_channel": [case[0]], "probability": [found]})

    # One row per channel and edge that stays: the cases are few, the edges shared by all.
    kept = edges.join(F.broadcast(cases), F.col("removed_channel").isNull() | (F.col("removed_channel") != F.col("end_state")))
    return kept.groupBy("removed_channel").applyInPandas(solve, "removed_channel string, probability double")


def order_losses(hops: DataFrame, held_out: Column, most: int) -> DataFrame:
    """(markov_order, hops, log_loss, best): how well contexts of 0 to ``most`` states predict steps of unseen journeys.

    ``hops`` are those of ``context_hops`` of that order; rows where ``held_out`` is true test, all others train.  A context's
    prediction leans on that of the next shorter one, the more the more different states follow it.
    """
    # Every order reads the counts several times, so they are stored; else the touches would be put in order again each time.
    counts = settle(hops.groupBy("context", "end_state").agg(F.count_if(held_out).alias("tested"), F.count_if(~held_out).alias("trained")))
    states = counts.agg(F.countDistinct("end_state").alias("states"))
    rows = counts.where("tested > 0").join(F.broadcast(states)).withColumn("p", 1 / F.col("states"))
    losses = []
    for order in range(most + 1):
        suffix = F.when(F.size("context") >= order, _latest(F.col("context"), order) if order else F.array().cast("array<string>"))
        seen = (counts.where("trained > 0").select(suffix.alias("suffix"), "end_state", "trained").where("suffix IS NOT NULL")
                .groupBy("suffix", "end_state").agg(F.sum("trained").alias("n_s")))
        after = seen.groupBy("suffix").agg(F.sum("n_s").alias("n"), F.count("*").alias("d"))
        rows = (rows.withColumn("suffix", suffix).join(after, "suffix", "left").join(seen, ["suffix", "end_state"], "left")
                .withColumn("p", F.when(F.col("n").isNull(), F.col("p")).otherwise(
                    (F.coalesce("n_s", F.lit(0)) + F.col("d") * F.col("p")) / (F.col("n") + F.col("d"))))
                .withColumn(f"loss_{order}", -F.ln("p")).drop("suffix", "n", "d", "n_s"))
        losses.append(F.struct(F.lit(order).alias("markov_order"), (F.sum(F.col("tested") * F.col(f"loss_{order}")) / F.sum("tested")).alias("log_loss")))
    found = rows.agg(F.coalesce(F.sum("tested"), F.lit(0)).alias("hops"), F.array(*losses).alias("losses"))
    least = F.array_min(F.transform("losses", lambda x: F.struct(x["log_loss"], x["markov_order"])))["markov_order"]
    return (found.withColumn("least", F.when(F.col("hops") > 0, least)).select("hops", "least", F.inline("losses"))
            .select("markov_order", "hops", "log_loss", F.coalesce(F.col("markov_order") == F.col("least"), F.lit(False)).alias("best")))
