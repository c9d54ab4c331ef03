"""Credit by how much each touch raises a user's chance to convert in the days after it.

From its own time on, a touch on channel c adds ``b_c * exp(-age / days) / days`` to its user's conversion rate.  The b_c are
those under which the conversions, and all the time in which nobody converted, are most likely.  So
channels that reach users who convert anyway, or who never do, get no credit for being there.

Spark works out once what each conversion owes to each channel at b_c = 1.  A fit then needs sums over the conversions only: a
few passes that bring the estimates near, then Newton steps, each one job with one small matrix as its result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import resolved_touches
from touchcredit.session import settle

# Sums over conversions are taken inside Python workers, which need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 24 * 60 * 60 * 1_000_000  # microseconds
WARM_UP, MOST_STEPS, TOLERANCE = 8, 200, 1e-9


def channel_exposure(touches: DataFrame, days: float) -> DataFrame:
    """(channel, touches, exposure): per channel the conversions expected by the end of the last day if b_c were 1."""
    end = touches.agg((F.unix_micros(F.date_trunc("day", F.max("time"))) + DAY).alias("end"))
    rest = (F.col("end") - F.unix_micros("time")) / (days * DAY)
    return (touches.where("channel IS NOT NULL").join(F.broadcast(end)).groupBy("channel")
            .agg(F.count("*").alias("touches"), F.sum(1 - F.exp(-rest)).alias("exposure")))


def conversion_rates(touches: DataFrame, days: float) -> DataFrame:
    """(n, channels, rates): for each user and time with n conversions what each channel adds to the rate at b_c = 1.

    A user's touches on one channel are summed up to each conversion by a window of their own, so a heavy user is
    spread over as many tasks as there are channels.  Conversions before the user's first touch are left out.
    """
    last = touches.agg(F.max(F.unix_micros("time")).alias("last"))
    placed = touches.join(F.broadcast(last)).withColumn("age", (F.col("last") - F.unix_micros("time")) / (days * DAY))
    seen = placed.where("channel IS NOT NULL").groupBy("uid", "channel", "age").agg(F.sum(F.exp(-F.col("age"))).alias("weight"))
    won = placed.where("conversion = 1").groupBy("uid", "age").agg(F.count("*").alias("n"))
    met = seen.select("uid", "channel").distinct().withColumnRenamed("uid", "m_uid")
    asked = won.join(met, F.col("uid").eqNullSafe(F.col("m_uid"))).select("uid", "channel", "age", F.lit(0.0).alias("weight"), "n")
    so_far = Window.partitionBy("uid", "channel").orderBy(F.desc("age")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (seen.withColumn("n", F.lit(None).cast("long")).unionByName(asked)
              .withColumn("rate", F.sum("weight").over(so_far) * F.exp("age") / days).where("n IS NOT NULL AND rate > 0"))
    return summed.groupBy("uid", "age", "n").agg(F.collect_list("channel").alias("channels"), F.collect_list("rate").alias("rates")) \
        .select("n", "channels", "rates")


def _sums(rates: DataFrame, names: list[str], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Over all conversions the sums of ln(rate), of its gradient and of its negated second derivatives."""
    place, size = {name: i for i, name in enumerate(names)}, len(names)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + size + size * size)
        for frame in frames:
            shares = np.zeros((len(frame), size))
            for i, (channels, found) in enumerate(zip(frame["channels"], frame["rates"], strict=True)):
                shares[i, [place[c] for c in channels]] = found
            rate, n = shares @ b, frame["n"].to_numpy(float)
            with np.errstate(divide="ignore", invalid="ignore"):
                total[0] += n @ np.log(rate)
                shares /= rate[:, None]
            total[1:size + 1] += n @ shares
            total[size + 1:] += ((shares * n[:, None]).T @ shares).ravel()
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    summed = rates.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(1 + size + size * size)
    total[summed["place"]] = summed["value"]
    return float(total[0]), total[1:size + 1], total[size + 1:].reshape(size, size)


def fit(rates: DataFrame, names: list[str], exposure: np.ndarray) -> np.ndarray:
    """The most likely b_c >= 0 for the channels ``names``; the driver holds one matrix of channels by channels."""
    conversions = rates.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    b = np.full(len(names), conversions / exposure.sum())
    if not conversions:
        return b
    for _ in range(WARM_UP):
        b = b * _sums(rates, names, b)[1] / exposure
    value, gradient, curve = _sums(rates, names, b)
    value -= exposure @ b
    for _ in range(MOST_STEPS):
        slope = gradient - exposure
        free = (b > 0) | (slope > 0)
        if np.abs(np.where(b > 0, slope * np.maximum(b, TOLERANCE), np.maximum(slope, 0) * TOLERANCE)).max() <= TOLERANCE * conversions:
            break
        step = np.zeros(len(b))
        held = curve[np.ix_(free, free)]
        step[free] = np.linalg.solve(held + 1e-12 * np.trace(held) * np.eye(free.sum()), slope[free])
        length = 1.0
        while length > 1e-12:
            tried = np.maximum(b + length * step, 0.0)
            found, new_gradient, new_curve = _sums(rates, names, tried)
            found -= exposure @ tried
            if np.isfinite(found) and found >= value:
                break
            length /= 4
        else:
            break
        done = found - value <= 1e-13 * abs(value) and np.abs(tried - b).max() <= 1e-7 * b.max()
        b, value, gradient, curve = tried, found, new_gradient, new_curve
        if done:
            break
    return b


def response_credit(touchpoints: DataFrame, days: float = 7.0) -> DataFrame:
    """(channel, touches, conversions_per_touch, attribution_percent): b_c, and each channel's part of all expected conversions.

    Rows without a time are left out; NULL uids are one user.  Parts are NULL if no conversion follows a touch.
    """
    touches = resolved_touches(touchpoints).where(F.col("time").isNotNull())
    channels = settle(channel_exposure(touches, days))
    listed = channels.orderBy("channel").toPandas()  # one row a channel
    b = fit(settle(conversion_rates(touches, days)), list(listed["channel"]), listed["exposure"].to_numpy()) if len(listed) else []
    found = touchpoints.sparkSession.createDataFrame([(c, float(x)) for c, x in zip(listed["channel"], b, strict=True)],
                                                     "channel string, conversions_per_touch double")
    expected = F.col("conversions_per_touch") * F.col("exposure")
    total = F.sum(expected).over(Window.partitionBy())
    return channels.join(found, "channel").select("channel", "touches", "conversions_per_touch",
                                                  F.when(total > 0, expected / total).alias("attribution_percent"))
