"""Single-touch attribution models: first touch and last touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.rounding import half_up_ratio

FIRST_TOUCH = "first_touch"
LAST_TOUCH = "last_touch"
MARKOV_CHAIN = "markov_chain"


def single_touch_shares(summary: DataFrame, channel_col: str, model: str,
                        by: Sequence[str] = ()) -> DataFrame:
    """Share of converting journeys credited to ``channel_col``, per ``by`` group.

    The denominator counts every converting journey, including those without
    any channel (which get no row).  Shares are rounded half-up to 2 decimals
    in exact integer arithmetic.  The per-channel counts are a tiny aggregate,
    so the total is a window over it rather than a second pass over journeys.
    """
    by = list(by)
    counts = (summary.where(F.col("conversion") == 1)
              .groupBy(*by, F.col(channel_col).alias("channel"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("channel").isNotNull())
            .select(*by, F.lit(model).alias("attribution_model"), "channel",
                    half_up_ratio("n", "total").alias("attribution_percent")))


def first_touch(summary: DataFrame) -> DataFrame:
    """First-touch shares from ``journey_summary`` (or ``user_journeys``) rows."""
    return single_touch_shares(summary, "first_interaction", FIRST_TOUCH)


def last_touch(summary: DataFrame) -> DataFrame:
    """Last-touch shares from ``journey_summary`` (or ``user_journeys``) rows."""
    return single_touch_shares(summary, "last_interaction", LAST_TOUCH)


def stack_models(*frames: DataFrame) -> DataFrame:
    """Stack attribution rows of several models (no row removed or merged)."""
    out = frames[0].select("attribution_model", "channel", "attribution_percent")
    for f in frames[1:]:
        out = out.unionByName(f.select("attribution_model", "channel", "attribution_percent"))
    return out
