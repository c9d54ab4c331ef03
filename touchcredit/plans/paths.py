"""Path, weekly and sampling queries over a folder of tables, as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import paths as P
from touchcredit.operators import touch as TM
from touchcredit.sources.tables import read_journey_snapshot, read_touchpoints


def path_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.path_conversion_rates(J.user_journeys(read_touchpoints(spark, data_dir)))


def top_converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_converting_paths(J.user_journeys(read_touchpoints(spark, data_dir)), k=20)


def channel_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.channel_pair_cooccurrence(read_touchpoints(spark, data_dir))


def journey_sample(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    return J.user_journeys(P.sample_users(read_touchpoints(spark, data_dir), rate, seed))


def snapshot_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hop_counts_from_paths(read_journey_snapshot(spark, data_dir))


def journey_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    rebuilt = J.user_journeys(read_touchpoints(spark, data_dir))
    return P.journey_drift(read_journey_snapshot(spark, data_dir), rebuilt)


def weekly_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = J.journey_summary(read_touchpoints(spark, data_dir))
    weekly = summary.where(F.col("first_time").isNotNull()) \
        .withColumn("week_start", F.to_date(F.date_trunc("week", "first_time")))
    shares = TM.single_touch_shares(weekly, "first_interaction", TM.FIRST_TOUCH, by=["week_start"])
    return shares.select("week_start", "channel", "attribution_percent")


def weekly_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorbing-chain Markov shares per UTC week, journeys cut at week boundaries."""
    tp = read_touchpoints(spark, data_dir).where(F.col("time").isNotNull()) \
        .withColumn("week_start", F.to_date(F.date_trunc("week", "time")))
    keys, by = ["uid", "week_start"], ["week_start"]
    matrix = M.transition_matrix(M.transition_counts(tp, keys=keys, by=by), by=by)
    effects = M.removal_effects(M.conversion_probability(matrix, M.ABSORBING, by=by), by=by)
    shares = M.markov_shares(effects, by=by)
    return shares.select("week_start", "channel", F.col("p_full").alias("probability"),
                         "removal_effect", "attribution_percent")
