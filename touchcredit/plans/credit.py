"""Further credit queries and SQL access over a folder of tables, as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import contexts as X
from touchcredit.operators import credit as C
from touchcredit.operators import markov as M
from touchcredit.operators import response
from touchcredit.operators import spend as S
from touchcredit.operators import touch as TM
from touchcredit.plans import attribution, spend
from touchcredit.session import settle
from touchcredit.sources.tables import read_campaigns, read_journey_snapshot, read_touchpoints

TRANSITIONS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION get_transition_array(path STRING) RETURNS ARRAY<STRING>
RETURN zip_with(
  slice(transform(split(path, '>'), p -> btrim(p, ' \t\r\n')), 1, size(split(path, '>')) - 1),
  slice(transform(split(path, '>'), p -> btrim(p, ' \t\r\n')), 2, size(split(path, '>')) - 1),
  (a, b) -> concat(a, ' > ', b))
"""


def journey_window_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of the three models when each conversion looks back over 30 days."""
    return C.window_attribution(settle(C.window_hops(read_touchpoints(spark, data_dir), days=30)))


def channel_resolution_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit with case variants of channel names merged, and what the main spelling gets alone."""
    counts = settle(M.journey_counts(read_touchpoints(spark, data_dir)))
    return C.folded_shares(M.credits_of(counts), M.hops_of(counts))


def attribution_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each channel's share would vary by chance, under each model."""
    touchpoints = read_touchpoints(spark, data_dir).withColumn("part", C.user_part())
    counts = settle(M.journey_counts(touchpoints, ["uid", "part"], by=["part"]))
    return C.standard_errors(M.credits_of(counts), M.hops_of(counts))


def fractional_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit for every touch that led to a conversion: linear, time-decay and Shapley."""
    return C.fractional_shares(read_touchpoints(spark, data_dir))


def higher_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markov credit when the next step depends on the last three states."""
    counts = settle(X.context_counts(X.context_hops(read_touchpoints(spark, data_dir), order=3)))
    shares = M.markov_shares(M.removal_effects(X.conversion_probabilities(counts, order=3)))
    return shares.select("channel", "probability_without", "removal_effect", "attribution_percent")


def markov_order_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well Markov models of order 0 to 4 predict journeys of a quarter of the users from those of the others."""
    held_out = F.coalesce(F.substring(F.md5("uid"), 1, 1).isin("0", "1", "2", "3"), F.lit(False))
    return X.order_losses(X.context_hops(read_touchpoints(spark, data_dir), order=4), held_out, most=4)


def response_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit by how much each touch raises a user's chance to convert in the days after it."""
    return response.response_credit(read_touchpoints(spark, data_dir))


def touch_credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit of every single touch in converting journeys."""
    return C.touch_credits(read_touchpoints(spark, data_dir))


def campaign_start_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches and conversions of each campaign channel in the four weeks before and after the start."""
    return S.start_effect(read_campaigns(spark, data_dir), read_touchpoints(spark, data_dir), days=28)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish journeys, credit, transitions and spend as named views, and count each view's rows in SQL."""
    views = {
        "user_journey_view": attribution.user_journeys(spark, data_dir).drop("channels"),
        "attribution_view": TM.stack_models(attribution.first_touch(spark, data_dir), attribution.last_touch(spark, data_dir)),
        "markov_state_transitions": attribution.state_transitions(spark, data_dir),
        "transition_matrix": attribution.transition_matrix(spark, data_dir),
        "markov_chain_attribution_update": attribution.markov_attribution(spark, data_dir),
        "exploded_gold_ad_spend": spend.channel_spend(spark, data_dir),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS num_rows FROM {name}") for name in views]
    return reduce(DataFrame.unionByName, counts)


def path_transitions_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transition of every stored path, through a function that SQL statements can call by name."""
    spark.sql(TRANSITIONS_FUNCTION)
    listed = spark.sql("SELECT path, get_transition_array(path) AS transitions FROM {journeys}",
                       journeys=read_journey_snapshot(spark, data_dir))
    return listed.select("path", F.explode("transitions").alias("transition"), F.lit(1).alias("cnt"))
