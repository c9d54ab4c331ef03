"""Attribution queries over a folder of tables, as (spark, data_dir) -> DataFrame.

Each function reads only the tables it needs from ``data_dir`` and collects nothing.  Steps that
several models share are stored once when the function is called; the rest runs with the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import reports as R
from touchcredit.operators import touch as TM
from touchcredit.session import settle
from touchcredit.sources.tables import read_touchpoints

JOURNEY_COLUMNS = ("uid", "path", "first_interaction", "last_interaction", "conversion",
                   "visiting_order", "channels")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.journey_summary(read_touchpoints(spark, data_dir))


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.user_journeys(read_touchpoints(spark, data_dir))


def visit_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' touches split into visits at pauses of more than twelve hours."""
    return J.visit_journeys(read_touchpoints(spark, data_dir))


def visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.visit_order(read_touchpoints(spark, data_dir))


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.first_touch(_summary(spark, data_dir))


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.last_touch(_summary(spark, data_dir))


def base_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.base_conversion_rate(_summary(spark, data_dir))


def conversions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversions_by_date(read_touchpoints(spark, data_dir))


def journey_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.journey_length_histogram(_summary(spark, data_dir))


def conversion_rate_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversion_rate_by_first_channel(_summary(spark, data_dir))


def touch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.touch_dedup(read_touchpoints(spark, data_dir))


def touch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.touch_quality_report(read_touchpoints(spark, data_dir))


def channel_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_name_variants(read_touchpoints(spark, data_dir))


def channel_touch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_touch_summary(read_touchpoints(spark, data_dir))


def daily_touches_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_touches_by_channel(read_touchpoints(spark, data_dir))


def long_journey_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.long_journey_users(read_touchpoints(spark, data_dir), threshold=200)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_to_conversion(_summary(spark, data_dir))


def post_conversion_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    tp = read_touchpoints(spark, data_dir)
    return R.post_conversion_touches(tp, J.journey_summary(tp))


def approx_distinct_users_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_users_by_channel_day(read_touchpoints(spark, data_dir))


def approx_journey_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_journey_length_quantiles(_summary(spark, data_dir))


# ---- Markov chain -------------------------------------------------------

def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.state_transitions(read_touchpoints(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.transition_counts(read_touchpoints(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.transition_matrix(M.transition_counts(read_touchpoints(spark, data_dir)))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matrix(spark, data_dir)


def matrix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.matrix_check(_matrix(spark, data_dir))


def matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.matrix_wide(_matrix(spark, data_dir))


def transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.transition_graph(_matrix(spark, data_dir))


def transition_graph_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.transition_graph_removed(_matrix(spark, data_dir))


def conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conversion_probability(_matrix(spark, data_dir), M.DEPTH_FIRST)


def conversion_probability_absorbing(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conversion_probability(_matrix(spark, data_dir), M.ABSORBING)


def _effects(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return M.removal_effects(M.conversion_probability(_matrix(spark, data_dir), method))


def removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effects(spark, data_dir, M.DEPTH_FIRST).select("channel", "probability_without", "removal_effect")


def removal_effects_absorbing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effects(spark, data_dir, M.ABSORBING).select("channel", "probability_without", "removal_effect")


def markov_attribution_from(touchpoints: DataFrame, method: str = M.DEPTH_FIRST) -> DataFrame:
    """Markov shares of the channels of ``touchpoints`` (model ``markov_chain``)."""
    return C.markov_from_hops(M.transition_counts(touchpoints), method)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov_attribution_from(read_touchpoints(spark, data_dir), M.DEPTH_FIRST)


def markov_attribution_absorbing(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov_attribution_from(read_touchpoints(spark, data_dir), M.ABSORBING)


def model_comparison_from(touchpoints: DataFrame, method: str = M.DEPTH_FIRST) -> DataFrame:
    """First-touch, last-touch and Markov rows stacked, all from one stored count of the journeys."""
    counts = settle(M.journey_counts(touchpoints))
    return C.rounded_shares(M.credits_of(counts), M.hops_of(counts), method)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison_from(read_touchpoints(spark, data_dir), M.DEPTH_FIRST)


def model_comparison_absorbing(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison_from(read_touchpoints(spark, data_dir), M.ABSORBING)


def attributed_conversions_from(touchpoints: DataFrame) -> DataFrame:
    counts = settle(M.journey_counts(touchpoints))
    credits = M.credits_of(counts)
    return R.attributed_from_credits(C.rounded_shares(credits, M.hops_of(counts)), credits)


def attributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributed_conversions_from(read_touchpoints(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = model_comparison_from(read_touchpoints(spark, data_dir))
    wide = comp.groupBy("channel").pivot("attribution_model", [TM.FIRST_TOUCH, TM.LAST_TOUCH, TM.MARKOV_CHAIN]) \
        .agg(F.first("attribution_percent"))
    vals = [F.col(TM.FIRST_TOUCH), F.col(TM.LAST_TOUCH), F.col(TM.MARKOV_CHAIN)]
    spread = F.round(F.greatest(*vals) - F.least(*vals), 2)
    return wide.select("channel", *vals, F.coalesce(spread, F.lit(0.0)).alias("spread"))
