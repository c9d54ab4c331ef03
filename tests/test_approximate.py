"""Approximate reports stay within their stated error against exact Spark aggregates."""

from pyspark.sql import functions as F

from touchcredit.functions.channels import resolve_channel
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators.paths import sample_users
from touchcredit.sources.tables import read_touchpoints


def test_distinct_users_within_five_percent(spark, sf001):
    tp = read_touchpoints(spark, sf001)
    approx = R.approx_distinct_users_by_channel_day(tp)
    exact = (tp.where(F.col("time").isNotNull() & F.col("uid").isNotNull())
             .groupBy(F.to_date("time").alias("date"), resolve_channel("channel").alias("channel"))
             .agg(F.countDistinct("uid").alias("exact")))
    j = approx.join(exact, [approx["date"] == exact["date"], approx["channel"].eqNullSafe(exact["channel"])],
                    "full_outer")
    assert j.where(F.col("users").isNull() | F.col("exact").isNull()).count() == 0
    worst = j.agg(F.max(F.abs(F.col("users") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


def test_length_quantiles_rank_bound(spark, sf001):
    summary = J.journey_summary(read_touchpoints(spark, sf001))
    lengths = sorted(r.touches for r in summary.select("touches").collect())
    n = len(lengths)
    for r in R.approx_journey_length_quantiles(summary).collect():
        assert r.max_touches == lengths[-1]
        lo = sum(1 for x in lengths if x < r.touches)
        hi = sum(1 for x in lengths if x <= r.touches)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_keeps_whole_users_and_is_repeatable(spark, sf001):
    tp = read_touchpoints(spark, sf001)
    a = sample_users(tp, 0.01, seed=7)
    b = sample_users(tp, 0.01, seed=7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    users = a.select("uid").distinct()
    full = tp.join(users, tp["uid"].eqNullSafe(users["uid"]), "left_semi")
    assert full.count() == a.count()
    n = tp.select("uid").distinct().count()
    k = users.count()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(k - 0.01 * n) <= 4 * sd
