"""Journeys of users with very many touches are put together from pieces, and are the same as any other's."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import contexts as X
from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.plans import jobs
from touchcredit.session import fresh_folder
from touchcredit.sources.catalog import TableStore
from touchcredit.sources.tables import TOUCHPOINT_SCHEMA, conform

DAY = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def touches(spark):
    """Made-up touches: two busy users, one of them NULL, and a quiet one; with equal times, gaps, and NULLs everywhere."""
    names, flags = ["Search", None, "Video", " Social ", "Null"], [0, 0, None, 1, 0, None]
    rows = [(uid, None if i % 11 == 0 else DAY + dt.timedelta(minutes=step * (i // 2)), "impression", names[i % 5], flags[i % 6])
            for uid, n, step in (("busy", 60, 25), (None, 40, 100), ("quiet", 5, 40)) for i in range(n)]
    return spark.createDataFrame(rows, "uid string, time timestamp, interaction string, channel string, conversion int")


def rows(journeys):
    return sorted((tuple(r) for r in journeys.collect()), key=str)


def test_journeys_in_pieces_equal_whole_ones(spark):
    log = touches(spark)
    whole = rows(J.user_journeys(log))
    assert len(whole) == 3
    assert rows(J.user_journeys(log, busy=10)) == whole
    assert rows(J.user_journeys(log, busy=10, ranges=3)) == whole
    assert rows(J.user_journeys(log, ranges=3)) == whole


def test_busy_users_are_those_above_the_limit(spark):
    log = touches(spark)
    assert {r.uid for r in J.busy_keys(log, ["uid"], 39).collect()} == {"busy", None}
    assert {r.uid for r in J.busy_keys(log, ["uid"], 40).collect()} == {"busy"}
    assert J.busy_keys(log, ["uid"], 60) is None


def test_a_busy_journey_without_channels_has_an_empty_path(spark):
    log = touches(spark).selectExpr("uid", "time", "interaction", "CAST(NULL AS STRING) AS channel", "conversion")
    assert {r.path for r in J.user_journeys(log, busy=10).collect()} <= {"Start > Conversion", "Start > Null"}


def test_counts_of_busy_journeys_equal_those_of_others(spark):
    log = touches(spark)
    whole = rows(M.journey_counts(log))
    assert whole and rows(M.journey_counts(log, busy=10)) == whole
    summary = J.journey_summary(log)
    assert rows(M.credits_of(M.journey_counts(log))) == rows(C.single_touch_credits(summary))
    hops = M.state_transitions(log).groupBy("start_state", "end_state").count()
    assert rows(M.transition_counts(log)) == rows(hops)


def test_counting_journeys_moves_each_touch_once(spark):
    plan = M.journey_counts(touches(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(uid") == 1 and plan.count("Exchange") == 2  # the other one moves counts


@pytest.mark.parametrize("order", [1, 3])
def test_contexts_of_busy_users_equal_those_of_others(spark, order):
    log = touches(spark)
    whole = rows(X.context_hops(log, order))
    assert whole and rows(X.context_hops(log, order, busy=10)) == whole


def test_following_contexts_moves_each_touch_once(spark):
    plan = X.context_hops(touches(spark), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_comparing_orders_reads_stored_counts_and_not_the_touches(spark):
    losses = X.order_losses(X.context_hops(touches(spark), 2), F.col("uid") == "busy", most=2)
    assert "uid" not in losses._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("flag", ["conversion", "0", "NULL"])
def test_lookback_hops_of_busy_users_equal_those_of_others(spark, flag):
    log = touches(spark).selectExpr("uid", "time", "interaction", "channel", f"CAST({flag} AS INT) AS conversion")
    whole = rows(C.window_hops(log, days=1))
    assert whole and rows(C.window_hops(log, days=1, busy=10)) == whole


def test_lookback_hops_move_each_touch_once(spark):
    plan = C.window_hops(touches(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # the other one moves counts


def test_credit_of_busy_users_touches_equals_that_of_others(spark):
    log = touches(spark).withColumn("conversion", F.when(F.col("conversion").isNotNull(), 1))
    whole, pieces = (sorted(map(tuple, C.touch_credits(log, busy=busy).collect()), key=lambda r: (str(r[0]), r[1])) for busy in (1000, 10))
    assert len(whole) == 63 and [r[:7] for r in pieces] == [r[:7] for r in whole]
    assert [r[7] for r in pieces] == pytest.approx([r[7] for r in whole])


def test_credit_of_a_busy_user_is_worked_out_by_the_hour(spark):
    plan = C.touch_credits(touches(spark), busy=10)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user" in plan


def test_partitions_hold_few_touches_and_whole_users(spark, monkeypatch):
    monkeypatch.setattr(J, "TASK_TOUCHES", 10)
    log = spark.range(400).selectExpr("CAST(id % 100 AS STRING) AS uid")
    parts = J.busy_apart(log, ["uid"], 50)[1].groupBy("uid", F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) == 100 and len({r.part for r in parts}) > 20


def test_stored_journeys_are_built_in_ranges_of_few_touches(spark, monkeypatch):
    monkeypatch.setattr(J, "TASK_TOUCHES", 10)
    log = conform(spark.range(400).selectExpr("CAST(id % 200 AS STRING) AS uid", "CAST(NULL AS TIMESTAMP) AS time", "'impression' AS interaction",
                                              "'Search' AS channel", "0 AS conversion"), TOUCHPOINT_SCHEMA)
    store = TableStore.open(spark, fresh_folder(spark, "test-ranges"), f"t_{uuid.uuid4().hex[:8]}")
    assert jobs.build_gold_journeys(store, log).count() == 200
    assert len(store.files(jobs.GOLD_JOURNEYS)) > 20
