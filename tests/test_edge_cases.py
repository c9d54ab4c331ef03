"""Odd rows: ties, NULLs, reserved and untrimmed names, rounding ties, empty input."""

import datetime as dt

import pytest

from tests.fixtures import touches
from touchcredit.functions.rounding import half_up_ratio
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import touch as TM
from touchcredit.plans.attribution import markov_attribution_from

T0 = dt.datetime(2024, 1, 1, 9)
T1 = dt.datetime(2024, 1, 1, 10)


def journey(spark, rows):
    return {r.uid: r for r in J.user_journeys(touches(spark, rows)).collect()}


def test_tie_puts_conversion_last(spark):
    r = journey(spark, [("u", T0, "c", "B", 1), ("u", T0, "i", "A", 0)])["u"]
    assert r.visiting_order == [1, 1]
    assert r.channels == ["A", "B"] and r.conversion == 1


def test_conversion_then_touch_is_not_converted(spark):
    r = journey(spark, [("u", T0, "c", "A", 1), ("u", T1, "i", "B", 0)])["u"]
    assert r.conversion == 0 and r.path == "Start > A > B > Null"


def test_null_and_reserved_channels(spark):
    rows = [("u", T0, "i", " A\t", 0), ("u", T1, "i", None, 0), ("u", T1, "i", "Start", 0),
            ("u", dt.datetime(2024, 1, 2), "i", "a>b", 1)]
    r = journey(spark, rows)["u"]
    assert r.channels == ["A", "a>b"]
    assert r.visiting_order == [1, 2, 2, 3]
    assert r.path == "Start > A > a>b > Conversion"


def test_only_null_channels(spark):
    r = journey(spark, [("u", T0, "i", "  ", 0), ("u", None, "i", None, None)])["u"]
    assert r.path == "Start > Null" and r.first_interaction is None and r.last_interaction is None
    assert r.visiting_order == [1, 2]


def test_null_uid_is_one_journey(spark):
    rows = journey(spark, [(None, T0, "i", "A", 0), (None, T1, "i", "B", 1)])
    assert rows[None].path == "Start > A > B > Conversion"


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = [r.x for r in df.select(half_up_ratio("n", "d").alias("x")).collect()]
    assert got == [0.58, 0.13, 0.67, 0.0, None]


def test_no_conversions(spark):
    tp = touches(spark, [("u", T0, "i", "A", 0), ("v", T1, "i", "B", 0)])
    assert TM.first_touch(J.journey_summary(tp)).count() == 0
    shares = {r.channel: r.attribution_percent for r in markov_attribution_from(tp).collect()}
    assert shares == {"A": None, "B": None}


def test_branching_journeys(spark):
    rows = [("u", T0, "i", "A", 0), ("u", T1, "c", "B", 1), ("v", T0, "c", "B", 1)]
    tp = touches(spark, rows)
    m = M.transition_matrix(M.transition_counts(tp))
    for method in (M.DEPTH_FIRST, M.ABSORBING):
        probs = {r.removed_channel: r.probability for r in M.conversion_probability(m, method).collect()}
        assert probs[None] == pytest.approx(1.0)
        eff = {r.channel: r.removal_effect for r in M.removal_effects(M.conversion_probability(m, method)).collect()}
        assert eff == {"A": 0.5, "B": 1.0}


def test_repartitioning_changes_nothing(spark):
    rows = [(f"u{i % 7}", dt.datetime(2024, 1, 1 + i % 5, i % 24), "i", "ABC"[i % 3], int(i % 11 == 0))
            for i in range(200)]
    tp = touches(spark, rows)
    a = sorted(map(tuple, M.transition_counts(tp).collect()))
    b = sorted(map(tuple, M.transition_counts(tp.repartition(13)).collect()))
    assert a == b
    hops = M.state_transitions(tp).count()
    s = J.journey_summary(tp).collect()
    assert hops == sum(r.channel_touches for r in s) + len(s)


def test_absorbing_matches_conversion_rate(spark):
    rows = [(f"u{i % 9}", dt.datetime(2024, 1, 1, i % 24, i % 60), "i", "ABCD"[i % 4], int(i % 7 == 0))
            for i in range(300)]
    tp = touches(spark, rows)
    m = M.transition_matrix(M.transition_counts(tp))
    p = {r.removed_channel: r.probability for r in M.conversion_probability(m, M.ABSORBING).collect()}
    s = J.journey_summary(tp).collect()
    assert p[None] == pytest.approx(sum(1 for r in s if r.conversion == 1) / len(s), abs=1e-12)
    assert all(v <= p[None] + 1e-12 for v in p.values())


def test_hops_across_hour_buckets(spark):
    rows = [("u", dt.datetime(2024, 1, 1, h, m), "i", c, 0)
            for h, m, c in [(9, 0, "A"), (9, 30, "B"), (10, 5, "B"), (12, 0, "C"), (12, 0, "C")]]
    rows += [("u", None, "i", "Z", 0), ("v", dt.datetime(2024, 1, 1, 9), "i", "A", 1)]
    got = {(r.start_state, r.end_state): r.cnt for r in M.transition_counts(touches(spark, rows)).collect()}
    assert got == {("Start", "Z"): 1, ("Z", "A"): 1, ("A", "B"): 1, ("B", "B"): 1, ("B", "C"): 1,
                   ("C", "C"): 1, ("C", "Null"): 1, ("Start", "A"): 1, ("A", "Conversion"): 1}


def test_visit_order_across_hours(spark):
    rows = [("u", dt.datetime(2024, 1, 1, 9, 0), "i", "A", 0), ("u", dt.datetime(2024, 1, 1, 9, 0), "i", "B", 0),
            ("u", dt.datetime(2024, 1, 1, 9, 10), "i", "A", 0), ("u", dt.datetime(2024, 1, 1, 11), "i", "A", 0),
            ("u", None, "i", "A", 0), (None, dt.datetime(2024, 1, 1, 8), "i", "A", 0),
            (None, None, "i", "A", 0)]
    got = {(r.uid, r.time): r.visit_order for r in J.visit_order(touches(spark, rows)).collect()}
    assert got[("u", None)] == 1
    assert got[("u", dt.datetime(2024, 1, 1, 9, 0))] == 2
    assert got[("u", dt.datetime(2024, 1, 1, 9, 10))] == 3
    assert got[("u", dt.datetime(2024, 1, 1, 11))] == 4
    assert (got[(None, None)], got[(None, dt.datetime(2024, 1, 1, 8))]) == (1, 2)
