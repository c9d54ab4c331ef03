"""The five-journey fixture through journeys, touch models, Markov and spend."""

import pytest

from tests.fixtures import GOLDEN_TOUCHES, touches
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import reports as R
from touchcredit.operators import touch as TM
from touchcredit.plans.attribution import markov_attribution_from


@pytest.fixture(scope="module")
def tp(spark):
    return touches(spark, GOLDEN_TOUCHES)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_journeys(tp):
    rows = {r.uid: r for r in J.user_journeys(tp).collect()}
    assert rows["u1"].path == "Start > Email > Search > Conversion"
    assert rows["u2"].path == "Start > Search > Email > Conversion"
    assert rows["u3"].path == "Start > Email > Email > Null"
    assert rows["u5"].path == "Start > Search > Null"
    assert rows["u3"].visiting_order == [1, 2]
    assert (rows["u4"].first_interaction, rows["u4"].last_interaction, rows["u4"].conversion) == \
        ("Email", "Search", 1)


def test_summary_agrees_with_arrays(tp):
    a = {r.uid: (r.first_interaction, r.last_interaction, r.conversion) for r in J.user_journeys(tp).collect()}
    b = {r.uid: (r.first_interaction, r.last_interaction, r.conversion) for r in J.journey_summary(tp).collect()}
    assert a == b


def test_touch_models(tp):
    s = J.journey_summary(tp)
    assert as_map(TM.first_touch(s), "channel", "attribution_percent") == {"Email": 0.67, "Search": 0.33}
    assert as_map(TM.last_touch(s), "channel", "attribution_percent") == {"Email": 0.33, "Search": 0.67}


def test_matrix(tp):
    m = M.transition_matrix(M.transition_counts(tp))
    p = {(r.start_state, r.end_state): r.transition_probability for r in m.collect()}
    assert len(p) == 9
    assert p[("Start", "Email")] == pytest.approx(0.6)
    assert p[("Email", "Email")] == pytest.approx(0.2)
    assert p[("Search", "Conversion")] == pytest.approx(0.5)
    hops = M.state_transitions(tp).count()
    assert hops == 14


@pytest.mark.parametrize("method,full,without,effects,shares", [
    (M.DEPTH_FIRST, 0.34, {"Email": 0.20, "Search": 0.12}, {"Email": 0.41, "Search": 0.65},
     {"Email": 0.39, "Search": 0.61}),
    (M.ABSORBING, 0.60, {"Email": 0.20, "Search": 0.15}, {"Email": 0.67, "Search": 0.75},
     {"Email": 0.47, "Search": 0.53}),
])
def test_markov(tp, method, full, without, effects, shares):
    m = M.transition_matrix(M.transition_counts(tp))
    probs = {r.removed_channel: r.probability for r in M.conversion_probability(m, method).collect()}
    assert probs[None] == pytest.approx(full)
    for c, v in without.items():
        assert probs[c] == pytest.approx(v)
    eff = M.removal_effects(M.conversion_probability(m, method))
    assert as_map(eff, "channel", "removal_effect") == effects
    assert as_map(markov_attribution_from(tp, method), "channel", "attribution_percent") == shares


def test_depth_first_is_order_dependent():
    graph = {"Start": [("Search", 0.4), ("Email", 0.6)],
             "Email": [("Search", 0.4), ("Null", 0.2), ("Email", 0.2), ("Conversion", 0.2)],
             "Search": [("Null", 0.25), ("Email", 0.25), ("Conversion", 0.5)]}
    assert M.depth_first_value(graph) == pytest.approx(0.34)
    ascending = {s: sorted(e) for s, e in graph.items()}
    assert M.depth_first_value(ascending) == pytest.approx(0.44)


def test_self_loop_journey(spark):
    rows = [("a", None, "x", "A", 0), ("a", None, "x", "A", 1)]
    m = M.transition_matrix(M.transition_counts(touches(spark, rows)))
    probs = {r.removed_channel: r.probability for r in M.conversion_probability(m, M.DEPTH_FIRST).collect()}
    assert probs[None] == pytest.approx(0.5)
    probs = {r.removed_channel: r.probability for r in M.conversion_probability(m, M.ABSORBING).collect()}
    assert probs[None] == pytest.approx(1.0)


def test_reports(tp):
    s = J.journey_summary(tp)
    assert as_map(R.base_conversion_rate(s), "interaction_type", "count") == {"Conversion": 3, "Impression": 2}
    by_date = {str(r.date): r["count"] for r in R.conversions_by_date(tp).collect()}
    assert by_date == {"2024-01-01": 1, "2024-01-02": 2}
