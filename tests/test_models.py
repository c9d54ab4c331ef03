"""Context models, changes of outcome, the budget split, samples and column profiles against plain calculations."""

import datetime as dt
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import touches
from touchcredit.operators import contexts as X
from touchcredit.operators import markov as M
from touchcredit.operators import paths as P
from touchcredit.operators import reports as R
from touchcredit.operators import response


@pytest.fixture(scope="module")
def log():
    """Made-up touches: a heavy user over many hours, equal times, missing times, flags and channels."""
    rng, found = random.Random(4), []
    for i in range(700):
        uid = rng.choice(["heavy", "heavy", None, *[f"u{n}" for n in range(60)]])
        time = None if rng.random() < 0.02 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=20 * rng.randrange(400))
        found.append((uid, time, "i", rng.choice(["A", "A", "B", " C", None]), rng.choice([0, 0, 0, 1, None])))
    return found


def sequences(log):
    """The states of each journey."""
    journeys = {}
    for uid, time, _, channel, flag in log:
        channel = channel and channel.strip()
        journeys.setdefault(uid, []).append((time is not None, time or dt.datetime.min, -1 if flag is None else flag, channel or ""))
    found = {}
    for uid, listed in journeys.items():
        flags = [t[2] for t in sorted(listed) if t[2] >= 0]
        found[uid] = ["Start", *[t[3] for t in sorted(listed) if t[3]], "Conversion" if flags and flags[-1] == 1 else "Null"]
    return found


@pytest.mark.parametrize("order", [1, 3])
def test_context_models(spark, log, order):
    paths = sequences(log)
    expected = Counter((uid, tuple(s[max(0, i - order):i]), s[i]) for uid, s in paths.items() for i in range(1, len(s)))
    hops = X.context_hops(touches(spark, log), order)
    assert Counter((r.uid, tuple(r.context), r.end_state) for r in hops.collect()) == expected
    counts = Counter()
    for (_, context, end), n in expected.items():
        counts[context, end] += n
    places = {c: i for i, c in enumerate(dict.fromkeys(c for c, _ in counts))}
    found = {r.removed_channel: r.probability for r in X.conversion_probabilities(X.context_counts(hops), order).collect()}
    assert set(found) == {None, "A", "B", "C"}
    for removed, probability in found.items():
        leave, convert = np.eye(len(places)), np.zeros(len(places))
        for (context, end), n in counts.items():
            p = n / sum(m for (c, _), m in counts.items() if c == context)
            if end == "Conversion":
                convert[places[context]] += p
            elif end not in ("Null", removed):
                leave[places[context], places[(*context, end)[-order:]]] -= p
        assert probability == pytest.approx(np.linalg.solve(leave, convert)[places["Start",]], abs=1e-9)
    assert found[None] == pytest.approx(sum(s[-1] == "Conversion" for s in paths.values()) / len(paths), abs=1e-9)
    if order == 1:
        matrix = M.transition_matrix(M.transition_counts(touches(spark, log)))
        dense = {r.removed_channel: r.probability for r in M.conversion_probability(matrix, M.ABSORBING).collect()}
        assert found == pytest.approx(dense, abs=1e-9)


def test_order_losses(spark, log):
    held = {uid: uid is not None and hashlib.md5(uid.encode()).hexdigest()[0] in "0123" for uid in sequences(log)}
    hops = [(uid, tuple(s[max(0, i - 2):i]), s[i]) for uid, s in sequences(log).items() for i in range(1, len(s))]
    follow = {}
    for uid, context, end in hops:
        for k in range(len(context) + 1):
            if not held[uid]:
                follow.setdefault(context[len(context) - k:], Counter())[end] += 1
    loss, tested = [0.0] * 3, 0
    for uid, context, end in hops:
        if held[uid]:
            tested, p = tested + 1, 1 / len({h[2] for h in hops})
            for k in range(3):
                seen = follow.get(context[len(context) - k:]) if k <= len(context) else None
                if seen:
                    p = (seen[end] + len(seen) * p) / (sum(seen.values()) + len(seen))
                loss[k] -= math.log(p)
    frame = X.context_hops(touches(spark, log), 2)
    out = F.coalesce(F.substring(F.md5("uid"), 1, 1).isin(*"0123"), F.lit(False))
    found = sorted(map(tuple, X.order_losses(frame, out, 2).collect()))
    assert [(k, n) for k, n, _, _ in found] == [(k, tested) for k in range(3)]
    assert [x[2] for x in found] == pytest.approx([x / tested for x in loss])
    assert [x[3] for x in found] == [x == min(loss) for x in loss]
    assert [tuple(r)[1:] for r in X.order_losses(frame, F.lit(False), 1).collect()] == [(0, None, False)] * 2


def test_samples_are_never_empty(spark, log):
    frame = touches(spark, log)
    assert P.sample_users(frame, rate=1e-9).select("uid").distinct().count() == 1
    assert P.sample_users(frame, rate=1.0).count() == len(log)


def test_column_profile(spark):
    rows = [("a", [1], {"x": 1.0}), ("a", [1, 2], None), (None, None, {}), ("A ", [], {})]
    table = spark.createDataFrame(rows, "k string, v array<int>, m map<string,double>")
    assert sorted(map(tuple, R.column_profile({"t": table, "none": table.limit(0).select("k")}).collect())) == [
        ("none", "k", 1, "string", 0, 0, 0), ("t", "k", 1, "string", 4, 1, 2), ("t", "m", 3, "map<string,double>", 4, 1, None),
        ("t", "v", 2, "array<int>", 4, 1, 3)]


def test_response_credit_is_most_likely(spark, log):
    listed = [(uid, time.timestamp() / 86_400, channel and channel.strip(), flag) for uid, time, _, channel, flag in log if time]
    end = math.floor(max(t[1] for t in listed)) + 1
    names = ["A", "B", "C"]
    exposure = np.array([sum(1 - math.exp(-(end - t) / 7) for _, t, c, _ in listed if c == name) for name in names])
    won = [(uid, t) for uid, t, _, flag in listed if flag == 1]
    rates = np.array([[sum(math.exp(-(at - t) / 7) / 7 for u, t, c, _ in listed if u == uid and c == name and t <= at) for name in names]
                      for uid, at in won])
    rates = rates[rates.sum(axis=1) > 0]
    b = np.ones(3)
    for _ in range(20_000):
        b *= (rates / (rates @ b)[:, None]).sum(axis=0) / exposure
    found = {r.channel: r for r in response.response_credit(touches(spark, log)).collect()}
    for name, x, e in zip(names, b, exposure, strict=True):
        assert found[name].touches == sum(t[2] == name for t in listed)
        assert found[name].conversions_per_touch == pytest.approx(x, rel=1e-4, abs=1e-6)
        assert found[name].attribution_percent == pytest.approx(x * e / len(rates), rel=1e-4, abs=1e-6)
    none = response.response_credit(touches(spark, [(u, t, i, c, 0) for u, t, i, c, _ in log]))
    assert {(r.conversions_per_touch, r.attribution_percent) for r in none.collect()} == {(0.0, None)}
    assert response.response_credit(touches(spark, log).limit(0)).count() == 0
