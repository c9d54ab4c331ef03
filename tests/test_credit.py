"""Credit variants against plain calculations over whole journeys, on made-up random touches."""

import datetime as dt
import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.fixtures import touches
from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.plans.credit import TRANSITIONS_FUNCTION

START = dt.datetime(2024, 1, 1)


def make_rows(seed=5, users=40):
    """Touches with repeated rows, equal times, case variants and missing values."""
    pick = random.Random(seed)
    rows = []
    for _ in range(400):
        time = None if pick.random() < 0.04 else START + dt.timedelta(hours=6 * pick.randrange(400))
        rows.append((pick.choice([None, *[f"u{i}" for i in range(users)]]), time, "i",
                     pick.choice(["Email", "email", "Search", " Search", "Social", "null", None, "Null"]),
                     pick.choice([0, 0, 0, 1, None])))
    return rows + rows[:30]


def journeys_of(rows):
    """(uid, ordered [(time, flag, channel)]) as plain lists."""
    users = defaultdict(list)
    for uid, time, _, channel, flag in rows:
        channel = channel and channel.strip()
        users[uid].append((time, flag, None if channel == "Null" else channel))
    return {uid: sorted(found, key=lambda t: tuple((x is not None, x or 0) if not isinstance(x, str) else (True, x)
                                                   for x in t[:2]) + ((t[2] is not None, t[2] or ""),))
            for uid, found in users.items()}


def shares_of(paths):
    """Exact shares from (channels, converted) pairs."""
    won = [c for c, converted in paths if converted]
    out = {}
    for model, place in (("first_touch", 0), ("last_touch", -1)):
        for channel, n in Counter(c[place] for c in won if c).items():
            out[model, channel] = n / len(won)
    hops = defaultdict(Counter)
    for channels, converted in paths:
        states = ["Start", *channels, "Conversion" if converted else "Null"]
        for a, b in zip(states, states[1:]):
            hops[a][b] += 1
    graph = {a: sorted(((b, n / sum(to.values())) for b, n in to.items()), reverse=True) for a, to in hops.items()}
    channels = sorted({c for path, _ in paths for c in path})
    full, *rest = M.depth_first_values(graph, channels)
    effects = [(full - p) / full if full else None for p in rest]
    for channel, effect in zip(channels, effects):
        out["markov_chain", channel] = effect / sum(effects) if full and sum(effects) else None
    return out


def whole_paths(rows, fold=False):
    paths = []
    for found in journeys_of(rows).values():
        flags = [f for _, f, _ in found if f is not None]
        channels = [c.lower() if fold else c for _, _, c in found if c is not None]
        paths.append((channels, bool(flags) and flags[-1] == 1))
    return paths


def by_key(df, *values):
    return {(r.attribution_model, r.channel): tuple(r[v] for v in values) for r in df.collect()}


def busy_rows():
    """Two users with many touches within an hour, around its borders and 30 days apart to the second."""
    pick = random.Random(8)
    return [(pick.choice([None, "busy", "busy", "calm"]),
             START + dt.timedelta(days=pick.choice([0, 1, 30, 31, 60]), seconds=pick.choice([0, 1, 2, 1800, 3598, 3599, 3600, 3601])), "i",
             pick.choice(["Email", "Search", "Social", None]), int(pick.random() < 0.2)) for _ in range(300)] + [
        ("idle", START + dt.timedelta(seconds=n), "i", "Email", 0) for n in (5, 5, 3599, 3600)]


@pytest.mark.parametrize("make", [make_rows, busy_rows])
def test_window_attribution(spark, make):
    rows, back, paths = make(), dt.timedelta(days=30), []
    for found in journeys_of([r for r in rows if r[1]]).values():
        ends = [i for i, t in enumerate(found) if t[1] == 1]
        for i in ends or [len(found) - 1]:
            paths.append(([c for t, _, c in found[:i + 1] if c is not None and t >= found[i][0] - back], bool(ends)))
    got = by_key(C.window_attribution(C.window_hops(touches(spark, rows))), "attribution_percent")
    wanted = shares_of(paths)
    assert got.keys() == wanted.keys()
    for key, (share,) in got.items():  # Markov shares are rounded twice
        assert share == pytest.approx(wanted[key], abs=0.02 if key[0] == "markov_chain" else 0.005001)


def test_folded_shares(spark):
    rows = make_rows()
    log = touches(spark, rows)
    got = by_key(C.folded_shares(C.single_touch_credits(J.journey_summary(log)), M.transition_counts(log)),
                 "merged_share", "main_share", "spellings")
    merged, alone = shares_of(whole_paths(rows, fold=True)), shares_of(whole_paths(rows))
    assert got.keys() == merged.keys()
    for (model, channel), (share, main, spellings) in got.items():
        assert share == pytest.approx(merged[model, channel], abs=1e-9)
        assert main == pytest.approx(max(s for (m, c), s in alone.items() if m == model and c.lower() == channel), abs=1e-9)
        assert spellings == (2 if channel == "email" else 1)


def test_standard_errors(spark):
    rows = make_rows()
    log = touches(spark, rows).withColumn("part", C.user_part())
    keys = ["uid", "part"]
    got = by_key(C.standard_errors(C.single_touch_credits(J.journey_summary(log, keys), ["part"]),
                                   M.transition_counts(log, keys, by=["part"])), "share", "standard_error")

    def part(uid):
        return int(hashlib.md5(uid.encode()).hexdigest()[0], 16) if uid else 0

    full = shares_of(whole_paths(rows))
    partial = [shares_of(whole_paths([r for r in rows if part(r[0]) != p])) for p in range(16)]
    assert got.keys() == full.keys()
    for key, (share, error) in got.items():
        found = [p.get(key) or 0.0 for p in partial]
        mean = sum(found) / 16
        assert share == pytest.approx(full[key], abs=1e-9)
        assert error == pytest.approx(math.sqrt(15 / 16 * sum((x - mean) ** 2 for x in found)), abs=1e-9)


def test_fractional_shares(spark):
    rows = make_rows()
    credit, won = Counter(), 0
    for found, (_, converted) in zip(journeys_of(rows).values(), whole_paths(rows)):
        won += converted
        led = [(t, c) for t, _, c in found if c is not None] if converted else []
        times = [t for t, _ in led if t]
        ages = [(max(times) - (t or min(times))).total_seconds() / 604800 if times else 0 for t, _ in led]
        for age, (_, channel) in zip(ages, led):
            credit["linear", channel] += 1 / len(led)
            credit["time_decay", channel] += 2 ** -age / sum(2 ** -a for a in ages)
        for channel in {c for _, c in led}:
            credit["shapley", channel] += 1 / len({c for _, c in led})
    got = by_key(C.fractional_shares(touches(spark, rows)), "attribution_percent")
    assert got.keys() == credit.keys()
    for key, (share,) in got.items():
        assert share == pytest.approx(credit[key] / won, abs=0.005001)


def test_transitions_function(spark):
    spark.sql(TRANSITIONS_FUNCTION)
    spark.sql(TRANSITIONS_FUNCTION)
    for path, hops in ((" Start > A >A> Null", ["Start > A", "A > A", "A > Null"]), ("A", []), ("", []),
                       ("A > > B", ["A > ", " > B"]), (None, None)):
        assert spark.sql("SELECT get_transition_array(:path) AS hops", {"path": path}).first().hops == hops
