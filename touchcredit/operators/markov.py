"""Markov-chain attribution.

Journeys become state sequences ``Start > c1 > ... > cn > Conversion|Null``.
Counting adjacent pairs gives a first-order transition matrix; removing one
channel at a time (edges out of it dropped, edges into it sent to ``Null``)
and comparing the probability of reaching ``Conversion`` from ``Start`` gives
each channel's removal effect, normalised into a share.

Only the counting touches event-sized data.  It moves every touch once, to the
others of its journey, and counts hops and first and last channels there; the
result has at most (C + 1)^2 edges for C channels.  Each graph's edge list, never
data rows, goes to one task that solves it in full and with each channel removed.

Every operator accepts ``by``: extra key columns (such as a week) that split
the graph into independent graphs fitted side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.channels import CONVERSION, NULL_STATE, START
from touchcredit.functions.rounding import half_up_ratio, hundredths
from touchcredit.operators.journeys import BUSY_TOUCHES, busy_apart, journey_summary, resolved_touches, terminal_state
from touchcredit.operators.touch import FIRST_TOUCH, LAST_TOUCH, MARKOV_CHAIN
from touchcredit.session import settle

# The solvers run inside Python workers; shipping this module's functions by
# value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH_FIRST = "depth_first"
ABSORBING = "absorbing"


def _touch_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(F.col("time").asc_nulls_first(),
                                             F.col("conversion").asc_nulls_first(),
                                             F.col("channel").asc_nulls_first())


def state_transitions(touchpoints: DataFrame, keys: Sequence[str] = ("uid",),
                      resolved: bool = False) -> DataFrame:
    """One row per hop: (keys..., step, start_state, end_state), steps 1..n+1 per journey."""
    keys = list(keys)
    t = touchpoints if resolved else resolved_touches(touchpoints, keys)
    w = _touch_window(keys)
    inner = (t.where(F.col("channel").isNotNull())
             .select(*keys, F.row_number().over(w).cast("int").alias("step"),
                     F.coalesce(F.lag("channel").over(w), F.lit(START)).alias("start_state"),
                     F.col("channel").alias("end_state")))
    summary = journey_summary(t, keys, resolved=True)
    last = summary.select(*keys, (F.col("channel_touches") + 1).cast("int").alias("step"),
                          F.coalesce("last_interaction", F.lit(START)).alias("start_state"),
                          terminal_state(F.col("conversion")).alias("end_state"))
    return inner.unionByName(last)


def transition_counts(touchpoints: DataFrame, keys: Sequence[str] = ("uid",), by: Sequence[str] = (),
                      resolved: bool = False, busy: int = BUSY_TOUCHES) -> DataFrame:
    """Hop counts per (by..., start_state, end_state)."""
    return hops_of(journey_counts(touchpoints, keys, by, resolved, busy))


def journey_counts(touchpoints: DataFrame, keys: Sequence[str] = ("uid",), by: Sequence[str] = (),
                   resolved: bool = False, busy: int = BUSY_TOUCHES) -> DataFrame:
    """All that the three models need of journeys: (by..., attribution_model, start_state, end_state, cnt).

    Rows without a model count hops (``hops_of``), the others converting journeys per first or last channel
    (``credits_of``).  One window per journey finds them all, so touches are shuffled once.  Journeys with more than
    ``busy`` touches are counted by the hour instead, by many tasks.
    """
    keys, by = list(keys), list(by)
    t = touchpoints if resolved else resolved_touches(touchpoints, keys)
    long, short = busy_apart(t, keys, busy)
    found = _counts_in_order(short, keys, by)
    if long is not None:
        found = found.unionByName(_counts_by_hour(long, keys, by))
    return found.groupBy(*by, "attribution_model", "start_state", "end_state").agg(F.sum("cnt").cast("long").alias("cnt"))


def hops_of(counts: DataFrame) -> DataFrame:
    """The hop counts among ``journey_counts``: (by..., start_state, end_state, cnt)."""
    return counts.where(F.col("attribution_model").isNull()).drop("attribution_model")


def credits_of(counts: DataFrame) -> DataFrame:
    """Converting journeys per first and last channel among ``journey_counts``: (by..., attribution_model, channel, n)."""
    return (counts.where(F.col("attribution_model").isNotNull()).drop("start_state")
            .withColumnsRenamed({"end_state": "channel", "cnt": "n"}))


def _count(model: str | None, start: Column | None, end: Column, cnt: Column) -> Column:
    return F.struct(F.lit(model).cast("string").alias("attribution_model"),
                    (F.lit(None).cast("string") if start is None else start).alias("start_state"),
                    end.alias("end_state"), cnt.cast("long").alias("cnt"))


def _ending(first: Column, last: Column, conversion: Column) -> list[Column]:
    """What the end of a journey adds: its last hop and, if it converted, its first and last channel."""
    won = F.coalesce(conversion == 1, F.lit(False))
    return [_count(None, F.coalesce(last, F.lit(START)), terminal_state(conversion), F.lit(1)),
            _count(FIRST_TOUCH, None, first, won), _count(LAST_TOUCH, None, last, won)]


def _counts_in_order(t: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Counts of journeys whose touches are put in order by one task each."""
    order = _touch_window(keys)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    touches = t.select(*by, "channel", F.last("channel", ignorenulls=True).over(before).alias("previous"),
                       F.first("channel", ignorenulls=True).over(so_far).alias("first"),
                       F.last("conversion", ignorenulls=True).over(so_far).alias("flag"),
                       F.lead(F.lit(1)).over(order).isNull().alias("closes"))
    hop = _count(None, F.coalesce("previous", F.lit(START)), F.col("channel"), F.col("channel").isNotNull())
    ending = _ending(F.col("first"), F.coalesce("channel", "previous"), F.col("flag"))
    return touches.select(*by, F.inline(F.when(F.col("closes"), F.array(hop, *ending)).otherwise(F.array(hop)))).where("cnt > 0")


def _counts_by_hour(t: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The same counts for journeys with very many touches.

    Identical touches are collapsed first (map-side), so bursts of equal
    touches cost one row each; the copies come back as self-loops.  The
    ordering windows run per (journey, hour of time) rather than per
    journey, so a journey holding a large share of all touches is spread over
    many tasks.  Hops that cross an hour boundary are recovered from the first
    and last touch of each hour with a window over those few rows per journey.
    """
    distinct = (t.where(F.col("channel").isNotNull())
                .groupBy(*keys, "time", "conversion", "channel")
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("bucket", F.date_trunc("hour", "time")))
    w_in = _touch_window([*keys, "bucket"])
    marked = distinct.select(*keys, "bucket", "time", "conversion", "channel", "n",
                             F.lag("channel").over(w_in).alias("prev"),
                             F.lead("channel").over(w_in).alias("next"))
    # Each row gives the hop into it within the hour, if there is one, and a self-loop per further copy.
    channel = F.col("channel")
    inner = marked.select(*by, F.inline(F.array(_count(None, F.col("prev"), channel, F.col("prev").isNotNull()),
                                                _count(None, channel, channel, F.col("n") - 1))))
    edges = marked.where(F.col("prev").isNull() | F.col("next").isNull()).select(
        *keys, "bucket", "channel", F.col("prev").isNull().alias("is_first"),
        F.col("next").isNull().alias("is_last"))
    w_edges = Window.partitionBy(*keys).orderBy(F.col("bucket").asc_nulls_first(), F.col("is_last").asc())
    entered = (edges.select(*by, "is_first", "channel",
                            F.coalesce(F.lag("channel").over(w_edges), F.lit(START)).alias("before"))
               .where(F.col("is_first"))
               .select(*by, F.inline(F.array(_count(None, F.col("before"), channel, F.lit(1))))))
    ends = journey_summary(t, keys, resolved=True).select(
        *by, F.inline(F.array(*_ending(F.col("first_interaction"), F.col("last_interaction"), F.col("conversion")))))
    return inner.unionByName(entered).unionByName(ends).where("cnt > 0")


def transition_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """P(a -> b) = cnt(a, b) / cnt(a, any) over observed pairs, unrounded."""
    by = list(by)
    total = F.sum("cnt").over(Window.partitionBy(*by, "start_state"))
    return counts.select(*by, "start_state", "end_state",
                         (F.col("cnt") / total).cast("double").alias("transition_probability"))


def matrix_check(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outgoing probability per state, rounded half-up to 2 decimals (1.0 when sound)."""
    return (matrix.groupBy(*by, "start_state")
            .agg(F.round(F.sum("transition_probability"), 2).alias("total_probability")))


def matrix_wide(matrix: DataFrame) -> DataFrame:
    """One row per start state with its probabilities by end state, a map.

    Channel names are data, so they are keys and not column names: names that differ only in case stay
    apart, and any number of them fits.  Pairs never observed are absent.
    """
    cell = F.struct("end_state", "transition_probability")
    return matrix.groupBy("start_state").agg(
        F.map_from_entries(F.array_sort(F.collect_list(cell))).alias("probability_by_end_state"))


def _edges_sorted(df: DataFrame, group: Sequence[str]) -> DataFrame:
    edge = F.struct(F.col("end_state"), F.col("transition_probability").alias("probability"))
    return df.groupBy(*group).agg(F.sort_array(F.collect_list(edge), asc=False).alias("edges"))


def transition_graph(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adjacency list per start state, edges sorted by end_state descending."""
    return _edges_sorted(matrix, [*by, "start_state"])


def channel_states(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every channel state of the graph: any state but Start, Conversion and Null."""
    by = list(by)
    starts = matrix.select(*by, F.col("start_state").alias("removed_channel"))
    ends = matrix.select(*by, F.col("end_state").alias("removed_channel"))
    return (starts.unionByName(ends)
            .where(~F.col("removed_channel").isin(START, CONVERSION, NULL_STATE))
            .distinct())


def scenario_edges(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges of every removal scenario: (by..., removed_channel, start_state, end_state, transition_probability).

    ``removed_channel`` NULL is the full graph.  For a removed channel c the
    edges out of c are dropped and the edges into c end in Null instead, with
    their probability kept (no renormalisation).
    """
    by = list(by)
    matrix = settle(matrix)
    # A graph's channels are gathered once, in one row per graph.
    removable = channel_states(matrix, by).groupBy(*by).agg(F.collect_list("removed_channel").alias("channels"))
    edges = matrix.join(removable, by) if by else matrix.join(removable, F.lit(True))
    removed = (edges.select("*", F.explode("channels").alias("removed_channel"))
               .where(F.col("start_state") != F.col("removed_channel"))
               .select(*by, "removed_channel", "start_state",
                       F.when(F.col("end_state") == F.col("removed_channel"), F.lit(NULL_STATE))
                       .otherwise(F.col("end_state")).alias("end_state"), "transition_probability"))
    full = matrix.select(*by, F.lit(None).cast("string").alias("removed_channel"),
                         "start_state", "end_state", "transition_probability")
    return full.unionByName(removed)


def transition_graph_removed(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adjacency lists of each channel-removed graph (edges by end_state, then probability, descending)."""
    edges = scenario_edges(matrix, by).where(F.col("removed_channel").isNotNull())
    return _edges_sorted(edges, [*by, "removed_channel", "start_state"])


def depth_first_value(adjacency: dict[str, list[tuple[str, float]]], start: str = START) -> float:
    """Value of ``start`` by the cycle-dropping depth-first evaluation.

    v(Conversion) = 1 and v(Null) = 0.  Evaluating s puts it on the path and
    walks its edges in the given order: an edge to s itself or to a state on
    the path adds 0; otherwise it adds p * v(t), with v(t) taken from the cache
    or evaluated now.  v(s) is then cached (and reused in any later context)
    and s leaves the path.  A state without edges is worth 0.  An explicit
    stack replaces recursion so long chains cannot overflow.
    """
    cache: dict[str, float] = {CONVERSION: 1.0, NULL_STATE: 0.0}
    if start in cache:
        return cache[start]
    on_path = {start}
    stack: list[list] = [[start, 0, 0.0]]
    while stack:
        frame = stack[-1]
        state, i, acc = frame
        edges = adjacency.get(state, ())
        descended = False
        while i < len(edges):
            target, p = edges[i]
            if target == state or target in on_path:
                i += 1
            elif target in cache:
                acc += p * cache[target]
                i += 1
            else:
                frame[1], frame[2] = i, acc
                stack.append([target, 0, 0.0])
                on_path.add(target)
                descended = True
                break
        if descended:
            continue
        cache[state] = acc
        on_path.discard(state)
        stack.pop()
        if stack:
            parent = stack[-1]
            target, p = adjacency[parent[0]][parent[1]]
            parent[2] += p * cache[state]
            parent[1] += 1
    return cache[start]


Adjacency = dict[str, list[tuple[str, float]]]


def without(adjacency: Adjacency, channel: str) -> Adjacency:
    """The graph with a channel removed: its edges dropped, edges into it ending in Null."""
    redirected = {s: [(NULL_STATE if t == channel else t, p) for t, p in edges]
                  for s, edges in adjacency.items() if s != channel}
    for edges in redirected.values():
        edges.sort(reverse=True)
    return redirected


def depth_first_values(adjacency: Adjacency, channels: Sequence[str]) -> list[float]:
    """The value of Start in the full graph and then without each channel."""
    return [depth_first_value(adjacency), *(depth_first_value(without(adjacency, c)) for c in channels)]


def absorbing_values(adjacency: Adjacency, channels: Sequence[str]) -> list[float]:
    """Probability of ending in Conversion from Start, in the full graph and without each channel.

    Only states that can reach Conversion matter; over these, N = (I - Q)^-1 counts expected visits.
    Journeys that pass through c are those that ever visit c, N[start, c] / N[c, c] of all, times
    the probability of converting from c.  Removing c loses exactly them, so one inverse serves all.
    """
    reverse: dict[str, set[str]] = {}
    for s, edges in adjacency.items():
        for t, _ in edges:
            reverse.setdefault(t, set()).add(s)
    reach, frontier = set(), [CONVERSION]
    while frontier:
        for s in reverse.get(frontier.pop(), ()):
            if s not in reach and s not in (CONVERSION, NULL_STATE):
                reach.add(s)
                frontier.append(s)
    if START not in reach:
        return [0.0] * (len(channels) + 1)
    index = {s: i for i, s in enumerate(sorted(reach))}
    leave, convert = np.eye(len(index)), np.zeros(len(index))
    for s, i in index.items():
        for t, p in adjacency.get(s, ()):
            if t == CONVERSION:
                convert[i] += p
            elif t in index:
                leave[i, index[t]] -= p
    visits = np.linalg.inv(leave)
    value, start = visits @ convert, index[START]
    lost = {c: visits[start, i] / visits[i, i] * value[i] for c, i in index.items()}
    return [float(value[start]), *(float(value[start] - lost.get(c, 0.0)) for c in channels)]


SOLVERS = {DEPTH_FIRST: depth_first_values, ABSORBING: absorbing_values}


def conversion_probability(matrix: DataFrame, method: str = DEPTH_FIRST,
                           by: Sequence[str] = ()) -> DataFrame:
    """P(Start reaches Conversion) per scenario: (by..., removed_channel, probability).

    ``removed_channel`` NULL is the full graph.  Each graph's edges go to one task once, and the
    solver there removes its channels in turn.
    """
    by = list(by)
    solver = SOLVERS[method]
    schema = T.StructType([*[matrix.schema[c] for c in by],
                           T.StructField("removed_channel", T.StringType()),
                           T.StructField("probability", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency: Adjacency = {}
        for s, t, p in zip(pdf["start_state"], pdf["end_state"], pdf["transition_probability"]):
            adjacency.setdefault(s, []).append((t, float(p)))
        for edges in adjacency.values():
            edges.sort(reverse=True)
        channels = sorted({*pdf["start_state"], *pdf["end_state"]} - {START, CONVERSION, NULL_STATE})
        found = pd.DataFrame({"removed_channel": [None, *channels], "probability": solver(adjacency, channels)})
        for place, c in enumerate(by):
            found.insert(place, c, [pdf[c].iloc[0]] * len(found))
        return found

    return matrix.groupBy(*by).applyInPandas(solve, schema)


def removal_effects(probabilities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(P - P_c) / P per channel, rounded half-up to 2 decimals; NULL when P is 0."""
    by = list(by)
    full = F.max(F.when(F.col("removed_channel").isNull(), F.col("probability"))) \
        .over(Window.partitionBy(*by))
    joined = probabilities.withColumn("p_full", full).where(F.col("removed_channel").isNotNull())
    effect = F.when(F.col("p_full") != 0,
                    F.round((F.col("p_full") - F.col("probability")) / F.col("p_full"), 2))
    return joined.select(*by, F.col("removed_channel").alias("channel"),
                         F.col("probability").alias("probability_without"),
                         effect.alias("removal_effect"), "p_full")


def markov_shares(effects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rounded effect / sum of rounded effects, rounded half-up to 2 decimals.

    NULL for every channel of a graph whose effects sum to 0 or NULL.
    """
    by = list(by)
    h = hundredths("removal_effect")
    total = F.sum(h).over(Window.partitionBy(*by))
    return effects.select(*by, F.lit(MARKOV_CHAIN).alias("attribution_model"), "channel",
                          half_up_ratio(h, total).alias("attribution_percent"),
                          *[c for c in ("probability_without", "removal_effect", "p_full")
                            if c in effects.columns])
