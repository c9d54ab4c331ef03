"""Stretches of text that repeat themselves with a period, found on the suffix array of the words.

A run is a stretch of words in which words ``period`` apart are equal, at least two periods long, and which no
neighbouring word extends.  Each run ends with a square (a word sequence written twice) that the next word
doesn't continue.  The two halves of such a square start two suffixes with exactly one period of words in common.

So for each interval of the suffix array whose suffixes share ``depth`` words, every suffix i in the smaller part of
it is held against the places of suffixes i + depth and i - depth in the array: if one lies in the other part, a square ends
there.  Rotating the square to the left as far as words agree gives the run.  No tree is built; an interval is two
positions in an array.

Many documents are indexed at once.  Their words are numbered apart, so suffixes of different documents share nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"
TOGETHER = 100_000  # words indexed at once, unless one text has more


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, place of each suffix, words shared with the suffix before in that order).

    Prefix doubling: suffixes are grouped by their first 1, 2, 4, ... words, and only groups of several are sorted
    again.  The groups of each round are kept; from them the shared lengths follow, largest step first.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.diff(words[order], prepend=-1))
    group = np.full(n + 1, -1, np.int32)  # the end of the text comes before every word
    group[order] = np.repeat(first, np.diff(first, append=n))
    rounds, step = [group.copy()], 1
    while True:
        known = group[order]
        shared = np.zeros(n + 1, bool)
        shared[1:n] = known[1:] == known[:-1]
        open_places = np.flatnonzero(shared[:-1] | shared[1:])
        if not len(open_places):
            break
        suffixes = order[open_places]
        key = (known[open_places].astype(np.int64) << 32) + group[np.minimum(suffixes + step, n)] + 1
        by_key = np.argsort(key, kind="stable")
        key, suffixes = key[by_key], suffixes[by_key]
        order[open_places] = suffixes
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        group[suffixes] = np.repeat(open_places[starts], np.diff(starts, append=len(key)))
        rounds.append(group.copy())
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        equal = np.flatnonzero(rounds[k][left] == rounds[k][right])
        common[equal + 1] += 1 << k
        left[equal] += 1 << k
        right[equal] += 1 << k
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, place, common


def _parts(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(k, low, high) for each border k between suffixes that share words.

    Suffixes low to k - 1 and k to high - 1 are the two parts of an interval that shares exactly ``common[k]`` words across k.
    """
    low, high, stack = [0] * len(common), [len(common)] * len(common), []
    for k, depth in enumerate(common.tolist()):
        while stack and stack[-1][1] >= depth:
            high[stack.pop()[0]] = k
        low[k] = stack[-1][0] if stack else 0
        stack.append((k, depth))
    borders = np.flatnonzero(common)
    return borders, np.array(low)[borders], np.array(high)[borders]


def _squares(words: np.ndarray, least: int, step: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, half length) of each square that the next word doesn't continue and that lies in a run of ``least`` words."""
    order, place, common = suffix_array(words)
    border, low, high = _parts(common)
    left_smaller = border - low <= high - border
    start = np.where(left_smaller, low, border)
    size = np.where(left_smaller, border - low, high - border)
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(step, total[-1] + step, step), side="right") if len(total) else []
    at = 0
    for cut in cuts:
        cut = max(int(cut), at + 1)
        part = slice(at, min(cut, len(size)))
        at = part.stop
        if part.start >= part.stop:
            continue
        n = size[part]
        pair = np.repeat(np.arange(part.start, part.stop), n)
        suffix = order[np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)]
        depth = common[border[pair]]
        other_low = np.where(left_smaller, border, low)[pair]
        other_high = np.where(left_smaller, high, border)[pair]
        for offset in (depth, -depth):
            other = suffix + offset
            there = np.flatnonzero((other >= 0) & (other < len(words)))
            found = place[other[there]]
            there = there[(found >= other_low[there]) & (found < other_high[there])]
            square, half = np.minimum(suffix[there], other[there]), depth[there]
            # Squares shorter than a run has to be must rotate to the left as often as words are missing.
            turned = 0
            while len(square):
                short = 2 * half + turned < least
                if not short.any():
                    break
                turned += 1
                before = square - turned
                keep = ~short | ((before >= 0) & (words[before] == words[before + half]))
                square, half = square[keep], half[keep]
            yield square, half


def _first_equal(words: np.ndarray, start: int, period: int, bound: int) -> int:
    """The smallest position, ``bound`` at least, from which on all words up to ``start`` equal those a period later."""
    block = 16
    while start > bound:
        low = max(bound, start - block)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, block = low, block * 4
    return start


def periodic_runs(texts: list[list[bytes]], least: int) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs of ``least`` words or more as (start, length, smallest period), in order."""
    numbers: list[int] = []
    base, borders = 0, [0]
    for text in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(word, len(known) + base) for word in text]
        base += len(known)
        borders.append(len(numbers))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(numbers) < 2:
        return runs
    words = np.array(numbers, np.int64)
    found = [np.stack(s) for s in _squares(words, least)]
    squares = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    ends = squares[0] + 2 * squares[1]
    in_order = np.lexsort((squares[1], ends))
    text_of = np.searchsorted(borders, squares[0], side="right") - 1
    here: list[tuple[int, int]] = []  # (start, period) of the runs that end at the same word
    last_end = -1
    for end, half, start, text in zip(*(x[in_order].tolist() for x in (ends, squares[1], squares[0], text_of)), strict=True):
        if end != last_end:
            here, last_end = [], end
        # A square of several periods of a known run tells nothing new.
        if any(half % period == 0 and start >= begun for begun, period in here):
            continue
        begun = _first_equal(words, start, half, borders[text])
        here.append((begun, half))
        if end - begun >= least:
            runs[text].append((begun - borders[text], end - begun, half))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, text): the runs of ``least`` words or more of each text, and the text without their repeats.

    Words are parted by ASCII white space and joined by one space in the result.  Of each run its first period
    stays.  A null or blank text has no runs and becomes an empty one.  Repeated rows are worked on each for itself.
    Other columns are ignored.  A text is indexed as a whole, whatever its length; memory grows with its words.
    """
    listed = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def finished(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = periodic_runs(texts, least)
        rows = [[{"start": start, "length": length, "period": period} for start, length, period in r] for r in runs]
        kept = [b" ".join(without_repeats(t, r)).decode() for t, r in zip(texts, runs, strict=True)]
        return pa.RecordBatch.from_arrays([ids, pa.array(rows, listed), pa.array(kept, pa.string())], ["doc_id", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, begun, texts, held = batch.column("doc_id"), 0, [], 0
            for text in batch.column("text"):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= TOGETHER:
                    yield finished(ids.slice(begun, len(texts)), texts)
                    begun, texts, held = begun + len(texts), [], 0
            if texts:
                yield finished(ids.slice(begun), texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {RUNS}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, its longest one, and SHA-256 digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.  ``exponent_milli`` is how often the
    longest run holds its period, in thousandths, rounded down.
    """
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                              r["period"].alias("period"))))
    length = -F.col("best.shorter")
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
                    length.alias("length"), F.col("best.period").alias("period"),
                    F.expr("-best.shorter * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
