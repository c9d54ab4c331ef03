"""Benchmark decontamination that also catches re-parameterised questions.

Texts are turned into templates: numbers, units after numbers, and names (capitals inside a
sentence) become typed placeholders.  The first word of a sentence may be a name or not, so windows
with such a word are taken both ways.  Windows of template words are joined by hash with those of
the benchmark.  A window that is mostly placeholders says little, so it is widened until it holds as
many words as any other.  A document leaks an item when it holds at least half of the item's windows and its
values fit: each value of the item stands for one value of the document and the other way round.
A document that repeats the item's own values fits in any case.  A run of 40 words of the item is a
leak too, however long the item is.  Values are compared per occurrence,
as a document may hold the same question several times with different values.  Windows of one
occurrence lie about as far into the document as into the item, give or take the same distance.

Documents' windows are first held against a bitmap of the benchmark's, whose size is fixed, so only
windows that a benchmark item may hold are written out and joined.

Many items may share an instruction, and many documents hold it.  To join them all would be a waste, as an item that is leaked
shows it in its rarer windows too: if half of its places must be found, one of the rarer half is among them.  So only the
rarest places of an item propose documents, and the others are looked up for the proposed pairs alone.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.hashing import U, run_hashes, span_hashes, window_hashes
from touchcredit.llm.tables import read_table, settle

WINDOW = 8
LEAST_WORDS = 5  # a shorter item is ordinary speech, so only a document that says nothing else leaks it
COVERAGE = 0.5
LONG_RUN = 40 - WINDOW + 1  # windows in a row that are a leak whatever share of the item they are
BITS = 24  # size of the bitmap, as a power of two

UNITS = """
percent degrees kg g mg lb lbs oz km m cm mm mile miles meter meters metre metres foot feet inch inches
yard yards l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours
day days week weeks month months year years dollar dollars euro euros cent cents pound pounds mph kmh
"""
NUMBER, UNIT, NAME = U(1), U(2), U(3)  # the placeholders; other words hash to larger values
# Words are runs of ASCII letters, digits and bytes of other letters.
GAP = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
DIGIT = np.array([chr(b).isdigit() and b < 128 for b in range(256)])
STOP = np.isin(np.arange(256), list(b".!?:\n"))
UNIT_WORDS = np.sort(run_hashes(np.frombuffer(UNITS.encode(), np.uint8), GAP)[0])


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template words, original words, is a capitalised first word of a sentence) of a text, words as hashes.

    Case and punctuation do not count in the hashes.
    """
    given = text or ""
    data = np.frombuffer(given.lower().encode(), np.uint8)
    values, start, end = run_hashes(data, GAP)
    if not len(values):
        return values, values, np.zeros(0, bool)
    values = values | U(4)
    digits, stops = (np.concatenate([[0], np.cumsum(sign[data])]) for sign in (DIGIT, STOP))
    number = digits[end] > digits[start]
    words = np.where(number, NUMBER, values)
    after = np.flatnonzero(number[:-1] & ~number[1:]) + 1
    if len(after):
        words[after[np.isin(values[after], UNIT_WORDS | U(4))]] = UNIT
    written = np.frombuffer(given.encode(), np.uint8)
    # Lower case can change the length of a word but not the number of words.
    first = start if len(written) == len(data) else run_hashes(written, GAP)[1]
    second, second_written = np.minimum(start + 1, len(data) - 1), np.minimum(first + 1, len(written) - 1)
    capital = (written[first] != data[start]) | (written[second_written] != data[second]) & (data[start] >= 128)
    begins = np.concatenate([[True], stops[start[1:]] > stops[end[:-1]]])
    words[capital & ~begins & ~number] = NAME
    return words, values, capital & begins & ~number


def running(signs: np.ndarray) -> np.ndarray:
    """How many signs are set before each place, and in all."""
    return np.concatenate([[0], np.cumsum(signs)])


def widened(slot: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, start, end) of the windows at ``places``, widened until half a window of words is in them.

    Each is widened towards the end of the text and once more towards its start, as an item may end or begin with its
    numbers.  What is beyond an item's ends is unknown in a document, so neither way depends on where the text ends.
    """
    words, before, least = np.flatnonzero(~slot), running(~slot), -(-size // 2)
    last, first = before[places] + least - 1, before[places + size] - least
    on, back = last < len(words), first >= 0
    return (np.concatenate([places[on], places[back]]), np.concatenate([places[on], words[first[back]]]),
            np.concatenate([words[last[on]] + 1, places[back] + size]))


def windows(text: str | None, sizes: list[int], bitmap: np.ndarray | None = None):
    """(size, plain, opening, key, place, slots) of each window of words that may be in the bitmap.

    Plain windows are those of the text itself.  Template windows must be words for at least half, or are widened;
    their ``slots`` are the values that the placeholders stand for, in order, before any widening.  In ``opening``
    ones a capitalised first word of a sentence is a name.
    """
    words, values, opens = template(text)
    rows = [(True, False, values), (False, False, words)]
    if opens.any():
        rows.append((False, True, np.where(opens, NAME, words)))
    opened = running(opens)
    for plain, opening, row in rows:
        slot = row <= NAME
        before = running(slot)
        for size in sizes:
            if len(row) < size or size < LEAST_WORDS and (not plain or len(row) > size):
                continue
            keys = window_hashes(row, size)
            place = np.arange(len(keys))
            if not plain:
                filled = before[size:] - before[:-size]
                take = (filled > 0) & (filled * 2 <= size)
                if opening:
                    take &= opened[size:] > opened[:-size]
                dense = np.flatnonzero(filled * 2 > size)
                keys, place = keys[take], place[take]
                if size == WINDOW and len(dense):
                    at, start, end = widened(slot, dense, size)
                    fresh = opened[end] > opened[start] if opening else np.full(len(at), True)
                    at, start, end = at[fresh], start[fresh], end[fresh]
                    # The same words can be reached from several places, so how far they begin before the place counts too.
                    keys = np.concatenate([keys, span_hashes(row, start, end) + (at - start).astype(U)])
                    place = np.concatenate([place, at])
            if bitmap is not None:
                held = bitmap[(keys & U((1 << BITS) - 1)).astype(np.int64)]
                keys, place = keys[held], place[held]
            for key, at in zip(keys.view(np.int64).tolist(), place.tolist(), strict=True):
                slots = () if plain else values[at:at + size][slot[at:at + size]].view(np.int64).tolist()
                yield size, plain, opening, key, at, slots


KINDS = "version long, size int, plain boolean, opening boolean, key long, place int, slots array<long>"


def _emit(sizes_of, bitmap, column: str):
    names = [column, "version", "size", "plain", "opening", "key", "place", "slots"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int32(), pa.list_(pa.int64())]

    def run(batches):
        bits = None if bitmap is None else np.unpackbits(bitmap.value, bitorder="little").view(bool)
        for batch in batches:
            rows = [(i, version, *found)
                    for i, version, text in zip(*(batch.column(c).to_pylist() for c in (column, "version", "text")), strict=True)
                    for found in windows(text, sizes_of(text), bits)]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 8, types)], names)

    return run


def _own_size(text) -> list[int]:
    n = len(template(text)[0])
    return [min(WINDOW, n)] if n else []


def agree(pairs) -> bool:
    """Whether each value on one side stands for one on the other."""
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def occurrences(told: dict[int, list], reach: int):
    """The places of the item that each occurrence covers with values that fit.

    ``told`` holds (place, value pairs) of template windows by how much further they lie in the
    document than in the item.  An occurrence starts from one such distance and takes in others
    within ``reach``, where words were put in or left out, as far as their values fit.
    """
    pairs = {far: {pair for _, found in matches for pair in found} for far, matches in told.items()}
    if agree(set().union(*pairs.values())):
        yield {place for matches in told.values() for place, _ in matches}
        return
    order, taken = sorted(told), set()
    for start in sorted(told, key=lambda far: -len(told[far])):
        if start in taken or not agree(pairs[start]):
            continue
        known, covered = set(pairs[start]), {place for place, _ in told[start]}
        near = order[bisect_left(order, start - reach):bisect_right(order, start + reach)]
        for far in sorted(near, key=lambda far: (-len(told[far]), abs(far - start))):
            if agree(known | pairs[far]):
                known |= pairs[far]
                covered |= {place for place, _ in told[far]}
                taken.add(far)
        yield covered


def longest_run(places) -> int:
    """The most places in a row."""
    places = np.unique(np.fromiter(places, np.int64))
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    return int(np.diff(np.concatenate([[0], breaks, [len(places)]])).max())


def judge(matches: list[dict], n_windows: int, coverage: float) -> tuple[float, bool] | None:
    """(coverage, same_values) of an item in a document from their common windows; None if it is no leak."""
    equal, told, inside = defaultdict(set), defaultdict(list), defaultdict(list)
    for m in matches:
        far = m["at"] - m["place"]
        if m["plain"]:
            equal[far].add(m["place"])
            continue
        found = m["place"], set(zip(m["item"], m["doc"], strict=True))
        told[far].append(found)
        if not m["opening"]:
            inside[far].append(found)
    held = set().union(*equal.values())
    same = len(held) >= coverage * n_windows or any(longest_run(places) >= LONG_RUN for places in equal.values())
    most, run = len(held), 0
    # First words of sentences that are no names may be exchanged freely, so the other windows also count alone.
    for lines in (told, inside):
        most = max([most, *(len(held | covered) for covered in occurrences(lines, n_windows))])
        run = max([run, *(longest_run(equal.get(far, set()) | {place for place, _ in found}) for far, found in lines.items()
                          if agree(set().union(*(pairs for _, pairs in found))))])
    return (most / n_windows, same) if same or most >= coverage * n_windows or run >= LONG_RUN else None


def _judge_all(coverage: float):
    def run(batches):
        for batch in batches:
            rows = [(doc, item, *found) for doc, item, n, matches in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    if (found := judge(matches, n, coverage))]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                                             ["doc_id", "item_id", "coverage", "same_values"])
    return run


def with_proposing(items: DataFrame, coverage: float) -> DataFrame:
    """The windows of benchmark items with ``windows``, how many places their item has, and whether they ``propose`` documents.

    Whatever leaks an item holds a proposing window of it.  It has ``coverage`` of the item's places, so it can't miss all of the
    rarest others and one more; or it has ``LONG_RUN`` places in a row, and these hold a whole block of half that length,
    of which the rarest place proposes.
    """
    item = ["item_id", "version"]
    spread = items.groupBy("key", "plain").agg(F.count_distinct(*item).alias("shared"))
    places = items.join(spread, ["key", "plain"]).groupBy(*item, "place").agg(F.max("shared").alias("shared"))
    block = F.floor(F.col("place") / ((LONG_RUN - 1) // 2))
    rarest = lambda *keys: F.row_number().over(Window.partitionBy(*item, *keys).orderBy("shared", "place"))
    ranked = (places.withColumn("windows", F.max("place").over(Window.partitionBy(*item)) + 1)
              .withColumn("block", block).withColumn("rank", rarest()).withColumn("in_block", rarest("block")))
    spare = F.col("windows") - F.ceil(coverage * F.col("windows")) + 1
    return items.join(ranked.select(*item, "place", "windows", ((F.col("rank") <= spare) | (F.col("in_block") == 1)).alias("proposes")),
                      [*item, "place"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, same_values) for every document and benchmark item that it leaks.

    Null and empty texts leak nothing, nor are items with a null id leaked; one of fewer than five words is only by a
    document that consists of it.  Texts are read whole, whatever their length.  Repeated rows of either table count once.
    """
    known = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", F.xxhash64("text").alias("version")).where("item_id is not null")
    items = settle(known.mapInArrow(_emit(_own_size, None, "item_id"), f"item_id long, {KINDS}").distinct())
    place = F.col("key").bitwiseAND((1 << BITS) - 1)
    # At most 2**BITS / 32768 rows of 4096 bytes, however many items there are.
    pages = (items.select(place.alias("bit")).groupBy(F.shiftright("bit", 15).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")).collect())
    bits = np.zeros(((1 << BITS) >> 15, 4096), np.uint8)
    for row in pages:
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    bitmap = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())  # WINDOW and those of shorter items
    held = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version")).where("doc_id is not null")
            .mapInArrow(_emit(lambda _: sizes, bitmap, "doc_id"), f"doc_id long, {KINDS}"))
    held, items = settle(held), settle(with_proposing(items, coverage))
    match = F.struct("plain", (F.col("d.opening") | F.col("i.opening")).alias("opening"), F.col("d.place").alias("at"), F.col("i.place").alias("place"),
                     F.col("d.slots").alias("doc"), F.col("i.slots").alias("item"))
    pair = ["doc_id", "doc_version", "item_id", "version"]
    found = held.withColumnRenamed("version", "doc_version").alias("d")
    first = settle(found.join(items.where("proposes").alias("i"), ["key", "plain"]).select(*pair, "windows", match.alias("match")))
    others = first.select(*pair).distinct().join(items.where("not proposes"), ["item_id", "version"]).alias("i")
    rest = found.join(others, ["doc_id", "doc_version", "key", "plain"]).select(*pair, "windows", match.alias("match"))
    matched = first.union(rest).groupBy(*pair, "windows").agg(F.collect_set("match").alias("matches"))
    enough = F.size("matches") >= F.least(coverage * F.col("windows"), F.lit(LONG_RUN))
    return (matched.where(enough).select("doc_id", "item_id", "windows", "matches")
            .mapInArrow(_judge_all(coverage), "doc_id long, item_id long, coverage double, same_values boolean")
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("same_values").alias("same_values")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
