"""Contiguous sharding: equal texts stay together and the largest shard is as small as possible.

Texts are ordered by a hash; all copies of a text are one atomic group of that order.  The smallest
feasible shard capacity is found by binary search with a greedy check, and the order is cut under it.

The groups are too many for the driver, so it sees sizes of ranges of the order.  Ranges in which a cut
may fall are split further, until only single groups are left there: the capacity is then the smallest
over all groups, though most of them were never looked at one by one.  Row numbers inside a shard come
from counts per (shard, id bucket), so no shard and no group of copies is ever sorted in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.tables import read_table, settle

HASH_BITS, FIRST_BITS, SPLIT_BITS = 64, 16, 8
SPLITS = 256
SLOT_BUCKETS = 1024


class Range(NamedTuple):
    """A range of the hash order: its first and last hash that occur, their bytes, and the bits that vary in it."""

    first: int
    last: int
    size: int
    bits: int

    @property
    def single(self) -> bool:
        return self.first == self.last


def shards_needed(ends: list[int], capacity: int, start: int = 0) -> int:
    """How many shards of at most ``capacity`` hold the groups after position ``start``.

    ``ends`` are running totals of group sizes; no group may exceed ``capacity``.
    """
    used, at = 0, start
    while at < len(ends):
        before = ends[at - 1] if at else 0
        at = bisect_right(ends, before + capacity)
        used += 1
    return used


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity at which ``shards`` contiguous shards hold all groups."""
    ends = list(accumulate(sizes))
    if not ends:
        return 0
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Positions of the first group of shards 1, 2, ... under the smallest capacity.

    Each cut lies as near as it can to an equal share of what is left, so one oversized group
    does not leave later shards empty, and never so early that the rest would need more capacity.
    """
    ends, capacity, cuts, at = list(accumulate(sizes)), smallest_capacity(sizes, shards), [], 0
    for left in range(shards, 1, -1):
        before = ends[at - 1] if at else 0
        total = ends[-1] if ends else 0
        share = before + (total - before) / left
        furthest = bisect_right(ends, before + capacity)
        cut = min(bisect_right(ends, share), furthest)
        if cut < furthest and cut < len(ends) and ends[cut] - share < share - (ends[cut - 1] if cut else 0):
            cut += 1
        while cut < furthest and shards_needed(ends, capacity, cut) > left - 1:
            cut += 1
        cuts.append(cut)
        at = cut
    return cuts


def undecided(ranges: list[Range], shards: int) -> list[Range]:
    """Ranges of several groups in which a cut may fall, largest first; none if the capacity can't get smaller."""
    sizes = [r.size for r in ranges]
    ends = list(accumulate(sizes))
    if not ends:
        return []

    def reach(at: int, capacity: int) -> int:
        """Where a shard that starts after ``at`` bytes ends at the latest, however the groups of a range lie."""
        place = bisect_right(ends, at + capacity)
        if place == len(ends):
            return ends[-1]
        return ends[place] - sizes[place] if ranges[place].single else at + capacity

    def reaches(capacity: int) -> list[int]:
        return list(accumulate(range(shards), lambda at, _: reach(at, capacity), initial=0))[1:]

    top = smallest_capacity(sizes, shards)
    low, high = max([-(-ends[-1] // shards), *(r.size for r in ranges if r.single)]), top
    while low < high:
        middle = (low + high) // 2
        if reaches(middle)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    if low == top:
        return []
    found, place = set(), 0
    for latest in reaches(top):
        place = bisect_right(ends, (ends[place - 1] if place else 0) + low)
        found.update(range(place, min(bisect_right(ends, latest) + 1, len(ends))))
    return sorted((ranges[i] for i in found if not ranges[i].single), key=lambda r: -r.size)


def cut_ranges(sized: DataFrame, shards: int) -> list[Range]:
    """Ranges of the column ``hash``, in order, fine enough for the smallest capacity over all groups of equal hashes.

    Each pass reads at most SPLITS ranges more closely, so the driver's list stays short.
    """
    def measured(rows: DataFrame, bits: int) -> list[Range]:
        found = rows.groupBy(F.shiftright("hash", bits)).agg(F.min("hash"), F.max("hash"), F.sum("size")).collect()
        return [Range(*r[1:], bits) for r in found]

    ranges = sorted(measured(sized, HASH_BITS - FIRST_BITS))
    while split := undecided(ranges, shards)[:SPLITS]:
        kept = set(ranges) - set(split)
        for bits in {r.bits for r in split}:
            prefixes = [r.first >> bits for r in split if r.bits == bits]
            kept.update(measured(sized.where(F.shiftright("hash", bits).isin(prefixes)), bits - SPLIT_BITS))
        ranges = sorted(kept)
    return ranges


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of ``docs``: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the UTF-8 length of the text plus one.  A null text counts as empty.  Slots run
    from 0 without gaps in each shard, by id bucket and id; rows with equal or null ids get
    distinct slots.  An empty table gives an empty result.  Further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = settle(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int").alias("bucket")))
    ranges = cut_ranges(sized, shards)
    starts = [ranges[cut].first for cut in cut_points([r.size for r in ranges], shards) if cut < len(ranges)]
    shard = sum(((F.col("hash") >= start).cast("int") for start in starts), F.lit(0))
    placed = sized.withColumn("shard", shard)
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    # At most shards * SLOT_BUCKETS rows, whatever the input's size.
    before = counts.select("shard", "bucket", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("within", within).join(F.broadcast(before), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("within")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"))
