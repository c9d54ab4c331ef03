"""Similarity self-join of documents on their word shingles, aware of set sizes.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a threshold.

* Documents with equal sets are one set from the start.
* Light (small) sets are posted under each of their subsets of the sizes that a link requires, so
  linked light sets meet for certain.
* Heavy (large) sets are posted in inverted lists.  Posting every shingle would let a common passage
  tie everything together, so a list's key is made of the four shingles that come first in one of
  several random orders, 24 at 85 percent and more at lower thresholds.  Two sets at the threshold miss
  each other in all lists with a probability of 2 in 100 million, more similar ones more rarely.
* The boundary is the largest size at which a set has no more subsets to post than lists.

Sets that share a list form families.  Inside a family all pairs are compared exactly, in blocks;
only links to the smallest member leave a block, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.blocks import due, pair_blocks, smallest_linked
from touchcredit.llm.components import connected_components
from touchcredit.llm.hashing import STEP, U, mixed, window_hashes, word_hashes
from touchcredit.llm.tables import read_table, settle

WORDS = 4
PERCENT = 85
DEPTH, MISSED = 4, 2.1e-8
BLOCK = 512


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted set of shingle hashes of a text, A-Z taken as a-z; empty without words."""
    return np.unique(window_hashes(word_hashes((text or "").encode().lower()), words))


def subset_sizes(n: int, percent: int = PERCENT) -> list[int]:
    """The overlaps that sets of size n need with partners of any possible size."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({-(-percent * (n + m) // (100 + percent)) for m in partners})


def list_count(percent: int = PERCENT) -> int:
    """So many lists that two sets at the threshold share none with a probability of MISSED at most."""
    return ceil(log(MISSED) / log(1 - (percent / 100) ** DEPTH)) if percent < 100 else 1


def boundary(percent: int = PERCENT) -> int:
    """The largest light size: beyond it a set has more subsets to post than there are lists."""
    n = 1
    while percent < 100 and sum(comb(n + 1, c) for c in subset_sizes(n + 1, percent) if c <= n + 1) <= list_count(percent):
        n += 1
    return n


def list_keys(found: np.ndarray, light: int, percent: int = PERCENT) -> np.ndarray:
    """The keys under which a set is posted."""
    n, keys = len(found), []
    if not n:
        return np.zeros(0, np.int64)
    if n <= light:
        for c in subset_sizes(n, percent):
            picks = np.array(list(combinations(range(n), c)), int).reshape(-1, c)
            keys.append(mixed(mixed(found)[picks].sum(axis=1, dtype=U) + U(c)) if c <= n else np.zeros(0, U))
    if 100 * n // percent > light:
        lists = list_count(percent)
        orders = mixed(np.arange(1, lists * DEPTH + 1, dtype=U) * STEP) | U(1)
        least = np.full(len(orders), ~U(0))
        for at in range(0, n, 4096):
            np.minimum(least, (found[at:at + 4096, None] * orders).min(axis=0), out=least)
        key = np.arange(lists, dtype=U)
        for part in least.reshape(lists, DEPTH).T:
            key = mixed(key * STEP + part)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def _compare(percent: int, words: int):
    """Exact comparison of the texts of one group of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, block, copies = (table.column(c).to_numpy() for c in ("doc_id", "block", "copies"))
        sets = [shingles(t, words) for t in table.column("text").to_pylist()]
        size = np.array([len(s) for s in sets])
        value, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        # Only shingles that occur twice can overlap; they are renumbered and taken in slices.
        number = np.cumsum(count > 1) - 1
        row, column = row[count[column] > 1], number[column[count[column] > 1]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, (at, at + width))
            held = np.zeros((len(sets), width), np.float32)
            held[row[low:high], column[low:high] - at] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        union = size[:, None] + size[None, :] - common
        linked = (100 * common >= percent * union) & due(block) & (size > 0)[:, None]
        return pa.table({"a": ids, "b": smallest_linked(linked, ids), "links": linked @ copies})

    return run


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, ``n_links`` the number of documents
    linked directly.  Null, empty and blank texts have no shingles and link with nothing.  A null
    doc_id gets a null component.  Rows that repeat a doc_id count as copies of one another.
    """
    light = boundary(percent)

    def keyed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [shingles(t.as_py(), words) for t in part.column("text")]
                sums = [(s.sum(dtype=U), mixed(s ^ STEP).sum(dtype=U)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     *[pa.array(np.array([s[k] for s in sums], U).view(np.int64)) for k in (0, 1)],
                     pa.array([list_keys(s, light, percent) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = settle(texts.mapInArrow(keyed, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>"))
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = settle(sized.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")))
    posted = sets.select("set_id", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    families = connected_components(posted.join(shared, "key").select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    members = (families.withColumnRenamed("id", "doc_id")
               .join(sets.select(F.col("set_id").alias("doc_id"), "copies"), "doc_id"))
    dealt = pair_blocks(members, ["component_id"], "doc_id", BLOCK).join(texts, "doc_id")
    found = settle(dealt.groupBy("component_id", "first", "second")
                   .applyInArrow(_compare(percent, words), "a long, b long, links long"))
    linked = connected_components(found)
    counted = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = (sets.drop("keys").join(linked.withColumnRenamed("id", "set_id"), "set_id", "left")
               .join(counted, "set_id", "left")
               .select(*same, F.coalesce("component_id", "set_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (sized.drop("keys").join(classes, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("links", F.lit(0))).alias("n_links")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
