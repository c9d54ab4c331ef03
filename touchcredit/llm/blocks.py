"""Comparing all rows of a group with each other, without ever holding a large group in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """Deal the rows of each group over pairs of blocks: adds ``block``, ``first`` and ``second``.

    A group of up to ``size`` rows is one block, compared with itself.  A larger one is split into
    blocks of about that size, and each pair of blocks becomes a group of its own to compare.
    Every pair of rows meets exactly once: in (b, b) if both are in block b, else in (a, b).
    """
    large = (rows.groupBy(*group).agg(F.count("*").alias("rows")).where(F.col("rows") > size)
             .withColumn("blocks", F.ceil(F.col("rows") / size)).drop("rows"))
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(large, group, "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "other"))


def due(block: np.ndarray) -> np.ndarray:
    """Which pairs of rows of one (first, second) group are to be compared in it."""
    if block.min() == block.max():
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches through a symmetric matrix of links."""
    label = ids.copy()
    left, right = np.nonzero(linked)
    while len(left):
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        if (lower == label).all():
            break
        label = lower
    return label
