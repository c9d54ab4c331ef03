"""Laying out a table so that lookups by each of several columns read only some of its files.

Sorting by one column scatters the others.  Here each column's values are ranked against quantiles, and the bits of the ranks
are interleaved into one key (a Z-order curve).  Rows near each other along the curve are near in every column, so a
file that holds a stretch of it spans a small range of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def quantiles(df: DataFrame, columns: Sequence[str], parts: int, rows: int) -> list[list]:
    """For each column up to ``parts`` - 1 values that part it into parts of nearly equal size.

    They come from a random sample of about ``SAMPLE_ROWS`` rows; ``rows`` is how many there are.  They only shape the
    layout, so a coarse sample costs nothing but a few more files to read.
    """
    sample = df.select(*columns).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7).collect()
    found = []
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        found.append(sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else [])
    return found


def rank(column: str, bounds: Sequence) -> Column:
    """How many of the sorted ``bounds`` a value reaches, by binary search; 0 for NULL."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(search(0, len(bounds)))


def interleaved(ranks: Sequence[Column], bits: int) -> Column:
    """One number from the bits of all ranks, the highest bits of each first."""
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for place, r in enumerate(ranks):
            one = F.shiftright(r, bit).bitwiseAND(F.lit(1)).cast("long")
            key = key + F.shiftleft(one, bit * len(ranks) + place)
    return key


def clustered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions of nearly equal size, each with a small range of every column."""
    bits = max(1, -(-(files - 1).bit_length() // len(columns)) + 1)
    bounds = quantiles(df, columns, 1 << bits, df.count())
    key = interleaved([rank(c, b) for c, b in zip(columns, bounds, strict=True)], bits)
    return (df.withColumn("__place", key).repartitionByRange(files, "__place", *columns, F.xxhash64(*df.columns))
            .sortWithinPartitions("__place", *columns).drop("__place"))


def file_ranges(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file of a stored table the least and greatest value of each column: (file, min_<column>, max_<column>)."""
    ends = [end(c).alias(f"{name}_{c}") for c in columns for name, end in (("min", F.min), ("max", F.max))]
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)
