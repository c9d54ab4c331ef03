"""Near duplicates among embedding vectors: hyperplane hashing, exact cosines, connected groups.

Each of several tables cuts space by random hyperplanes, and the signs make a vector's bucket.  The
number of planes follows from the number of vectors, so that buckets keep their size as the input grows,
and the number of tables from the wanted recall at the threshold.  Inside a bucket all cosines are
computed in double precision; a pair that shares several buckets counts in the first.  Equal
vectors are one vector from the start, and large buckets are compared in blocks.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.blocks import due, pair_blocks, smallest_linked
from touchcredit.llm.components import connected_components
from touchcredit.llm.tables import read_table, settle

COSINE = 0.9
RECALL = 0.9995
BUCKET = 128
BLOCK = 512


def hash_shape(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, planes per table) for so many vectors; pairs at the threshold are found with ``recall``."""
    planes = max(1, min(30, round(log2(max(2, vectors / BUCKET)))))
    return ceil(log(1 - recall) / log(1 - (1 - acos(cosine) / pi) ** planes)), planes


@lru_cache(maxsize=8)
def hyperplanes(dimension: int, count: int) -> np.ndarray:
    return np.random.RandomState(dimension).standard_normal((dimension, count))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy() for c in getattr(column, "chunks", [column])]).reshape(len(column), -1)


def _codes(tables: int, planes: int):
    """Adds each vector's bucket in every table; the vectors of a batch may differ in length."""

    def run(batches):
        for batch in batches:
            dimensions = batch.column("dimension").to_numpy()
            for dimension in np.unique(dimensions):
                part = batch.filter(pa.array(dimensions == dimension))
                signs = matrix(part.column("embedding")).astype(float) @ hyperplanes(int(dimension), tables * planes) > 0
                codes = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                                                 [*part.schema.names, "codes"])

    return run


def _compare(cosine: float):
    """Exact cosines within one pair of blocks of a bucket."""

    def run(table: pa.Table) -> pa.Table:
        ids, block, copies = (table.column(c).to_numpy() for c in ("set_id", "block", "copies"))
        vectors, codes = matrix(table.column("embedding")).astype(float), matrix(table.column("codes"))
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        linked = (vectors @ vectors.T >= cosine) & due(block)
        for earlier in range(table.column("bucket")[0].as_py()):
            if not linked.any():
                break
            linked &= codes[:, earlier, None] != codes[None, :, earlier]
        return pa.table({"a": ids, "b": smallest_linked(linked, ids), "links": linked @ copies})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Null, empty and zero vectors, and those with null or non-finite parts, link with nothing.  Vectors
    of different lengths do not link.  A null vec_id gets a null component and is not kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    sound = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    sets = settle(rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies")))
    tables, planes = hash_shape(sets.count(), cosine, recall)
    kind = vectors.schema["embedding"].dataType.simpleString()
    coded = sets.withColumn("dimension", F.size("embedding")).mapInArrow(
        _codes(tables, planes), f"embedding {kind}, set_id long, copies long, dimension int, codes array<int>")
    placed = settle(coded).select("*", F.posexplode("codes").alias("bucket", "code"))
    key = ["dimension", "bucket", "code"]
    found = settle(pair_blocks(placed, key, "set_id", BLOCK).groupBy(*key, "first", "second")
                   .applyInArrow(_compare(cosine), "a long, b long, links long").where("links > 0"))
    links = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = (sets.join(connected_components(found).withColumnRenamed("id", "set_id"), "set_id", "left")
               .join(links, "set_id", "left")
               .select("embedding", F.coalesce("component_id", "set_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    unsound = rows.where(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = rows.where(sound).join(classes, "embedding").select("vec_id", "n_links", F.col("class_id").alias("component_id"))
    return joined.union(unsound).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point in almost the same direction."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
