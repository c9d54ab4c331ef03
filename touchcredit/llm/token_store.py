"""A store of token ids: documents in ascending id order, coded in independent, checked blocks.

The store is a Parquet table with one row per block, so Spark commits it as a whole and an executor
that is lost while writing leaves nothing behind.  A row holds the coded ids of consecutive
documents (see ``range_coder``), their document ids and lengths, and where the block starts
within its part.  Blocks can be read alone and in any order.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.bpe import WordEncoder, vocabulary_path
from touchcredit.llm.range_coder import decode_block, encode_block
from touchcredit.llm.tables import read_table
from touchcredit.session import fresh_folder

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 20


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    """The tokenizer library's model behind a memory of words, once per process.

    Pieces go to the model directly, which spares the bookkeeping of offsets for each text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return WordEncoder(lambda piece: [t.id for t in model.tokenize(piece)], special)


def write_tokens(docs: DataFrame, store: str, tokenizer: str | None = None, block_ids: int = BLOCK_IDS) -> None:
    """Encode the whole ``text`` of every row and write the store to the new folder ``store``.

    Each document ends with the id 2; a null or empty text is that id alone.  Null document ids
    come first and equal ones stay side by side.  A document is never split over blocks.
    """
    tokenizer = vocabulary_path(tokenizer)

    def run(batches):
        part, at = TaskContext.get().partitionId(), 0
        ids, docs_held, held = [], [], 0

        def block():
            nonlocal at, ids, docs_held, held
            whole = np.concatenate(ids)
            row = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([at], pa.int64()), pa.array([len(whole)], pa.int64()),
                 pa.array([docs_held], pa.list_(pa.int64())), pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
                 pa.array([encode_block(whole)], pa.binary())],
                ["part", "first", "n_ids", "doc_ids", "lengths", "ids"])
            at, ids, docs_held, held = at + len(whole), [], [], 0
            return row

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                found = np.frombuffer(load(tokenizer).encode(text.as_py()), "<u4")
                ids.append(np.append(found, np.uint32(END_OF_DOCUMENT)))
                docs_held.append(doc.as_py())
                held += len(found) + 1
                if held >= block_ids:
                    yield block()
        if ids:
            yield block()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")
     .write.parquet(store))


def read_tokens(spark: SparkSession, store: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: (doc_id, start, n_tokens, ids_crc32) and, if asked for, token_ids.

    ``start`` counts the ids of all documents before it.  A damaged block raises an error.
    """
    blocks = spark.read.parquet(store)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per part of the store, that is per task that wrote it.
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                at, docs, lengths, coded = (batch.column(c)[row].as_py() for c in ("at", "doc_ids", "lengths", "ids"))
                ids = decode_block(coded)
                ends = np.cumsum(np.array(lengths, np.int64))
                parts = np.split(ids, ends[:-1])
                columns = [pa.array(docs, pa.int64()), pa.array(at + ends - lengths, pa.int64()),
                           pa.array(lengths, pa.int64()), pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    return (blocks.join(F.broadcast(offsets), "part")
            .select((F.col("offset") + F.col("first")).alias("at"), "doc_ids", "lengths", "ids").mapInArrow(run, kind))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write them to a new store and read them back."""
    store = fresh_folder(spark, "token-store")
    write_tokens(read_table(spark, data_dir, "documents"), store)
    return read_tokens(spark, store, with_ids=False)
