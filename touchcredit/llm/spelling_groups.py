"""Spelling variants: words one letter apart, and for each rare spelling the common one that it stands for.

Comparing every pair of words is out of the question, and listing all words one edit away from each word
takes too many letters.  Letters are therefore first reduced to a few symbols.  Two words one edit apart
have reduced forms at most one edit apart, so each word writes down its own reduced form and everything one symbol away
from it, and meets the words whose reduced form is among them.  Every meeting is checked on the words as they are.

Most of what a word writes down is no word's reduced form.  A bit table of fixed size, filled from the reduced
vocabulary, drops that before the shuffle; what it lets through by chance finds no partner in the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.hashing import BACK, STEP, U, mixed
from touchcredit.llm.tables import settle

SYMBOLS = 8
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"  # English letters, the most frequent first
TABLE_BITS = 27  # the bit table takes 16 MB, whatever the size of the vocabulary
BLOCK_BITS = 16
HELD_WORDS = 300_000

# Latin-1 bytes: A-Z in lower case, other letters as they are, everything else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# A symbol from 1 to SYMBOLS for each Latin-1 byte; frequent letters are dealt over all symbols.
SYMBOL = np.array([1 + (BY_FREQUENCY.index(chr(b)) if chr(b) in BY_FREQUENCY else b) % SYMBOLS for b in range(256)], U)


def words_of(text: str | None) -> list[bytes]:
    """The runs of the letters A-Z, a-z and U+00C0 to U+00FF of a text as Latin-1 bytes, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def vocabulary(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): every word of ``shortest`` letters or more that occurs ``least`` times or more in all texts.

    Words are runs of Latin letters (see ``words_of``).  A null text has none; a repeated row counts again.  Each task
    counts before the shuffle, so a frequent word costs no more than any other.
    """
    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in words_of(text.as_py()) if len(w) >= shortest])
                if len(counts) >= HELD_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, U), np.full(n, STEP, U)]), dtype=U)


def reduced_forms(symbols: np.ndarray) -> np.ndarray:
    """A hash for each row of symbols; all rows have the same length."""
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=U)


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """For each row of symbols the hashes of the row itself and of every row one edit away, each once.

    Unused places of the result repeat the row's own hash.
    """
    rows, length = symbols.shape
    power = _powers(length + 1)
    terms = symbols * power[:length]
    before = np.concatenate([np.zeros((rows, 1), U), np.cumsum(terms, axis=1, dtype=U)], axis=1)
    own = before[:, -1:]
    after = own - before  # the part from each position on
    following = np.concatenate([symbols[:, 1:], np.zeros((rows, 1), U)], axis=1)
    # Of equal neighbours only the last is deleted, and none is put before an equal one: that gives the same row twice.
    found = [own, np.where(symbols != following, before[:, :-1] + after[:, 1:] * BACK, own)]
    padded = np.concatenate([symbols, np.zeros((rows, 1), U)], axis=1)
    for symbol in range(1, SYMBOLS + 1):
        s = U(symbol)
        found.append(np.where(symbols != s, own + (s - symbols) * power[:length], own))
        found.append(np.where(padded != s, before + s * power[:length + 1] + after * STEP, own))
    return np.concatenate(found, axis=1)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, symbols) of the words of each length."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        letters = "".join(words.iloc[places]).encode("latin-1")
        yield places, SYMBOL[np.frombuffer(letters, np.uint8)].reshape(len(places), length)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each ordered pair of different words that are one inserted, deleted or replaced letter apart.

    ``words`` are (word, n), each word once and of Latin-1 letters only.  Words without a near one don't appear.
    """
    spark = words.sparkSession

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = np.zeros(len(frame), np.int64)
            for places, symbols in _by_length(frame["word"]):
                key[places] = _signed(reduced_forms(symbols))
            yield frame.assign(key=key)

    reduced = settle(words.mapInPandas(reduce, "word string, n long, key long"))
    # The bit table: which ends of reduced hashes occur.  At most 2 ** (TABLE_BITS - BLOCK_BITS) rows of 8 KB.
    bit = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, np.uint8)
        bits[frame["bit"].to_numpy()] = 1
        return pd.DataFrame({"block": frame["block"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    table = np.zeros((1 << (TABLE_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    blocks = (reduced.select(F.shiftright(bit, BLOCK_BITS).alias("block"), bit.bitwiseAND((1 << BLOCK_BITS) - 1).alias("bit"))
              .distinct().groupBy("block").applyInPandas(pack, "block long, bits binary"))
    for row in blocks.toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(table.reshape(-1))

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        occurs = shared.value
        for frame in frames:
            for places, symbols in _by_length(frame["word"]):
                for at in range(0, len(places), 2000):
                    near = neighbourhood(symbols[at:at + 2000])
                    used = near != near[:, :1]
                    used[:, 0] = True
                    key = _signed(near)
                    place = key & ((1 << TABLE_BITS) - 1)
                    row, column = np.nonzero((occurs[place >> 3] >> (7 - (place & 7))) & used)
                    chosen = frame.iloc[places[at + row]]
                    yield pd.DataFrame({"word": chosen["word"], "n": chosen["n"], "key": key[row, column]})

    asked = words.mapInPandas(neighbours, "word string, n long, key long")
    known = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    return asked.join(known, "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): from each word of ``forms`` (word, form) follow the forms to the last one.

    Forms may not lead in a circle.  Each round doubles the steps taken.
    """
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = settle(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return roots


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word of ``words`` (word, n) with the spelling that it stands for.

    Its form is the near word with the largest count (of equal ones the first in code-point order) if that is at
    least ``ratio`` times its own, else null.  The root is where following forms ends, the word itself without one;
    counts grow by ``ratio`` at each step, so that always ends.  ``n_near`` counts the words one edit apart.
    """
    words = settle(words)
    found = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("top"))
    chosen = F.col("top.fewer") * -1 >= F.col("n") * ratio
    formed = settle(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("top.near")).alias("form"), F.when(chosen, -F.col("top.fewer")).alias("form_n")))
    roots = follow_forms(formed.where("form IS NOT NULL"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
