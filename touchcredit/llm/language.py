"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to three bytes holds how often each byte followed.
A byte that a context has not seen is reached by an escape to the next shorter context, whose
probability is the share of first sightings there.  With the counts frozen, the exact code length
of a text is a sum over its bytes, and the language that needs the fewest bits wins.

Frozen counts also mean that the cost of a byte depends on the three bytes before it alone.  The
trees of all languages are therefore laid out as one table, and scoring is two look-ups per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.tables import fold, read_table

DEPTH = 3
TRAINING_TEXTS = 1500  # about so many per language, drawn by a hash of the id; bounds the model's fit
LEAST_SEEN = 8  # contexts seen less often in all languages together are left to shorter ones
UNKNOWN = "und"
PLAIN_BITS, SPARE_BYTES = 8, 8  # a byte without any model, and how many of them say too little to judge a text
HASHES = 1 << 53  # range from which training texts are drawn


def to_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


@dataclass
class ContextTrees:
    """Frozen statistics: ``symbol`` numbers the known bytes, 0 being all others."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray  # (three symbols) -> row of ``bits``
    bits: np.ndarray  # (context, symbol, language) -> code length

    def lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for a text."""
        known = int(self.symbol.max()) + 1
        s = np.concatenate([np.full(DEPTH, self.symbol[32]), self.symbol[to_bytes(text)]])
        total = np.zeros(len(self.languages))
        for at in range(0, len(s) - DEPTH, 1 << 16):
            part = s[at:at + (1 << 16) + DEPTH]
            before = (part[:-3] * known + part[1:-2]) * known + part[2:-1]
            total += self.bits[self.context[before] * known + part[3:]].sum(axis=0, dtype=float)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability under equal priors."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    def fits(self, text: str | None) -> bool:
        """Whether a text has letters and some language codes it more shortly than plain bytes.

        A few bytes more than that are granted, so that single words and names pass.  If nothing was
        learned, letters are enough.
        """
        if not text or not any(map(str.isalpha, text)):
            return False
        return not self.languages or bool(self.lengths(text).min() <= PLAIN_BITS * (len(to_bytes(text)) + SPARE_BYTES))


def count_contexts(batches):
    """Rows (lang, length, gram, n): how often each run of 1 to 4 bytes occurs, packed into an integer."""
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(np.concatenate([np.full(DEPTH, 32, np.uint8), to_bytes(text)]))
        for lang, parts in texts.items():
            for length in range(1, DEPTH + 2):
                packed = []
                for p in parts:
                    gram = np.zeros(len(p) - DEPTH, np.int64)
                    for k in range(length):
                        gram = gram << 8 | p[DEPTH - length + 1 + k:len(p) - length + 1 + k]
                    packed.append(gram)
                grams, n = np.unique(np.concatenate(packed), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "length": np.full(len(grams), length, np.int32),
                                                  "gram": grams, "n": n})


def build_trees(counts) -> ContextTrees:
    """Lay out the counts, a pandas frame (lang, length, gram, n), as one table of code lengths."""
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"])
    length, gram, n = (counts[c].to_numpy() for c in ("length", "gram", "n"))
    symbol = np.zeros(256, np.int64)
    seen = np.unique(np.append(gram[length == 1], 32))
    symbol[seen] = np.arange(1, len(seen) + 1)
    known = len(seen) + 1
    # Order 0 escapes to equal shares for all 256 bytes.
    bits = np.full((1, known, len(languages)), 8.0, np.float32)
    rows = {(): 0}
    layers = [np.zeros(1, np.int64)]  # the deepest context for 0, 1, 2, 3 preceding symbols
    table = []
    for depth in range(DEPTH + 1):
        own = length == depth + 1
        before, byte, who, often = gram[own] >> 8, symbol[gram[own] & 255], lang[own], n[own]
        contexts, place = np.unique(before, return_inverse=True)
        enough = np.bincount(place, often) >= (LEAST_SEEN if depth else 0)
        renumber = np.cumsum(enough) - 1
        take = enough[place]
        place, byte, who, often, contexts = renumber[place[take]], byte[take], who[take], often[take], contexts[enough]
        symbols = [symbol[contexts >> (8 * k) & 255] for k in range(depth)][::-1]  # oldest first
        if depth:
            shorter = np.zeros(len(contexts), np.int64)
            for s in symbols[1:]:
                shorter = shorter * known + s
            parent = layers[-1][shorter]
            base = np.concatenate(table)[parent]
        else:
            base = bits
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, (place, who), often)
        np.add.at(kinds, (place, who), 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        cost = (base + escape[:, None, :]).astype(np.float32)
        cost[place, byte, who] = -np.log2(often / (total + kinds)[place, who])
        first = sum(map(len, table))
        table.append(cost)
        if depth:
            # Without a context of its own, a run of symbols is left to the run without its oldest one.
            layer = np.tile(layers[-1], known)
            index = np.zeros(len(contexts), np.int64)
            for s in symbols:
                index = index * known + s
            layer[index] = first + np.arange(len(contexts))
            layers.append(layer)
    return ContextTrees(languages, symbol, layers[-1], np.concatenate(table).reshape(-1, len(languages)))


def drawn_hashes(count: int, texts: int) -> int:
    """How many of HASHES draw about ``texts`` of ``count`` rows."""
    return HASHES if count <= texts else -(-HASHES * texts // count)


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> ContextTrees:
    """Fit the trees to about ``texts`` whole texts of each language in ``labelled`` (doc_id, text, lang)."""
    known = labelled.where("text is not null and lang is not null")
    counts = known.groupBy("lang").count().collect()
    draw = F.lit(False)
    for row in counts:
        draw |= (F.col("lang") == row["lang"]) & (F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < drawn_hashes(row["count"], texts))
    grams = (known.where(draw).select("lang", "text")
             .mapInArrow(count_contexts, "lang string, length int, gram long, n long")
             .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))
    frame = grams.toPandas()
    return build_trees(frame) if len(frame) else ContextTrees([], np.zeros(256, np.int64), np.zeros(1), np.zeros((1, 0)))


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` (doc_id, text) with ``lang_pred`` and ``score`` in place of the text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing
    was learned.  The whole text counts, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # its size is bound by the training texts

    def run(batches):
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a language at all: those that fit a learned one."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([shared.value.fits(t.as_py()) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4, 2)
    return (identify_languages(docs, learn_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
