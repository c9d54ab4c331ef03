"""Toxicity scores: boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of insulting words, of words that labelled toxic texts use more than
others, of the second person and of insults near it, and rates of capitals, punctuation and
obfuscated words.  Trees and calibration are learned from a sample of labelled documents whose
size is bounded; every document is then scored on its whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.tables import fold, read_table, settle
from touchcredit.llm.words import Memory

TRAINING_TEXTS = 12_000  # about so many labelled documents are learned from
LEARNED_WORDS = 100
NEAR = 4  # words between an insult and the person it is aimed at

# Insults in English, German, French and Spanish; none of them is an everyday word of another of these languages
INSULTS = frozenset("""
idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting scum trash garbage clown ugly
fool freak creep coward liar hate kill jerk pig filthy vermin imbecile
dumm dummkopf trottel abschaum arschloch schwein hure versager verlierer
idiote imbécile connard salaud ordure crétin débile minable
idiota estúpido imbécil basura asqueroso patético escoria cerdo
""".split())
SECOND_PERSON = frozenset("""
you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti tus usted ustedes vosotros
""".split())
# Signs that stand in for letters, as in 1d10t
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGE = re.compile(r"^\W+|\W+$")
INSULT, PERSON, LEARNED, SHOUTED, DISGUISED, LOUD, MARKS = (1 << k for k in range(7))
FEATURES = 9


def plain_word(chunk: str) -> str:
    return EDGE.sub("", chunk.lower())


def _signs(chunk: str, learned: frozenset[str]) -> bytes:
    word = plain_word(chunk)
    clear = plain_word(chunk.lower().translate(DISGUISES))
    mixed = clear != word and any(map(str.isalpha, word))
    return bytes([INSULT * (word in INSULTS or clear in INSULTS) | PERSON * (word in SECOND_PERSON)
                  | LEARNED * (word in learned) | SHOUTED * (len(word) > 1 and EDGE.sub("", chunk).isupper())
                  | DISGUISED * mixed | LOUD * ("!" in chunk) | MARKS * (chunk[-1:] in "?!.,;:*#%&$")])


def text_features(found: np.ndarray) -> list[float]:
    """Densities from the signs of a text's words."""
    n = max(1, len(found))
    has = lambda sign: (found & sign) > 0
    insults = np.flatnonzero(has(INSULT | LEARNED))
    persons = np.flatnonzero(has(PERSON))
    gap = np.searchsorted(persons, insults)
    around = np.concatenate([[-1 << 40], persons, [1 << 40]])
    aimed = np.minimum(insults - around[gap], around[gap + 1] - insults) <= NEAR
    rates = [int(has(sign).sum()) / n for sign in (INSULT, LEARNED, PERSON, SHOUTED, DISGUISED, LOUD, MARKS)]
    return [*rates, int(aimed.sum()) / n, float(len(insults))]


def add_features(docs: DataFrame, learned: list[str]) -> DataFrame:
    """The columns of ``docs`` but the text, and ``features``.  A null text has the features of an empty one."""
    words = frozenset(learned)
    memory = Memory(lambda new: [_signs(c, words) for c in new])

    def run(batches):
        for batch in batches:
            rows = [text_features(np.frombuffer(memory.join(t.as_py()), np.uint8)) for t in batch.column("text")]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(rows, pa.list_(pa.float64()))],
                                             [*(batch.schema.names[i] for i in kept), "features"])

    others = docs.drop("text")
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others.schema)
    return docs.select(*others.columns, "text").mapInArrow(run, f"{kinds}features array<double>")


def telling_words(labelled: DataFrame, most: int = LEARNED_WORDS) -> list[str]:
    """Words that occur in toxic texts far more often than chance allows, the clearest first."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    counts = labelled.select("toxic", word.alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    total = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not total[0]:
        return []
    rate = total[0] / total[1]
    excess = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    clear = counts.where((F.length("word") > 2) & (F.col("n") >= 5) & (F.col("toxic") > F.col("n") * (0.5 + rate / 2)))
    return [r.word for r in clear.orderBy(excess.desc(), "word").where(excess > 5).limit(most).collect()]


def score_toxicity(docs: DataFrame, labelled: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, toxic) is what may be learned from; rows with a null label or text do
    not count.  Two thirds of them teach the trees, the others calibrate them.  If either part is empty or holds only one
    label, there is nothing to tell apart, and every score is the share of toxic rows.  Repeated rows are scored each for itself.
    """
    known = labelled.where("toxic is not null and text is not null").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, texts / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = settle(known.where(draw).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))))
    calibrates = F.col("part") == 0
    labels = F.count_distinct(F.when(calibrates, F.col("toxic"))), F.count_distinct(F.when(~calibrates, F.col("toxic")))
    seen, *parts = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), *labels).first()
    if min(parts) < 2:
        return docs.select("doc_id", F.lit(seen).alias("score"), F.lit(int(seen >= 0.5)).alias("predicted"))
    learned = telling_words(sample.where("part > 0"))
    features = settle(add_features(sample, learned)).withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(features.where("part > 0"))
    raw = vector_to_array("probability")[1]
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(
        trees.transform(features.where("part = 0")).select("toxic", raw.alias("raw")))
    scored = trees.transform(add_features(docs.select("doc_id", "text"), learned)
                             .withColumn("features", array_to_vector("features"))).select("doc_id", raw.alias("raw"))
    # Calibration has steps; a little of the raw score keeps the order within a step.
    score = 0.98 * F.col("prediction") + 0.02 * F.col("raw")
    return (calibration.transform(scored).select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 5, 0)
    return (score_toxicity(docs, docs.join(labels.where(~held_out), "doc_id"))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
