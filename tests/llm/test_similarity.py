"""Near copies among texts and vectors against brute force, and connected components."""

import random

import numpy as np

import corpus_pipeline
from touchcredit.llm.components import connected_components
from touchcredit.llm.embedding_duplicates import near_duplicate_vectors
from touchcredit.llm.shingle_join import similar_documents


def components(nodes, linked):
    """Smallest node that each node reaches."""
    label = {n: n for n in nodes}
    for _ in nodes:
        lower = {n: min([label[n], *(label[m] for m in nodes if linked(n, m))]) for n in nodes}
        if lower == label:
            return label
        label = lower


def test_documents(spark):
    # Made up: families of texts with a few changed words, short texts, copies and odd rows.
    rnd = random.Random(3)
    texts = [None, "", " ", "one two", "One  two", "one two three"]
    for size in (8, 9, 13, 17, 18, 60, 200):
        base = [f"w{rnd.randrange(10 ** 6)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 4, 9):
            words = list(base)
            for _ in range(changes):
                words[rnd.choice([0, -1, rnd.randrange(size)])] = f"v{rnd.randrange(10 ** 6)}"
            texts += [" ".join(words), " ".join(words[changes % 2:])]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = dict(enumerate(map(shingles, texts)))
    linked = lambda a, b: a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and bool(sets[b])
    expected = components(list(sets), linked)
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, "one two", 1)], "doc_id long, text string, links int")
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {i: rows[i].component_id for i in sets} == expected
    assert {i: rows[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert rows[None].component_id is None and len(rows) == len(texts) + 1
    assert similar_documents(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_two_copies_with_changed_words(spark):
    # Made up: 86 of 106 five-word shingles are shared, but only 89 of 105 four-word ones.
    words = [f"w{i}" for i in range(100)]
    changed = [f"v{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_vectors(spark):
    rnd = np.random.RandomState(1)
    base = rnd.standard_normal((20, 16))
    vectors = np.concatenate([base, base * 3, base + 0.25 * rnd.standard_normal((20, 16)), base[:5], base[:5]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket int")).collect()}
    assert {i: found[i].component_id for i in range(len(vectors))} == components(list(range(len(vectors))), lambda a, b: near[a, b])
    assert [found[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
