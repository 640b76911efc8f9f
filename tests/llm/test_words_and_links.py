"""Similarity operators against brute force over small rows built here."""

import random

import numpy as np
import pytest

from adresponse.llm.jaccard_join import drop_near_duplicates, fewest_matches, near_duplicates
from adresponse.llm.lattice_neighbours import nearest_points, near_vectors, shortest_vectors
from adresponse.llm.links import components
from adresponse.llm.words import split_words

# Made-up words; the texts below stand for documents and their edited copies.
WORDS = [a + b for a in ("ba", "do", "ké", "li", "mu") for b in ("na", "ro", "su", "te", "vi", "zo")]


def made_texts(seed=1):
    rng = random.Random(seed)
    texts = []
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.randint(1, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else ", ".join(copy))
    return texts + [None, "", " ?! ", "one", "one", "ONE!", "x " * 5000, "x " * 5001]


def reached(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    texts = made_texts()
    sets = []
    for t in texts:
        w = split_words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [(a, b) for a in range(len(texts)) for b in range(a)
              if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = reached(len(texts), linked)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, keys string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    for i in range(len(texts)):
        assert rows[i].n_links == sum(i in pair for pair in linked), texts[i]
        assert rows[i].class_id == root[i] and rows[i].kept == (root[i] == i)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(root))


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)], schema))
    got = sorted(((r.doc_id, r.class_id, r.n_links) for r in rows.collect()), key=str)
    assert got == [(3, 3, 2), (3, 3, 2), (4, 4, 0), (None, 3, 2)]


def test_repeated_rows_with_near_neighbours(spark):
    text = " ".join(WORDS * 2)
    near = text.replace("ba", "bo", 1)
    rows = [(3, text), (3, text), (7, near), (8, "something else entirely"), (9, near), (9, near)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(3, 3, 4), (3, 3, 4), (7, 3, 4), (8, 8, 0), (9, 3, 4), (9, 3, 4)]
    vectors = [(3, [1.0, 0.0, 0.1]), (3, [1.0, 0.0, 0.1]), (7, [1.0, 0.01, 0.1]), (8, [0.0, 1.0, 0.0])]
    got = near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.component_id, r.n_links) for r in got) == [(3, 3, 2), (3, 3, 2), (7, 3, 2), (8, 8, 0)]


def test_pruning_keeps_likely_pairs():
    for compared in (16, 96):
        least = fewest_matches(compared, 0.8, 1e-6)
        assert 0 < least < 0.8 * compared
        assert fewest_matches(compared, 0.8, 0.5) > least


def test_lattice_decoding_finds_the_nearest_point():
    steps = shortest_vectors()
    assert len(steps) == 240 and np.allclose((steps ** 2).sum(1), 2)
    x = np.random.default_rng(0).normal(size=(500, 8)) * 3
    point = nearest_points(x)
    near = ((x[:, None] - point[:, None] - steps) ** 2).sum(2).min(1)
    assert (((x - point) ** 2).sum(1) <= near + 1e-9).all()


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 24))
    x = np.concatenate([base, base[:30] + rng.normal(size=(30, 24)) * 0.2, base[:10] * 3, np.repeat(base[:1], 40, 0)]).astype("f4")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    data = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    rows = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1)[:, None]
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    found = sum(rows[i].n_links for i in range(len(x))) / 2
    assert 0.95 * len(linked) <= found <= len(linked)
    assert all(rows[1000 + i].n_links == 0 and rows[1000 + i].kept for i in range(len(odd)))
    root = reached(len(x), linked.tolist())
    assert np.mean([rows[i].component_id == root[i] for i in range(len(x))]) > 0.95


@pytest.mark.parametrize("edges", [[], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)] + [(70, 71), (5, 5)]])
def test_components(spark, edges):
    rows = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    root = reached(80, edges)
    assert rows == {i: root[i] for e in edges if e[0] != e[1] for i in e}
