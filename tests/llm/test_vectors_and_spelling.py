"""Operators on embeddings and words against brute-force versions. All vectors and words are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives, near_vectors
from tarmac.llm.hard_negatives import mine_hard_negatives
from tarmac.llm.near_vectors import link_near_vectors
from tarmac.llm.spelling import group_spellings, word_runs

SCHEMA = "vec_id long, embedding array<float>, label int, node string, score string, cell string"


def vectors(spark, rows):
    """Vectors with clashing extra columns; rows without a usable vector come with them."""
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows = [*rows, *((10_000 + 100 * i, v, 1) for i, v in enumerate(odd)), (None, [1.0] * 8, 1), (10_900, [1.0] * 8, None)]
    return spark.createDataFrame([(*r, "n", None, "c") for r in rows], SCHEMA)


def usable(rows):
    return [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]


@pytest.mark.parametrize("at_once", [8192, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    r = random.Random(1)
    # Few distinct components, so that many scores tie; some vectors are shorter.
    table = vectors(spark, [(i, [r.choice([-0.5, 0.0, 0.004, 0.5, 1.0]) for _ in range(8 if i % 9 else 5)], r.randrange(3)) for i in range(400)])
    rows, expected = [x for x in usable(table.collect()) if x.vec_id is not None and x.label is not None], []
    whole = {x.vec_id: [math.floor(256 * c) for c in x.embedding] for x in rows}
    for anchor in (x for x in rows if x.vec_id % 20 == 0):
        score = {i: sum(a * b for a, b in zip(v, whole[anchor.vec_id])) for i, v in whole.items()}
        ranked = sorted((x for x in rows if x.vec_id != anchor.vec_id), key=lambda x: (-score[x.vec_id], x.vec_id))
        for positive in [x.vec_id for x in ranked if x.label == anchor.label][:5]:
            p = score[positive]
            fits = [x.vec_id for x in ranked if x.label != anchor.label and 80 * p <= 100 * score[x.vec_id] <= 100 * p][:5]
            expected += [(anchor.vec_id, positive, k, n, p, score[n]) for k, n in enumerate(fits, 1)]
    got = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 100


@pytest.mark.parametrize("block", [8192, 40])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((30, 8))
    near = [centres[i % 30] * (1 + i % 4) + random_.standard_normal(8) * 0.12 for i in range(300)] + [centres[0]] * 60
    table = vectors(spark, [(i, [float(x) for x in v], None) for i, v in enumerate(near)])
    rows = [x for x in usable(table.collect()) if any(x.embedding)]
    matrix = np.array([x.embedding for x in rows])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    links = {x.vec_id: int((matrix @ matrix[i] >= 0.9).sum()) - 1 for i, x in enumerate(rows)}
    got = {x.vec_id: x for x in link_near_vectors(table).collect() if x.vec_id is not None}
    assert len(got) == table.count() - 1
    links.pop(None)
    assert all(got[i].n_links <= n for i, n in links.items())
    assert sum(got[i].n_links for i in links) >= 0.95 * sum(links.values()) > 0
    assert all(x.n_links == 0 and x.kept and x.component_id == i for i, x in got.items() if i not in links)
    assert len({got[i].component_id for i in range(300, 360)} | {got[0].component_id}) == 1
    assert all(x.kept == (x.component_id == i) for i, x in got.items())


def test_spellings_equal_brute_force(spark):
    r = random.Random(4)
    base = ["".join(r.choice("abcdeé") for _ in range(r.choice([4, 5, 6, 9, 59, 60, 61, 62, 90]))) for _ in range(60)]

    def edited(w):
        i = r.randrange(len(w))
        return r.choice([w[:i] + w[i + 1 :], w[:i] + r.choice("abz") + w[i + 1 :], w[:i] + w[i] + w[i:], w[:i] + "x" + w[i:]])

    words = [w for b in base for w in [b] * r.randrange(1, 30) + [edited(b)] * 3 + [edited(edited(b))] * r.randrange(7)] + ["aaaaa", "aaaaaa", "aaaaaaa"] * 4
    n = {w: k for w, k in Counter(words).items() if k >= 3 and len(w) >= 5}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    expected = [(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n]
    table = spark.createDataFrame([(w, "x") for w in [*words, None, None, None, ""]], "word string, near string")
    assert sorted(map(str, map(tuple, group_spellings(table).collect()))) == sorted(map(str, expected)) and len(form) > 20


def test_word_runs(spark):
    texts = [None, "", "12 !", "Don't STOP Été-ÉTÉ x1y ŒUF ×÷", "z" * 2_000_000, "A\nb"]
    got = word_runs(spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")).collect()
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    assert Counter(map(tuple, got)) == Counter((i, lower(w)) for i, t in [*enumerate(texts), (3, texts[3])] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_empty_tables(spark):
    none = vectors(spark, []).limit(0)
    assert link_near_vectors(none).count() == mine_hard_negatives(none, F.col("vec_id") == 0).count() == 0
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
