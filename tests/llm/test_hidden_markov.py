"""The hidden Markov model against sums over all sequences of states, and scores against plain counts."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
from paystats.llm import hidden_markov as hm


def small_model(states=3, symbols=5):
    rng = np.random.default_rng(1)
    start, move, emit = rng.random(states), rng.random((states, states)), rng.random((symbols, states))
    return hm.HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), np.full(states, 1 / states))


def all_paths(model, text):
    for path in product(range(len(model.start)), repeat=len(text)):
        p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        yield path, p * np.prod([model.emit[w, s] for w, s in zip(text, path)])


TEXTS = [[0, 3, 3, 1, 4], [2], [1, 1], [4, 0, 2, 2, 0, 1]]


def test_probability_is_the_sum_over_all_paths():
    model = small_model()
    got = model.log_probability(np.concatenate(TEXTS), np.array([len(t) for t in TEXTS]))
    assert np.allclose(got, [math.log(sum(p for _, p in all_paths(model, t))) for t in TEXTS])


def test_expected_counts_are_those_of_all_paths():
    model, counts = small_model(), hm.ExpectedCounts(small_model())
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in TEXTS:
        paths = list(all_paths(model, text))
        total = sum(p for _, p in paths)
        for path, p in paths:
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for word, state in zip(text, path):
                emit[word, state] += p / total
    first = np.concatenate([[True] + [False] * (len(t) - 1) for t in TEXTS])
    counts.add(np.concatenate(TEXTS).astype(np.int32), first)
    for got, want in ((counts.start, start), (counts.move, move), (counts.emit, emit)):
        assert np.allclose(got, want, atol=1e-5)


def test_scores_of_odd_rows_and_of_texts_never_learnt_from(spark, monkeypatch):
    rng = random.Random(8)
    words = {"x": "the cat sat on a mat and ran".split(), "y": "die Katze saß auf der Matte und lief".split()}
    rows = [(i, " ".join(rng.choice(words["xy"[i % 2]]) for _ in range(rng.randrange(1, 80)))) for i in range(600)]
    rows += [(None, "the cat"), (1000, None), (1001, ""), (1002, " \t\n"), (7, "the cat"), (7, "the cat"), (1003, "THE cat zebra " * 3000)]
    got = hm.score_texts(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunk string").repartition(3)).collect()
    assert len(got) == len(rows)

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows if i is not None}
    counts = Counter(w for i, text in rows if i is not None and not held[i] for w in tokens(text))
    total = counts.total()
    want = Counter()
    for i, text in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text))
        want[i, held.get(i, False), len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.held_out and r.n_tokens > 20]
    assert len(unseen) > 40 and all(r.base_score < r.score < 0 for r in unseen)


def test_no_texts(spark):
    assert hm.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    (row,) = hm.score_texts(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
