import random
import re
from fractions import Fraction

import numpy as np
import pytest

from paystats.llm import jaccard_join
from paystats.llm.components import components
from paystats.llm.shingles import Shingler


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", low)


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    ids = [i for i, _ in rows]
    sets = [shingle_set(t) for _, t in rows]
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] < label[b]:
                    label[b] = label[a]
                    changed = True
    return sorted((i, len(s), c) for i, s, c in zip(ids, sets, label))


def near_copies(rng, n_groups, copies, length, changes):
    rows = []
    for _ in range(n_groups):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(changes + 1)):
                words[rng.randrange(length)] = f"w{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 6)


ODD = [None, "", " \n\t", "One", "one", "one two", "É a b c d", "É A b c d", "a\x1cb c d e f", "a\xa0b c d e f", "x " * 5000]


def run(spark, rows):
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, component_id string")
    return sorted(tuple(r) for r in jaccard_join.jaccard_components(docs).collect())


def test_components_equal_brute_force(spark):
    rows = near_copies(random.Random(1), 12, 5, 60, 5)
    rows += [(1000 + i, t) for i, t in enumerate(ODD)] + [(2000 + i, rows[i][1]) for i in range(4)]
    assert run(spark, rows) == brute_components(rows)


def test_split_groups_equal_brute_force(spark, small_parts):
    rows = near_copies(random.Random(2), 2, 40, 80, 7)
    assert run(spark, rows) == brute_components(rows)


def test_many_texts_with_one_passage_are_compared_in_bounded_groups(spark, small_parts, monkeypatch):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    texts = [passage + [f"w{rng.randrange(10**6)}" for _ in range(50)] for _ in range(120)]
    texts += [t[:-3] for t in texts[:30]]
    rng.shuffle(texts)
    rows = list(enumerate(" ".join(t) for t in texts))
    whole = jaccard_join._group_links

    def bounded(least):
        compare = whole(least)

        def run(group):
            if len(group) > 40:
                raise ValueError(f"{len(group)} sets in one group")
            return compare(group)
        return run

    monkeypatch.setattr(jaccard_join, "_group_links", bounded)
    assert run(spark, rows) == brute_components(rows)


def test_empty_table_and_missing_ids(spark):
    assert run(spark, []) == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert [r.component_id for r in jaccard_join.jaccard_components(docs).collect()] == [4, 4, 4]


def test_one_document_of_each_component_stays(spark):
    rows = [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, None), (4, ""), (5, "q r s t u v"), (5, "q r s t u v")]
    kept = jaccard_join.one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_different_texts_stay_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a b c d e f g"), (2, "h i j k l m n"), (2, "a b c d e f g"), (3, "o p q r s t u"), (3, "v w x y z a b"),
            (None, "c c d d e e f"), (None, "c c d d e e f"), (None, "C c d d e e f"), (None, None), (None, None)]
    kept = jaccard_join.one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r.doc_id, r.text and r.text.lower()) for r in kept.collect()), key=str)
    assert got == sorted([rows[i] for i in (0, 1, 3, 4, 5, 8, 9)], key=str)


def test_tree_finds_every_link():
    rng = random.Random(3)
    sets = [np.array(sorted(rng.sample(range(40), rng.randrange(1, 30))), np.uint64) for _ in range(120)]
    found = {frozenset((i, int(j))) for i, js in jaccard_join.SetTree(sets).links(Fraction(1, 2)) for j in js}
    real = {frozenset((i, j)) for i in range(120) for j in range(i)
            if 2 * len(np.intersect1d(sets[i], sets[j])) >= len(np.union1d(sets[i], sets[j]))}
    assert found == real and len(real) > 50


def test_shingles_match_word_tuples():
    texts = [t for _, t in near_copies(random.Random(4), 3, 3, 30, 3)] + ODD
    hashes, seen = list(Shingler().sets(texts)), {}
    for text, got in zip(texts, hashes):
        assert len(got) == len(shingle_set(text))
    everything = set().union(*(shingle_set(t) for t in texts))
    assert len(np.unique(np.concatenate(hashes))) == len(everything)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}
    assert components(edges.limit(0)).count() == 0
