"""Phrase mining against a plain version that counts every phrase in memory."""

import random
import re
from collections import Counter

from paystats.llm import phrases


def plain(rows, least, longest, best):
    """All phrases counted in a dictionary, and every longer candidate compared with every phrase inside it."""
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, n = Counter(), 0
        for text, of in rows:
            if (of or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_phrases_equal_the_plain_version(spark):
    rng = random.Random(6)
    words = ["a", "b", "A", "Ça", "d", "été", "İx", "e-f", " ", "g"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "! "]
    rows = [("".join(rng.choice(words[:rng.randrange(3, 11)]) + rng.choice(marks) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None]))
            for _ in range(300)]
    rows += [("new york city hall opens", "en")] * 40 + [("new york", "en")] * 5 + [(None, "en"), ("", "en"), (" .. ", None), ("x " * 5000, "fr")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(5)
    for least, longest, best in ((4, 5, 100_000), (30, 3, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, least, longest, best).collect()))
        assert got == plain(rows, least, longest, best)
        assert len(got) > 10


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    import pandas as pd
    text = "one two three. four five six, seven eight\n" * 5 + "w" * 100 + " end"
    parts = list(phrases._slices(pd.DataFrame({"lang": ["en"], "text": [text]}), phrases.Shingler()))
    assert len(parts) > 3 and sum(len(p.words) for p in parts) == len(re.split(r"[ .,\n]+", text))
    assert sum(int(p.joined.sum()) for p in parts) == 5 * 5 + 1


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0
