"""Bank name groups against a comparison of every name with every other."""

import random
import re
from collections import Counter

from paystats.operators.numbering import numbered
from paystats.plans.bank_names import bank_name_merge
from pyspark.sql import functions as F


def words_of(name):
    return [w for w in re.sub(r"[^\w\s]|_", "", name.lower()).split() if w not in ("ltd", "limited")]


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(uses):
    names = list(uses)
    group = {n: n for n in names}
    for a in names:
        for b in names:
            x, y = words_of(a), words_of(b)
            differ = [(v, w) for v, w in zip(x, y) if v != w] if len(x) == len(y) else None
            if x and (x == y or differ and len(differ) == 1 and min(map(len, differ[0])) >= 8 and one_letter_apart(*differ[0])):
                old, new = group[b], group[a]
                group = {n: new if g == old else g for n, g in group.items()}
    out = {}
    for name in names:
        members = [n for n in names if group[n] == group[name]]
        out[name] = (min(members, key=lambda n: (-uses[n], n.encode())), len(members))
    return out


def test_groups_equal_a_comparison_of_all_names(spark):
    rng = random.Random(21)
    uses = Counter()
    for base in ("Standard Chartered Bank", "Maharashtra Gramin Bank Ltd.", "Canara Bank", "Mehsana Urban Co-operative", "aaaaaaaa", "aaaaaaab Bank"):
        for _ in range(25):
            name = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(name))
                name[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "x", name[at]])
            uses[rng.choice([str, str.upper])("".join(name)) + rng.choice(["", "", ".", " Ltd", " LIMITED", "  "])] += rng.randrange(1, 4)
    uses.update({"--": 2, "..": 1, "Ltd": 3})
    rows = [(n,) for n, k in uses.items() for _ in range(k)] + [(None,)]
    got = {r.bank_name: (r.merged_name, r.spellings) for r in bank_name_merge(spark.createDataFrame(rows, "bank_name string")).collect()}
    assert got == plain(uses)
    assert len({merged for merged, _ in got.values()}) < 0.8 * len(got)


def test_numbers_follow_a_global_order(spark):
    rows = [(f"{i * 7919 % 1000:04}",) for i in range(1000)]
    got = numbered(spark.createDataFrame(rows, "name string").repartition(7), [F.col("name")], "id", after=5).collect()
    assert {r.name: r.id for r in got} == {f"{i:04}": i + 6 for i in range(1000)}
    assert numbered(spark.createDataFrame([], "name string"), [F.col("name")], "id").count() == 0
