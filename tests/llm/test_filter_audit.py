"""The filter audit against its SQL and against a direct replay of every order."""

import random
from itertools import permutations

import duckdb
from paystats.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, quality string", "doc_id long, quality int, toxic int, text string"


def audited(spark, docs, labels):
    return sorted(map(tuple, filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()))


def by_sql(docs, labels):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, quality VARCHAR)")
    con.execute("CREATE TABLE labels (doc_id BIGINT, quality INTEGER, toxic INTEGER, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", docs)
    con.executemany("INSERT INTO labels VALUES (?, ?, ?, ?)", labels)
    return sorted(con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_audit_equals_its_sql_on_odd_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("ab Cd E f$ gé İx \t\n".split(" ")) + str(rng.randrange(spread)) for _ in range(rng.randrange(1, 420)))
             for spread in (3, 60, 900) for _ in range(12)] + ["", " ", None, "one"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x") for i in range(260)]
    docs += [(None, texts[0], "en", None), (None, texts[0], "de", None), (5, texts[0], "en", None), (5, texts[0], "de", None), docs[9], docs[9]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "y") for i in range(0, 260, 2)] + [(4, 1, None, "y"), (4, 1, 1, "y"), (9999, 1, 1, "y")]
    got = audited(spark, docs, labels)
    assert len(got) == 3 * 600
    assert got == by_sql(docs, labels)


def test_shapley_is_the_sum_over_all_orders():
    rng = random.Random(4)
    for players in (1, 2, 5):
        counts = {mask: rng.randrange(1000) for mask in range(1 << players)}
        removed = [0] * players
        for order in permutations(range(players)):
            before = 0
            for i in order:
                removed[i] += sum(n for mask, n in counts.items() if mask >> i & 1 and not mask & before)
                before |= 1 << i
        assert filter_audit.scaled_shapley(filter_audit.removal_game(counts, players), players) == removed


def test_no_documents_give_no_rows(spark):
    assert audited(spark, [], [(1, 1, 1, None)]) == []
    assert len(audited(spark, [(1, None, None, None)], [])) == 600
