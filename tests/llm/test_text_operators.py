"""Each operator against a plain version of itself, on small tables with odd rows."""

import os
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from paystats.llm import article, chat, decontaminate, language, neighbours, packing, personal_data, shards, warc


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# --- sharding

def test_shards_keep_equal_texts_together_and_fill_evenly(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(1, 400) + str(i)) for i in range(3000)]
    rows += [(5000 + i, "the same text") for i in range(30)] + [(None, None), (None, None), (7, ""), (7, "é")]
    got = shards.shard_documents(frame(spark, rows, "doc_id long, text string"), 4).collect()
    assert len(got) == len(rows)
    assert sum(r.size for r in got) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert {r.text_crc32 for r in got} == {zlib.crc32((t or "").encode()) for _, t in rows}
    assert len({r.shard for r in got if r.text_crc32 == zlib.crc32(b"the same text")}) == 1
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 60) for _ in range(3000)]
    free, want = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(f, b) for b, f in enumerate(free) if f >= sizes[i]]
        if not fits:
            free.append(100)
            fits = [(100, len(free) - 1)]
        want[i] = min(fits)[1]
        free[want[i]] -= sizes[i]
    assert shards.best_fit_decreasing(sizes, 100) == want


def test_a_text_above_an_equal_share_fills_one_bin():
    bins = shards.balanced_bins([100, 5, 5, 5, 5, 5, 5], 4)
    assert bins.count(bins[0]) == 1 and sorted(bins.count(b) for b in set(bins[1:])) == [2, 2, 2]


def test_sharding_an_empty_table(spark):
    assert shards.shard_documents(frame(spark, [], "doc_id long, text string")).count() == 0


# --- personal data; all addresses and numbers are made up for the test

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.luhn_valid(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, ok) in PATTERNS.items() for m in re.finditer(pattern, text or "") if ok(m[0])]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["a@b.c", "@", "x.y@d-e.f.g", ".", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-2030", "+", " ", "é",
             "1", "22", "-", "0", "(", "_", "a", "\n", "+49 30 901820"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        got = [(s.kind, s.start, s.end) for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS]
        assert got == plain_spans(text), text


def test_context_and_checksums_add_spans():
    text = "iban DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00, call 555 010 2030 or see 555 010 2031 words words words words words words"
    kinds = [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)]
    assert ("iban", "DE89 3704 0044 0532 0130 00") in kinds and not any("DE88" in t for _, t in kinds)
    assert ("local_phone", "555 010 2030") in kinds
    assert personal_data.redact("write to a@b.example now") == "write to [EMAIL] now"
    assert personal_data.redact(None) is None and personal_data.redact("") == ""


def test_account_numbers_end_before_the_next_word():
    for number, rest in (("ES9121000418450200051332", " EUR 500"), ("AT61 1904 3002 3457 3201", " BIC BKAUATWW"), ("BE68539007547034", " 2024"),
                         ("AT61 1904 3002 3457 3201", " BE68 5390 0754 7034"), ("NO93 8601 1117 947", " NOK 20")):
        spans = [(s.start, s.end) for s in personal_data.find_spans(f"IBAN {number}{rest}") if s.kind == "iban"]
        assert spans[:1] == [(5, 5 + len(number))] and len(spans) == 1 + rest.startswith(" BE68")


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "+1" + "(" * 300_000, "A1 " * 100_000):
        personal_data.find_spans(text)


def test_report_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "x@y.example", 0), (2, "", 0)]
    got = personal_data.personal_data_report(frame(spark, rows, "doc_id long, text string, found int")).orderBy("doc_id", "n_email").collect()
    assert [(r.doc_id, r.n_email, r.spans) for r in got] == [(None, 1, "email:0:11"), (1, 0, ""), (2, 0, ""), (2, 0, "")]


# --- packing

@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [None, "", " ", "a|b c | d", "Ｆｕｌｌ ﬁ é é J̌ x Σσ ΑΣ İ K", "it's 12,5 ... 'll <|endoftext|>.", "a\x1cb c\x85d\xa0e", "Word, word. WORD", "," * 9]


def test_word_ids_equal_whole_text_ids(tokenizer_path):
    tokenizer = packing.WordTokenizer(tokenizer_path)
    for _ in range(2):
        assert list(tokenizer.encode(ODD_TEXTS)) == [tokenizer._direct(t or "") for t in ODD_TEXTS]


def test_random_words_have_the_ids_of_the_whole_text(tokenizer_path):
    rng = random.Random(14)
    letters = [*"abcXYZ", *"İıŞşĞçÇéÉßΣσςΆάЙйЁǅŉﬁ\u0301\u0307\u030c", *"12½²", *",.'-|_", "京", "한", "ा", "क"]
    tokenizer = packing.WordTokenizer(tokenizer_path)
    texts = ["ŞİRKETİ. ŞİRKETİ, BİLGİ."] + [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 7))) + rng.choice(["", ".", ","])
                                                     for _ in range(30)) for _ in range(400)]
    assert list(tokenizer.encode(texts)) == [tokenizer._direct(t) for t in texts]


def test_packing_covers_every_document(spark, tokenizer_path):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["one", "two", "Three."]) for _ in range(rng.randrange(900)))) for i in range(200)]
    rows += [(1000, "word " * 9000), (None, None), (3, "again"), (3, "again")] + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = packing.pack_documents(frame(spark, rows, "doc_id long, text string"), tokenizer_path, keep_ids=True).collect()
    long = sorted((r.piece, r.start, r.length) for r in got if r.doc_id == 1000)
    assert long == [(0, 0, 4096), (1, 4096, 4096), (2, 8192, 809)]
    assert sum(r.doc_id == 3 for r in got) == 3 and len(got) == len(rows) + 2
    places = {}
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) <= 1.1 * sum(r.length for r in got) / 4096 + 1


def test_token_ids_are_moved_in_as_few_bytes_as_they_need(spark, scratch):
    from tokenizers import Tokenizer, models, pre_tokenizers
    words = {"|": 0, "end": 1, "?": 2} | {f"w{i}": i for i in range(3, 70_000)}
    tokenizer = Tokenizer(models.WordLevel(words, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = os.path.join(scratch, "words.json")
    tokenizer.save(path)
    docs = spark.createDataFrame([(1, "w5 w32767 w32768 w65535"), (2, "w5 w65536 w69999"), (3, None)], "doc_id long, text string")
    cut = next(packing._cut(path, True)(iter([docs.toPandas()])))
    assert [None if ids is None else ids.itemsize for ids in cut["short_ids"]] == [2, None, 2]
    assert {r.doc_id: r.ids for r in packing.pack_documents(docs, path, keep_ids=True).collect()} == {
        1: [5, 32767, 32768, 65535, 1], 2: [5, 65536, 69999, 1], 3: [1]}


def test_best_fit_closes_the_fullest_sequence():
    assert packing.best_fit([6, 7, 3, 4], 10) == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert packing.best_fit([6, 7, 3, 4], 10, open_limit=1) == [(0, 0), (1, 0), (0, 6), (2, 0)]


# --- language

def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    words = {"aa": "the of and thing water with from".split(), "bb": "der die und wasser mit von ding".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 !?", None), (None, rows[0][1], rows[0][2])]
    got = language.identify_languages(frame(spark, rows + odd, "doc_id long, text string, lang string")).collect()
    real = {i: lang for i, _, lang in rows}
    held = [r for r in got if r.held_out and r.doc_id in real]
    assert len(held) > 40 and all(r.lang_pred == real[r.doc_id] for r in held)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == {"und"} and all(0 <= r.score <= 1 for r in got)
    kept = language.with_known_language(frame(spark, rows + odd, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and kept.count() == len(rows) + 1


def test_short_texts_have_a_language():
    passages = {"aa": b"the water and the thing with all of them from here ", "bb": b"das wasser und die dinge mit allen von ihnen hier "}
    model = language.CompressionClassifier(passages)
    for text, lang in (("The thing with all.", "aa"), ("Die Dinge mit allen.", "bb"), ("und die Dinge", "bb")):
        found, margin = model.classify(text)
        assert found == lang and margin >= language.LEAST_MARGIN


def test_number_signs_are_no_letters():
    model = language.CompressionClassifier({"en": b"the cat sat on the mat", "de": b"die katze sitzt auf der matte"})
    assert {model.classify(text) for text in ("² ½", "①", "12 _", "")} == {(language.UNKNOWN, 0.0)}
    assert model.classify("²the cat sat")[0] == "en"


def test_without_labels_no_document_is_dropped(spark):
    docs = frame(spark, [(1, "some text", None), (2, "", None)], "doc_id long, text string, lang string")
    assert language.with_known_language(docs).count() == 2


def test_without_labels_every_language_is_unknown(spark):
    got = language.identify_languages(frame(spark, [(1, "some text", None)], "doc_id long, text string, lang string")).first()
    assert (got.lang_pred, got.score) == ("und", 0.0)


# --- neighbours

def test_hilbert_curve_moves_by_single_steps():
    import numpy as np
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = neighbours.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_of_clustered_and_odd_vectors(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(neighbours, "CURVES", 6)
    monkeypatch.setattr(neighbours, "BLOCKS", 8)
    monkeypatch.setattr(neighbours, "TASK_ROWS", 50)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = [(i, (centres[i % 20] + 0.1 * rng.normal(size=16)).tolist()) for i in range(400)]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [1.0, None]), (504, [float("nan")] * 16), (505, [1.0, 2.0]), (None, vectors[0][1])]
    odd += [(600 + i, vectors[0][1]) for i in range(20)] + [vectors[3]]
    got = neighbours.nearest_neighbours(frame(spark, vectors + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    data = {i: np.array(v, np.float32).astype(float) for i, v in vectors + odd[7:]}
    hits = total = 0
    for query in [i for i in data if i % 50 == 0]:
        scores = {i: float(v @ data[query] / np.linalg.norm(v) / np.linalg.norm(data[query])) for i, v in data.items() if i != query}
        real = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits, total = hits + len(set(real) & {r.vec_id for r in mine}), total + 5
    assert hits >= 0.95 * total
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 0), key=lambda r: r["rank"])] == [600, 601, 602, 603, 604]


def test_few_vectors_of_a_width_are_all_compared(spark):
    import numpy as np
    rng = np.random.default_rng(9)
    for counts in ({2: 3}, {5: 12, 3: 2}, {8: 100, 2: 7}):
        rows = [(i, rng.normal(size=width).tolist()) for width, n in counts.items() for i in range(1000 * width, 1000 * width + n)]
        got = neighbours.nearest_neighbours(frame(spark, rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 4 == 0).collect()
        for query, vector in rows:
            if query % 4 == 0:
                score = {i: np.dot(v, vector) / np.linalg.norm(v) / np.linalg.norm(vector) for i, v in rows if i != query and len(v) == len(vector)}
                want = sorted(score, key=lambda i: (-score[i], i))[:5]
                assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])] == want


# --- archives; the records are made up for the test

def arc(version, records, named=True):
    fields = " ".join(warc.ARC_FIELDS[version])
    about = f"{version} 0 test\n" + (fields + "\n" if named else "")
    out = f"filedesc://t.arc 0.0.0.0 20050101000000 text/plain {len(about)}\n{about}\n".encode()
    for url, body in records:
        rest = "" if version == "1" else " 200 - - 0 t.arc"
        out += f"{url} 192.0.2.1 20040101020304 text/html{rest} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_survive_the_conversion(spark):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
    archives = [(5, arc("1", [("http://a.example/x y", http + b"same"), ("http://a.example/2", binary)])), (3, arc("2", [("http://b.example/", http + b"same")])),
                (4, arc("1", [("http://c.example/", http), ("http://c.example/2", http)], named=False)), (9, None), (10, arc("1", [])), (None, arc("1", [("u", b"same")]))]
    folder = warc.convert_arc(frame(spark, archives, "archive_id long, content binary"))
    got = {(r.archive_id, r.record): r for r in warc.read_warc(spark, folder).collect()}
    assert {k: (r.record_type, r.payload_bytes, r.refers_to) for k, r in got.items()} == {
        (5, 0): ("revisit", 4, 3), (5, 1): ("resource", len(binary), None), (3, 0): ("response", 4, None),
        (4, 0): ("response", 0, None), (4, 1): ("revisit", 0, 4), (None, 0): ("revisit", 4, 3)}
    assert got[5, 0].url == "http://a.example/x y" and got[5, 0].date == "2004-01-01T02:03:04Z"
    assert got[5, 1].payload_digest == warc.digest(binary)


def test_archives_that_share_an_id_keep_their_own_payloads(spark):
    bodies = [(1, b"known"), (2, b"known"), (2, b"another text"), (None, b"known"), (None, b"a third text"), (3, b"another text")]
    archives = [(i, arc("1", [("http://a.example/", body)])) for i, body in bodies]
    folder = warc.convert_arc(frame(spark, archives, "archive_id long, content binary"))
    got = [(r.archive_id, r.payload_digest, r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_warc(spark, folder).collect()]
    revisits = {(2, b"known"): 1, (None, b"known"): 1, (3, b"another text"): 2}
    want = [(i, warc.digest(b), "revisit" if (i, b) in revisits else "resource", len(b), revisits.get((i, b))) for i, b in bodies]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_large_records_get_files_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 10_000)
    monkeypatch.setattr(warc, "FILE_RECORDS", 10)
    bodies = [bytes([65 + i]) * (4_000 if i % 3 == 0 else 100) for i in range(20)]
    archives = frame(spark, [(1, arc("1", [("http://a.example/", body) for body in bodies]))], "archive_id long, content binary")
    folder = warc.convert_arc(archives)
    assert spark.read.format("binaryFile").load(folder).agg({"length": "max"}).first()[0] < 20_000
    assert sorted((r.record, r.payload_digest) for r in warc.read_warc(spark, folder).collect()) == [(i, warc.digest(b)) for i, b in enumerate(bodies)]


def test_damaged_archives_are_refused():
    good = arc("1", [("http://a.example/", b"text")])
    for bad in (good[:-3], b"http://a.example/ 192.0.2.1 20040101 text/html 1\nx", good + b"too few fields\n"):
        with pytest.raises(ValueError):
            list(warc.arc_records(bad))


# --- main text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div class="ad">Buy this now.</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b> text&nbsp;here.<br>More.<p>Short<p>See <a href="/x">this page</a>, too.
<aside>Related things.</aside><section class="comments"><p>A reader writes a long comment that would count as text elsewhere, with a stop.</p></section></article>
<form><p>Your name</p><button>Send</button></form><div id="sidebar"><p>Popular posts of this week, in a long line of words that ends well.</p></div>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page():
    assert article.main_text(PAGE) == "A & B\nFirst bold text here. More.\nShort\nSee this page, too."


def test_wrappers_and_an_open_head_do_not_hide_the_article():
    want = article.main_text(PAGE)
    for old, new in (("<body>", '<body class="right-sidebar nav">'), ("<body>", '<body><form id="page"><div class="has-sidebar">'), ("</head><body>", "<body>"),
                     ("</head><body>", "")):
        assert article.main_text(PAGE.replace(old, new)) == want
    form = "<title>T</title><body><form><h1>A title</h1><p>" + "A page may stand in a form as a whole and still have its text. " * 3 + "</p></form>"
    assert "still have its text." in article.main_text(form)
    text = " ".join(["The text of the page is longer than any teaser."] * 3)
    assert article.main_text(f"<p>{text}</p><div class=sidebar><article><p>A teaser.</p></article></div>") == text


def test_main_text_of_odd_pages(spark):
    plain = "<body><p>" + "A page without any article element still has its text. " * 3 + "</p></body>"
    assert article.main_text(plain).startswith("A page without")
    pages = [None, "", "<", "<p", "no markup at all.", "<script>x", "<!-- open", "<b>" * 3000 + "Deep text.", "<div>" * 3000 + "Deep text."]
    frame(spark, [(t,) for t in pages], "html string").select(article.extracted_text(spark)).collect()
    assert article.main_text(None) == "" and article.main_text("<script>x") == ""


def test_very_long_pages_take_linear_time():
    sentence = "<p>This sentence belongs to an article and is long enough to be taken for a part of its text. "
    start = time.perf_counter()
    text = article.main_text("<body><nav><a href=x>Home</a></nav><article>" + sentence * 80_000 + "</article>")
    assert text.count("\n") == 79_999
    assert article.main_text("<p>One.</p>" + "<b " * 300_000).startswith("One.")
    assert article.main_text("<article><p>A sentence.</p></article><!-- open") == "A sentence."
    assert time.perf_counter() - start < 20


def test_cut_is_a_minimum():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [rng.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, rng.randrange(1, 6)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(s) for s, on in zip(scores, side) if (s > 0) != on and s) + sum(c for a, b, c in edges if side[a] != side[b])
        least = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(article.minimum_cut(scores, edges)) == least


# --- chat; the dialogue is made up for the test

def test_every_speaker_becomes_the_assistant(spark):
    rows = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Héllo"), (1, 3, "ann", None), (1, 2, "bob", "Héllo"), (1, 70, "cy", "Late"),
            (2, 0, None, "?"), (None, 0, "ann", "x"), (3, None, "ann", "y")]
    got = {(r.conv_id, r.speaker, r.part): r for r in chat.speaker_perspectives(frame(spark, rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, s, p) for s in ("ann", "bob", "cy") for p in (0, 1)} | {(3, "ann", 0)}
    ann = got[1, "ann", 0]
    assert ann.text == "<|system|>\nRules\n<|assistant|>\nHi\n<|user|> bob\nHéllo\n<|assistant|>\n\n"
    assert [ann.text[t.start:t.end] for t in ann.trained] == ["Hi", ""]
    assert [got[1, "bob", 0].text[t.start:t.end] for t in got[1, "bob", 0].trained] == ["Héllo"]
    assert got[1, "cy", 0].trained == [] and got[1, "cy", 1].n_turns == 1


# --- benchmark items

@pytest.mark.parametrize("block", [10_000, 7])
def test_items_inside_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK", block)
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 5, 6, 9, 20, 60])))) for i in range(60)] + [(70, None), (71, ""), (5, "dup licate")]
    docs = []
    for d in range(150):
        text = [word() for _ in range(rng.randrange(5, 900))]
        piece = rng.choice(items[:60])[1].split()
        if rng.random() < 0.3:
            piece[rng.randrange(len(piece))] = "changed"
        if rng.random() < 0.6:
            text[3:3] = piece
        docs.append((d, " ".join(text).title() if d % 7 == 0 else " ".join(text)))
    docs += [(900, None), (901, ""), (902, items[0][1]), (None, items[40][1])]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    want = {(d, i, len(shingles(t)), len(shingles(t) & shingles(x))) for d, x in docs for i, t in items
            if shingles(t) and len(shingles(t) & shingles(x)) >= 0.75 * len(shingles(t))}
    table, tests = frame(spark, docs, "doc_id long, text string"), frame(spark, items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.item_shingles, r.shared) for r in decontaminate.find_benchmark_items(table, tests).collect()}
    assert got == want and len(want) > 50
    clean = {r.doc_id for r in decontaminate.without_benchmark_items(table, tests).collect()}
    assert clean == {d for d, _ in docs} - {d for d, *_ in want}
    assert decontaminate.without_benchmark_items(table, tests.limit(0)).count() == len(docs)
