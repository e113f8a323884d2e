"""Collocations: phrases whose words meet far more often than chance would have it.

Counting takes three passes over the texts. The first counts words and pairs of neighbouring words by
hash. Every part of a frequent phrase is frequent, so the second pass counts triples only where both
pairs were frequent, and the third counts phrases of all lengths only where all triples were; these
are few, and are kept as text. A bit table of fixed size tells which parts are frequent. It may take a
rare part for a frequent one, which is then counted and dropped.

The frequent phrases are then read as two sorted streams, as language-model estimators that work on
disk do. In the order of their first words, a phrase follows all its beginnings and precedes its
continuations; in the order of their last words, the same holds for its endings. One look at each
stream gives the counts of all parts and extensions, and merging the two gives the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paystats.llm.shingles import SLICE_BYTES, Shingler, mix
from paystats.llm.tables import prepare_workers, read_table, stored

LEAST_COUNT, LONGEST, BEST = 100, 5, 2000
NO_LANGUAGE = "und"
# Bits of the table of frequent words, pairs and triples (8 MB).
TABLE_BITS = 26
# A task keeps about this many different hashes before it passes their counts on.
TASK_KEYS = 4_000_000

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_IS_END = np.zeros(256, bool)
_IS_END[list(_PIECE_ENDS)] = True
_IS_APART = _IS_END.copy()
_IS_APART[list(b" \t")] = True
_PLACE = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Slice:
    """Some texts of one language as an array of words.

    ``joined[i]`` says whether word i and the next are in the same piece of text.
    """

    def __init__(self, hasher: Shingler, lang: str, raw: bytes):
        data = np.frombuffer(raw, np.uint8)
        self.lang, self.raw = lang, raw
        self.words, self.start, self.end = hasher.runs(data, _IS_APART)
        ends = np.cumsum(_IS_END[data], dtype=np.int32)
        self.joined = ends[self.start[1:]] == ends[self.end[:-1] - 1] if len(self.words) else np.zeros(0, bool)
        seed = mix(np.array([int.from_bytes(lang.encode()[:8], "little") + len(lang)], np.uint64))
        self.word_keys = mix(self.words ^ seed)
        self.pair_keys = mix(self.word_keys[:-1] * _PLACE[0] + self.word_keys[1:])

    def triples(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where three words start whose two pairs are in the table of frequent ones, and their hashes."""
        paired = self.joined & _in_table(table, self.pair_keys)
        at = np.flatnonzero(paired[:-1] & paired[1:])
        return at, mix(self.pair_keys[at] * _PLACE[1] + self.word_keys[at + 2])

    def text(self, first: int, last: int) -> str:
        """The words from ``first`` to ``last`` in lower case, one space between them."""
        return b" ".join(self.raw[self.start[first]:self.end[last]].lower().split()).decode("utf-8", "replace")


def _slices(batch: pd.DataFrame, hasher: Shingler) -> Iterator[Slice]:
    """The texts of a batch by language, in slices of bounded size; very long texts are cut between pieces."""
    for lang, texts in batch.groupby("lang")["text"]:
        held, size = [], 0
        for text in texts:
            raw, at = (text or "").encode("utf-8", "surrogatepass"), 0
            while at < len(raw):
                to = len(raw)
                if to - at > SLICE_BYTES:
                    to = 1 + max(raw.rfind(end, at, at + SLICE_BYTES) for end in (b"\n", b".", b","))
                    to = to if to > at else len(raw)
                if held and size + to - at > SLICE_BYTES:
                    yield Slice(hasher, lang, b"\n".join(held) + b"\n")
                    held, size = [], 0
                held.append(raw[at:to])
                size, at = size + to - at, to
        if held:
            yield Slice(hasher, lang, b"\n".join(held) + b"\n")


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and their total counts (how often they occur, if none are given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count_keys(table=None):
    """Counts by hash of words and pairs, or of triples that ``table`` allows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held, size = Shingler(), [], 0

        def total() -> pd.DataFrame:
            keys, counts = _summed(*(np.concatenate(part) for part in zip(*held)))
            return pd.DataFrame({"key": keys.view(np.int64), "n": counts})

        for batch in batches:
            for part in _slices(batch, hasher):
                keys = part.triples(table.value)[1] if table else np.concatenate([part.word_keys, part.pair_keys[part.joined]])
                held.append(_summed(keys))
                size += len(held[-1][0])
                if size > TASK_KEYS:
                    yield total()
                    held, size = [], 0
        if held:
            yield total()
    return run


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of ``2 ** TABLE_BITS`` bits, 32 to a number, with two set for each key; its size never grows."""
    place = F.explode(F.array(*[F.shiftright("key", by).bitwiseAND((1 << TABLE_BITS) - 1) for by in (0, 32)])).alias("place")
    rows = (keys.select(place).select(F.shiftright("place", 5).cast("int").alias("at"), F.expr("shiftleft(1L, cast(place & 31 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << TABLE_BITS - 5, np.uint32)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    def is_set(place: np.ndarray) -> np.ndarray:
        place = place & np.uint32((1 << TABLE_BITS) - 1)
        return (table[place >> np.uint32(5)] >> (place & np.uint32(31)) & np.uint32(1)).astype(bool)

    found = is_set(keys.astype(np.uint32))
    found[found] = is_set((keys[found] >> np.uint64(32)).astype(np.uint32))
    return found


def _count_phrases(table, longest: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Shingler()
        for batch in batches:
            for part in _slices(batch, hasher):
                paired = part.joined & _in_table(table.value, part.pair_keys)
                triple, keys = part.triples(table.value)
                goes_on = np.zeros(len(part.words) + longest, bool)
                goes_on[triple[_in_table(table.value, keys)]] = True
                phrases, counts = [""], [np.array([len(part.words)])]
                for size in range(1, longest + 1):
                    if size < 3:
                        at = np.flatnonzero(paired if size == 2 else _in_table(table.value, part.word_keys))
                    else:
                        at = at if size > 3 else triple
                        at = at[goes_on[at + size - 3]]
                    hashed = part.word_keys[at]
                    for j in range(1, size):
                        hashed = hashed * _PLACE[j] + part.word_keys[at + j]
                    _, first, n = np.unique(hashed, return_index=True, return_counts=True)
                    phrases += [part.text(i, i + size - 1) for i in at[first].tolist()]
                    counts.append(n)
                yield pd.DataFrame({"lang": part.lang, "phrase": phrases, "n": np.concatenate(counts)})
    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n) of all phrases of 1 to ``longest`` words found ``least`` times or more.

    The empty phrase of each language has the number of all its words. Only lang and text of ``docs``
    are read; words are those of ``mine_phrases``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")

    def frequent(table=None) -> np.ndarray:
        counted = texts.mapInPandas(_count_keys(table), "key long, n long").repartition("key")
        return _bit_table(counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    pairs = frequent()
    table = spark.sparkContext.broadcast(pairs | frequent(spark.sparkContext.broadcast(pairs)))
    counted = texts.mapInPandas(_count_phrases(table, longest), "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def _read_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each phrase with the counts of its beginnings, and whether one more word leaves its count the same.

    Rows (lang, phrase, words, n) come in the order of lang and words, so that the beginnings of a
    phrase are the last shorter ones seen. Only these are held.
    """
    columns = ["lang", "phrase", "n", "parts", "extended"]
    open_now: list[list] = []
    done: list[tuple] = []

    def close(depth: int) -> None:
        while len(open_now) > depth:
            lang, phrase, words, n, extended = open_now.pop()
            done.append((lang, phrase, n, [row[3] for row in open_now], extended))

    for batch in batches:
        for lang, phrase, words, n in zip(batch["lang"], batch["phrase"], batch["words"].map(list), batch["n"].tolist()):
            depth = len(words) - 1
            close(depth)
            while open_now and (open_now[-1][0] != lang or open_now[-1][2] != words[:len(open_now)]):
                close(len(open_now) - 1)
            if open_now and n == open_now[-1][3]:
                open_now[-1][4] = True
            open_now.append([lang, phrase, words, n, False])
        yield pd.DataFrame(done, columns=columns)
        done.clear()
    close(0)
    yield pd.DataFrame(done, columns=columns)


def _stream(phrases: DataFrame, backwards: bool) -> DataFrame:
    """The phrases in the order of their first words, or of their last ones, with what ``_read_stream`` finds."""
    words = F.split("phrase", " ")
    rows = phrases.select("lang", "phrase", (F.reverse(words) if backwards else words).alias("words"), "n")
    return rows.repartition("lang", F.col("words")[0]).sortWithinPartitions("lang", "words").mapInPandas(
        _read_stream, "lang string, phrase string, n long, parts array<long>, extended boolean")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` collocations of every language of ``docs`` (text, lang; null lang counts as "und").

    Words are runs of characters other than spaces and tabs, with A-Z in lower case; phrases don't cross
    ``.,;:!?`` or line breaks. A phrase of 2 to ``longest`` words found ``least`` times or more is cut in
    two where that gives the lowest score, floor(1000 * a * n / (l * r)): a, l and r count the phrase and
    its two parts, n all words of the language. Phrases inside a longer one that is as frequent are left
    out. Returns lang, rank, phrase, a, l, r, n and score, ties in the order of a, then phrase.

    Null and empty texts have no words. Repeated rows count repeatedly.
    """
    counts = frequent_phrases(docs, least, longest)
    phrases, totals = counts.where("phrase <> ''"), counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    starts = _stream(phrases, False).where("size(parts) > 0 and not extended").select("lang", "phrase", F.col("n").alias("a"), F.col("parts").alias("starts"))
    ends = _stream(phrases, True).where("size(parts) > 0 and not extended").select("lang", "phrase", F.col("parts").alias("ends"))
    both = starts.hint("merge").join(ends, ["lang", "phrase"]).join(totals, "lang")
    # Decimals, as these products may pass 64 bits
    cuts = F.expr("""transform(sequence(1, size(starts)), k -> struct(
        (1000 * cast(a as decimal(19, 0)) * cast(total as decimal(19, 0)))
            div (cast(starts[k - 1] as decimal(19, 0)) * cast(ends[size(ends) - k] as decimal(19, 0))) as score,
        k, starts[k - 1] as l, ends[size(ends) - k] as r))""")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (both.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return mine_phrases(read_table(spark, folder, "documents"))
