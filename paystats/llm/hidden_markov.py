"""Scoring texts by a hidden Markov language model that is trained on the corpus.

Every word comes from one of a few hidden states, which follow each other as a Markov chain. States
come to stand for languages, subjects and kinds of words, so a word is judged by what is around it.

* Texts are kept as numbered words, in chunks of many documents (``CHUNK_TOKENS``). Each chunk asks for
  the corpus counts of its distinct words once, so that counting never moves single words of a text. Words
  are counted by ranges of their hashes: a chunk sends its words of a range as one row, and gets their
  counts and symbols back in the same order.
* Words that make up 1 / ``OWN_SYMBOLS`` of the training text or more have an emission of their own. There
  can't be more than ``OWN_SYMBOLS`` of them in a corpus of any size. The others share the emission of all
  rare words with the same ending, and divide it by their counts.
* Each round of Baum-Welch computes the expected counts of each chunk where it lies, sums them with
  Spark and renews the model from the sums. The model's size has a fixed bound, so it can be sent to
  all workers.
* A text's probability is the exact sum over all sequences of states, by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from paystats.llm.shingles import SLICE_BYTES, WHITE_SPACE, Shingler
from paystats.llm.tables import prepare_workers, read_table, release_memory, stored

STATES, ROUNDS = 8, 6
OWN_SYMBOLS, ENDINGS = 1 << 18, 1 << 12
CHUNK_TOKENS = 1_000_000
# Hashes are cut into so many ranges that one holds about as many words as this number of chunks, or fewer.
RANGE_CHUNKS = 8
# Training reads the texts in runs of so many words, so many runs at a time.
RUN_TOKENS, RUNS = 128, 4096
# Every state's emissions start from so many words drawn from the whole corpus, so that none is impossible.
PRIOR_TOKENS = 50.0
# The hash of the mark that ends every text.
END = np.uint64(1)
_BY_STATE = [f"s{state}" for state in range(STATES)]
_HAS_ID, _LEARN, _HELD_OUT = 1, 2, 4


def _packed(numbers: np.ndarray) -> bytes:
    """Integers as compressed bytes, the lowest byte of all first: high bytes are mostly zeros and take no space."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _endings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number below ``ENDINGS`` for the last three bytes of each word, in lower case."""
    low = np.where((data >= 65) & (data <= 90), data | 32, data)
    code = np.zeros(len(start), np.uint32)
    for back in (3, 2, 1):
        at = end - back
        code = code * np.uint32(0x01000193) ^ np.where(at >= start, low[np.maximum(at, 0)], 0).astype(np.uint32)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - ENDINGS.bit_length() + 1)).astype(np.int32)


def _number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of documents (doc_id, flags, text) with their distinct words, by hash, and each text as word numbers.

    The most frequent words of a chunk have the smallest numbers; ``order`` leads from these to the words.
    """
    hasher = Shingler()
    held, size = [], 0

    def chunk() -> pd.DataFrame:
        ids, flags, lengths, hashes, endings = (np.concatenate(part) for part in zip(*held))
        words, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        ending = np.zeros(len(words), np.int64)
        ending[place] = endings
        learnt = np.bincount(place[np.repeat(flags & _LEARN > 0, lengths)], minlength=len(words))
        order = np.argsort(-counts, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        return pd.DataFrame({"chunk": [int(np.random.default_rng().integers(1 << 62))], "learnt_tokens": [int(learnt.sum())],
                             "words": [words.tobytes()], "endings": [_packed(ending)], "learnt": [_packed(learnt)], "order": [_packed(order)],
                             "ids": [ids.tobytes()], "flags": [flags.tobytes()], "lengths": [_packed(lengths)], "tokens": [_packed(number[place])]})

    def add(rows: pd.DataFrame, texts: list[bytes]) -> int:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        hashes, start, end = hasher.runs(data, WHITE_SPACE)
        last = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
        held.append((rows["doc_id"].fillna(0).to_numpy(np.int64), rows["flags"].to_numpy(np.uint8), np.diff(last, prepend=0) + 1,
                     np.insert(hashes, last, END), np.insert(_endings(data, start, end), last, 0)))
        return len(hashes) + len(texts)

    for batch in batches:
        batch["doc_id"] = batch["doc_id"].astype("Int64")
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
        ends = np.cumsum([len(t) for t in texts])
        cut = [0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), len(texts)]
        for lo, hi in zip(cut, cut[1:]):
            if hi > lo:
                size += add(batch.iloc[lo:hi], texts[lo:hi])
            if size > CHUNK_TOKENS:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()
        held.clear()
    release_memory()


def _by_range(bits: int):
    """The distinct words of each chunk, a row for each range of hashes (their first ``bits`` bits) that has any."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, endings, learnt = np.frombuffer(row.words, np.uint64), _unpacked(row.endings), _unpacked(row.learnt)
                ranges = (words >> np.uint64(64 - bits)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(words)]
                yield pd.DataFrame([(int(ranges[lo]), row.chunk, words[lo:hi].tobytes(), _packed(endings[lo:hi]), _packed(learnt[lo:hi]))
                                    for lo, hi in zip(cuts, cuts[1:])], columns=["range", "chunk", "words", "endings", "learnt"])
        release_memory()
    return run


def _count_range(least: float):
    """Count the words of one range of hashes over all chunks.

    Each chunk gets back the ``counts`` of its words and their ``places``: the place among the range's words
    with at least ``least`` occurrences, or -1 - ending for a rarer word. One more row, without a chunk,
    has the counts of these frequent words and the sums over the rare ones by their ending.
    """
    def run(asked: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(w, np.uint64) for w in asked["words"]]
        words, at = np.unique(np.concatenate(parts), return_inverse=True)
        counts, endings = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        np.add.at(counts, at, np.concatenate([_unpacked(n) for n in asked["learnt"]]))
        endings[at] = np.concatenate([_unpacked(e) for e in asked["endings"]])
        own = (counts > 0) & (counts >= least)
        places = np.where(own, np.cumsum(own) - 1, -1 - endings)
        rare = pd.DataFrame({"ending": endings, "n": counts, "words": 1})[~own & (counts > 0)].groupby("ending", as_index=False).sum()
        ends = np.cumsum([len(p) for p in parts])[:-1]
        out = pd.DataFrame({"chunk": asked["chunk"].astype("Int64"), "counts": [_packed(counts[a]) for a in np.split(at, ends)],
                            "places": [_packed(places[a]) for a in np.split(at, ends)], "own": [[]] * len(parts), "rare": [[]] * len(parts)})
        summary = pd.DataFrame({"chunk": pd.Series([None], dtype="Int64"), "counts": [b""], "places": [b""], "own": [counts[own]], "rare": [rare.to_dict("records")]})
        return pd.concat([out, summary]).assign(range=asked["range"].iloc[0])[["range", "chunk", "counts", "places", "own", "rare"]]
    return run


class HiddenMarkovModel:
    """Start, transition and emission probabilities of a chain of hidden states.

    ``usual`` is how often each state occurs; a run from the middle of a text starts with it.
    """

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, usual: np.ndarray):
        self.start, self.move, self.emit, self.usual = start, move, emit, usual

    @classmethod
    def random(cls, shares: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
        """A model whose states stay put for a while and each prefer other symbols; ``shares`` says how frequent these are."""
        emit = shares[:, None] * np.exp(np.random.default_rng(13).normal(size=(len(shares), states)))
        even = np.full(states, 1 / states)
        return cls(even, 0.9 * np.eye(states) + 0.1 / states, emit / emit.sum(axis=0), even)

    def renewed(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, shares: np.ndarray) -> HiddenMarkovModel:
        """The model that fits expected counts best, with a few words of prior for each state."""
        usual = emit.sum(axis=0) + 1
        emit = emit + PRIOR_TOKENS * shares[:, None]
        move, start = move + 1 / len(start), start + 1 / len(start)
        return HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), usual / usual.sum())

    def log_probability(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each sequence; ``symbols`` holds them one after the other."""
        order = np.argsort(-lengths, kind="stable")
        first, lengths, out = (np.cumsum(lengths) - lengths)[order], lengths[order], np.zeros(len(lengths))
        state = np.broadcast_to(self.start, (len(lengths), len(self.start)))
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for t, n in enumerate(alive.tolist()):
            now = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[first[:n] + t]]
            total = now.sum(axis=1)
            out[:n] += np.log(total)
            state = now / total[:, None]
        back = np.empty(len(order))
        back[order] = out
        return back


class ExpectedCounts:
    """Sums of how often a model expects each start, transition and emission in some texts."""

    def __init__(self, model: HiddenMarkovModel):
        self.model = HiddenMarkovModel(*(p.astype(np.float32) for p in (model.start, model.move, model.emit, model.usual)))
        self.start, self.move, self.emit = (np.zeros(p.shape) for p in (model.start, model.move, model.emit))

    def add(self, symbols: np.ndarray, first: np.ndarray) -> None:
        """Add texts that follow each other in ``symbols``; ``first`` marks where one begins.

        They are read in runs of ``RUN_TOKENS``. What lies before a run has no say in its first states.
        """
        whole = len(symbols) // RUN_TOKENS * RUN_TOKENS
        for lo in range(0, whole, RUNS * RUN_TOKENS):
            hi = min(whole, lo + RUNS * RUN_TOKENS)
            self._add_runs(*(np.ascontiguousarray(a[lo:hi].reshape(-1, RUN_TOKENS).T) for a in (symbols, first)))
        if whole < len(symbols):
            self._add_runs(symbols[whole:, None], first[whole:, None])

    def _add_runs(self, symbols: np.ndarray, first: np.ndarray) -> None:
        """One column for each run: forward, then backward, both scaled at every step."""
        model, steps = self.model, len(symbols)
        state, total = np.empty((*symbols.shape, len(model.start)), np.float32), np.empty(symbols.shape, np.float32)
        any_first = first.any(axis=1)
        for t in range(steps):
            now = state[t - 1] @ model.move if t else np.tile(model.usual, (symbols.shape[1], 1))
            if any_first[t]:
                now[first[t]] = model.start
            now *= model.emit[symbols[t]]
            total[t] = now.sum(axis=1)
            np.divide(now, total[t][:, None], out=state[t])
        later, moves = np.ones_like(state[0]), np.zeros(model.move.shape)
        for t in range(steps - 1, 0, -1):
            ahead = model.emit[symbols[t]] * later
            ahead /= total[t][:, None]
            state[t] *= later
            later = ahead @ model.move.T
            if any_first[t]:
                later[first[t]], ahead[first[t]] = 1, 0
            moves += state[t - 1].T @ ahead
        state[0] *= later
        self.move += moves * model.move
        self.start += state[first].sum(axis=0)
        for s in range(len(model.start)):
            self.emit[:, s] += np.bincount(symbols.ravel(), weights=state[..., s].ravel(), minlength=len(self.emit))

    def rows(self) -> pd.DataFrame:
        """All sums as (kind, place, s0, s1, ...), one for each state; place is a symbol or the state before."""
        parts = []
        for kind, sums in enumerate((self.start[None], self.move, self.emit)):
            place = np.flatnonzero(sums.any(axis=1))
            parts.append(pd.DataFrame(sums[place], columns=_BY_STATE[:sums.shape[1]]).assign(kind=kind, place=place))
        return pd.concat(parts)


def _expected_counts(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = ExpectedCounts(model.value)
        for batch in batches:
            for flags, lengths, tokens, symbols in zip(batch["flags"], batch["lengths"], batch["tokens"], batch["symbols"]):
                lengths, learn = _unpacked(lengths), np.frombuffer(flags, np.uint8) & _LEARN > 0
                first = np.zeros(lengths.sum(), bool)
                first[np.cumsum(lengths) - lengths] = True
                chosen = np.repeat(learn, lengths)
                counts.add(_unpacked(symbols)[_unpacked(tokens)[chosen]], first[chosen])
        yield counts.rows()
        release_memory()
    return run


def _train(texts: DataFrame, shares: np.ndarray, rounds: int) -> HiddenMarkovModel:
    """Baum-Welch over the chunks of ``texts``: expected counts where they lie, sums by Spark."""
    context, model = texts.sparkSession.sparkContext, HiddenMarkovModel.random(shares)
    for _ in range(rounds):
        columns = ", ".join(f"{s} double" for s in _BY_STATE)
        sums = (texts.select("flags", "lengths", "tokens", "symbols").mapInPandas(_expected_counts(context.broadcast(model)), f"kind int, place int, {columns}")
                .groupBy("kind", "place").agg(*[F.sum(s).alias(s) for s in _BY_STATE]).toPandas())
        counts = [np.zeros((1, STATES)), np.zeros((STATES, STATES)), np.zeros((len(shares), STATES))]
        for kind, part in sums.groupby("kind"):
            counts[kind][part["place"]] = part[_BY_STATE]
        model = model.renewed(counts[0][0], counts[1], counts[2], shares)
    return model


class Vocabulary:
    """How words become symbols: the frequent ones by themselves, the others by their endings.

    ``first`` has the first symbol of each range of hashes with frequent words, of which there are ``own`` in all.
    """

    def __init__(self, first: dict[int, int], own: int, rare_tokens: np.ndarray, rare_words: np.ndarray, tokens: int):
        self.first, self.own, self.rare_tokens, self.rare_words, self.tokens = first, own, rare_tokens, rare_words, tokens
        self.words = own + int(rare_words.sum())

    def symbols(self, ranges: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol, and the logarithm of its share of that symbol; ``ranges`` has the first symbol of its range."""
        own, endings = places >= 0, np.maximum(-1 - places, 0)
        share = np.log10((counts + 1) / (self.rare_tokens[endings] + self.rare_words[endings] + 1))
        return np.where(own, ranges + places, self.own + endings), np.where(own, 0.0, share)


def _with_symbols(vocabulary):
    def run(chunk: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        known, row, counted = vocabulary.value, chunk.iloc[0], counted.sort_values("range")
        parts = [_unpacked(n) for n in counted["counts"]]
        first = np.repeat([known.first.get(r, 0) for r in counted["range"]], [len(p) for p in parts])
        order, per_word = _unpacked(row["order"]), np.concatenate(parts)
        symbols, shares = known.symbols(first, np.concatenate([_unpacked(p) for p in counted["places"]]), per_word)
        tokens, lengths = _unpacked(row["tokens"]), _unpacked(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        release_memory()

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[order][tokens], starts)

        return pd.DataFrame({"ids": [row["ids"]], "flags": [row["flags"]], "lengths": [row["lengths"]], "tokens": [row["tokens"]],
                             "symbols": [_packed(symbols[order])], "known": [_packed(total((per_word > 0).astype(np.int64)))],
                             "shares": [total(shares).tobytes()], "base": [total(np.log10((per_word + 1) / (known.tokens + known.words + 1))).tobytes()]})
    return run


def _scores(model, tokens: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                flags, lengths = np.frombuffer(row.flags, np.uint8), _unpacked(row.lengths)
                score = model.value.log_probability(_unpacked(row.symbols)[_unpacked(row.tokens)], lengths) / np.log(10)
                yield pd.DataFrame({
                    "doc_id": pd.Series(np.frombuffer(row.ids, np.int64), dtype="Int64").where(flags & _HAS_ID > 0), "held_out": flags & _HELD_OUT > 0,
                    "n_tokens": lengths, "n_known": _unpacked(row.known), "train_tokens": tokens,
                    "base_score": np.frombuffer(row.base), "score": score + np.frombuffer(row.shares)})
    return run


def score_texts(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under a model trained on six sevenths of them.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; each text has one
    more token, its end. Returns doc_id, held_out (a seventh, by a checksum of doc_id, is never learnt
    from), n_tokens, n_known (tokens seen in training), train_tokens (all tokens trained on), base_score
    (by word counts alone, each plus one) and score (by the hidden Markov model).

    A null text is empty and has its end alone. Rows without a doc_id are scored, but never learnt from.
    Repeated rows count repeatedly. Without training texts, every word is unknown.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    flags = F.when(F.col("doc_id").isNull(), 0).when(held_out, _HAS_ID + _HELD_OUT).otherwise(_HAS_ID + _LEARN)
    chunks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), flags.alias("flags"), "text").mapInPandas(
        _number_words, "chunk long, learnt_tokens long, words binary, endings binary, learnt binary, order binary, "
                       "ids binary, flags binary, lengths binary, tokens binary"), "numbered")
    n_chunks, tokens = chunks.agg(F.count("*"), F.coalesce(F.sum("learnt_tokens"), F.lit(0))).first()
    bits = max(5, (n_chunks // RANGE_CHUNKS).bit_length())
    asked = chunks.select("chunk", "words", "endings", "learnt").mapInPandas(
        _by_range(bits), "range long, chunk long, words binary, endings binary, learnt binary")
    counted = stored(asked.groupBy("range").applyInPandas(
        _count_range(tokens / OWN_SYMBOLS), "range long, chunk long, counts binary, places binary, own array<long>, "
                                            "rare array<struct<ending:long,n:long,words:long>>"), "counted")
    frequent = counted.where(F.size("own") > 0).select("range", "own").orderBy("range").collect()
    rare = counted.select(F.inline("rare")).groupBy("ending").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas()
    rare_tokens, rare_words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    rare_tokens[rare["ending"].astype(int)], rare_words[rare["ending"].astype(int)] = rare["n"], rare["words"]
    own = np.array([n for row in frequent for n in row["own"]], np.int64)
    shares = np.concatenate([own, rare_tokens]) + 1.0

    first = np.cumsum([0] + [len(row["own"]) for row in frequent]).tolist()
    vocabulary = spark.sparkContext.broadcast(Vocabulary({row["range"]: at for row, at in zip(frequent, first)}, len(own), rare_tokens, rare_words, tokens))
    replies = counted.where("chunk is not null").select(F.col("chunk").alias("asking"), "range", "counts", "places")
    texts = stored(chunks.select("chunk", "order", "ids", "flags", "lengths", "tokens").groupBy("chunk").cogroup(replies.groupBy("asking")).applyInPandas(
        _with_symbols(vocabulary), "ids binary, flags binary, lengths binary, tokens binary, symbols binary, known binary, shares binary, base binary"), "symbols")
    model = spark.sparkContext.broadcast(_train(texts, shares / shares.sum(), rounds))
    return texts.mapInPandas(_scores(model, tokens), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of the ``documents`` table."""
    return score_texts(read_table(spark, folder, "documents"))
