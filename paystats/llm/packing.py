"""Packing tokenized documents into sequences of fixed length.

Each document becomes its token ids and an end mark. Only documents longer than a sequence are cut.
Pieces are placed by bounded-space best fit: a piece goes to the open sequence that it fills best, a
new one is opened if none has room, and beyond ``OPEN_SEQUENCES`` the fullest is closed. Open
sequences are found through a bit set indexed by free space. Pieces are placed in lanes of about
``LANE_PIECES``, one task each; only a lane's last open sequences stay partly empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from paystats.llm.tables import prepare_workers, read_table, release_memory, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 512
LANE_PIECES = 40_000
# So many words are remembered for good; beyond that, new ones serve for one batch alone.
KNOWN_WORDS = 400_000
# White space to Python but not to the tokenizer, so a text that holds it can't be split into words.
_ODD_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_MARK = "|"


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space and never join words across it.

    Most words of a corpus recur, so ids are kept by word. New words of a batch are tokenized
    together, with a mark between them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._direct(_MARK)
        self._known: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _tokenize(self, words: list[str]) -> None:
        """Remember the ids of words without a mark."""
        for lo in range(0, len(words), 500):
            part = words[lo:lo + 500]
            ids = np.frombuffer(self._direct(f" {_MARK} ".join(part)), "<u4")
            cuts = np.flatnonzero(ids == np.frombuffer(self._mark, "<u4")[0])
            if len(cuts) == len(part) - 1:
                raw, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                starts = [0, *(4 * cuts + 4).tolist()]
                self._known.update((w, raw[a:b]) for w, a, b in zip(part, starts, ends))
            else:
                self._known.update((w, self._direct(w)) for w in part)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words.

        Letters are one token run whatever their case, and a comma or full stop after them is another. That
        doesn't hold where lower case adds a mark to a letter, as it does to a capital i with a dot.
        """
        stems, whole = {}, []
        for word in words:
            stem = word[:-1] if word[-1] in ",." else word
            low = stem.lower()
            if stem.isalpha() and low.isalpha() and (stem.isascii() or "\u03a3" not in stem and all(is_normalized("NFC", s) for s in (stem, low))):
                stems[word] = low
            elif _MARK in word:
                self._known[word] = self._direct(word)
            else:
                whole.append(word)
        self._tokenize([*set(stems.values()).difference(self._known), *whole])
        ends = {c: self._direct(c) for c in ",."}
        known = self._known
        known.update([(word, known[low] + ends.get(word[-1], b"")) for word, low in stems.items()])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        texts = [text or "" for text in texts]
        split = [None if any(c in text for c in _ODD_SPACE) else text.split() for text in texts]
        new = set().union(*filter(None, split)).difference(self._known)
        room = max(KNOWN_WORDS, len(self._known))
        self._learn(new)
        get = self._known.__getitem__
        for text, words in zip(texts, split):
            yield self._direct(text) if words is None else b"".join(map(get, words))
        while len(self._known) > room:
            self._known.popitem()


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each starts with the words known so far."""
    return WordTokenizer(path)


def best_fit(lengths: list[int], capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES) -> list[tuple[int, int]]:
    """For each piece in turn, (sequence number, offset). Lengths must be 0 to ``capacity``."""
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_set, open_now, sequences, out = 0, 0, 0, []
    for length in lengths:
        fitting = free_set >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = by_free[free].pop()
            if not by_free[free]:
                free_set &= ~(1 << free)
            open_now -= 1
        else:
            free, sequence = capacity, sequences
            sequences += 1
        out.append((sequence, capacity - free))
        free -= length
        if free:
            by_free[free].append(sequence)
            free_set |= 1 << free
            open_now += 1
        if open_now > open_limit:
            fullest = (free_set & -free_set).bit_length() - 1
            by_free[fullest].pop()
            if not by_free[fullest]:
                free_set &= ~(1 << fullest)
            open_now -= 1
    return out


def _narrowed(ids: bytes) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Token ids as 16-bit numbers if all fit, else as 32-bit ones; the other is None.

    Most tokenizers have fewer than 65,536 tokens, so pieces take half the room where they are stored and moved.
    """
    wide = np.frombuffer(ids, "<u4")
    return (wide.astype("<u2").view("<i2"), None) if wide.max() < 1 << 16 else (None, wide.view("<i4"))


def _cut(tokenizer_path: str, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = _worker_tokenizer(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part, rows = batch.iloc[lo:lo + 1000], []
                doc_ids = part["doc_id"].astype("Int64")
                for n, raw in enumerate(tokenizer.encode(part["text"].tolist())):
                    raw += end
                    for piece, at in enumerate(range(0, len(raw), 4 * SEQUENCE_TOKENS)):
                        ids = raw[at:at + 4 * SEQUENCE_TOKENS]
                        rows.append((n, piece, at // 4, len(ids) // 4, zlib.crc32(ids), *(_narrowed(ids) if keep_ids else ())))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["short_ids", "long_ids"] if keep_ids else [])])
                out["doc_id"] = doc_ids.iloc[out["doc_id"]].array
                yield out
        release_memory()
    return run


def _place(lane: pd.DataFrame) -> pd.DataFrame:
    lane = lane.sort_values("piece_id")
    placed = np.array(best_fit(lane["length"].tolist()), np.int64)
    return pd.DataFrame({"piece_id": lane["piece_id"], "sequence_id": lane["lane"] * 2**32 + placed[:, 0], "offset": placed[:, 1]})


def pack_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Place every document (doc_id, text) in sequences of ``SEQUENCE_TOKENS`` tokens.

    Returns a row for each piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, sequence_id and offset, and with ``keep_ids`` also ids, the piece's token ids. A null
    or empty text is its end mark alone. Repeated rows are packed repeatedly. ``tokenizer_path``
    names a tokenizer file that every executor can read, whose tokens never span white space.
    """
    prepare_workers(docs.sparkSession)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", short_ids array<smallint>, long_ids array<int>" * keep_ids
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_cut(tokenizer_path, keep_ids), columns)
                    .withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    lanes = max(1, -(-pieces.count() // LANE_PIECES))
    placed = (pieces.select("piece_id", "length", F.pmod(F.xxhash64("piece_id"), F.lit(lanes)).alias("lane"))
              .groupBy("lane").applyInPandas(_place, "piece_id long, sequence_id long, offset long"))
    # The numbers above 32,767 are negative as 16-bit ones
    ids = F.coalesce("long_ids", F.transform("short_ids", lambda i: i.cast("int").bitwiseAND(0xFFFF))).alias("ids")
    return pieces.join(placed, "piece_id").select("doc_id", "piece", "start", "length", "ids_crc32", *[ids] * keep_ids, "sequence_id", "offset")


def packing_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the ``documents`` table; the tokenizer is ``word_bpe_49k.json`` of TOKENIZER_DIR by default."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
