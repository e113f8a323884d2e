"""Language identification by compression.

For every language a passage of labelled text serves as a zstandard dictionary. Text that resembles
the dictionary compresses better, so the language whose dictionary gives the fewest bytes wins.
Texts are compressed in pieces of ``PIECE_BYTES``: in a longer piece, the text itself would soon
replace the dictionary as the best source of matches.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.tables import prepare_workers, read_table

UNKNOWN = "und"
PIECE_BYTES = 2048
# Zstandard stores what it can't shorten by some bytes, so a short piece would have the same size with
# every dictionary. With this behind it each piece can be shortened, and its matches count.
FILLER = b" " * 64
# The sample for one language: at most so many documents, and so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 256, 400
# Texts whose best two languages differ by less than this share of bytes are rejected by the filter.
LEAST_MARGIN = 0.001

# ASCII letters in lower case, all other ASCII characters as spaces; bytes of other letters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Letters, and a few number signs such as a raised two
_LIKE_LETTER = re.compile(r"[^\W\d_]")


def letters_only(text: str) -> bytes:
    """The text in lower case, with runs of ASCII digits, marks and white space as one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


class CompressionClassifier:
    """Chooses the language whose dictionary compresses a text best."""

    def __init__(self, passages: dict[str, bytes]):
        self.languages = sorted(passages)
        self.passages = passages
        self._compressors = None

    def __getstate__(self):
        return {"languages": self.languages, "passages": self.passages, "_compressors": None}

    def _load(self) -> list:
        if self._compressors is None:
            # Matches from 4 bytes on: syllables tell languages apart, and longer matches are rare
            settings = zstandard.ZstdCompressionParameters(
                window_log=18, hash_log=17, chain_log=17, search_log=2, min_match=4, target_length=16,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)
            self._compressors = []
            for language in self.languages:
                content = zstandard.ZstdCompressionDict(self.passages[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(compression_params=settings)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)
        return self._compressors

    def classify(self, text: str | None) -> tuple[str, float]:
        """(language, margin). The margin is the share of bytes that the best saves over the second."""
        if not text or not self.languages or not any(m[0].isalpha() for m in _LIKE_LETTER.finditer(text)):
            return UNKNOWN, 0.0
        raw = letters_only(text)
        pieces = [raw[i:i + PIECE_BYTES] + FILLER for i in range(0, len(raw), PIECE_BYTES)]
        sizes = [sum(len(compress(piece)) for piece in pieces) for compress in self._load()]
        best = int(np.argmin(sizes))
        others = sizes[:best] + sizes[best + 1:]
        return self.languages[best], 1 - sizes[best] / min(others) if others else 1.0


def _agreeing(passages: dict[str, list[bytes]]) -> dict[str, bytes]:
    """The passages joined by language, without those that look like another language.

    Documents may quote another language or carry a wrong label. Each half of the passages is
    checked against the other half; a language keeps all of its passages if none would be left.
    """
    kept: dict[str, list[bytes]] = {lang: [] for lang in passages}
    for half in (0, 1):
        other = {lang: b" ".join(parts[1 - half::2]) for lang, parts in passages.items()}
        judge = CompressionClassifier({lang: text for lang, text in other.items() if text})
        for lang, parts in passages.items():
            kept[lang] += [p for p in parts[half::2] if judge.classify(p.decode("utf-8", "ignore"))[0] == lang]
    return {lang: b" ".join(kept[lang] or parts) for lang, parts in passages.items()}


def fit(labelled: DataFrame) -> CompressionClassifier:
    """Fit on rows of (doc_id, text, lang).

    A bounded sample is enough for a dictionary: up to ``SAMPLE_DOCUMENTS`` documents of each
    language, spread over the whole table by a hash of their doc_id, and a passage from the middle
    of each. Rows with a null in one of the columns are ignored. Without rows, every text is "und".
    """
    labelled = labelled.where("doc_id is not null and lang is not null and text is not null")
    code = F.xxhash64(F.col("doc_id"))
    chosen = labelled.groupBy("lang", F.pmod(code, F.lit(SAMPLE_DOCUMENTS))).agg(F.min(code).alias("code")).select("lang", "code")
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - SAMPLE_CHARS // 2).cast("int"))
    rows = (labelled.withColumn("code", code).join(F.broadcast(chosen), ["lang", "code"])
            .groupBy("lang", "code").agg(F.max(F.substr("text", middle, F.lit(SAMPLE_CHARS))).alias("passage"))
            .orderBy("lang", "code").collect())
    passages: dict[str, list[bytes]] = {}
    for row in rows:
        passages.setdefault(row["lang"], []).append(letters_only(row["passage"]))
    return CompressionClassifier(_agreeing({lang: [p for p in parts if p] for lang, parts in passages.items() if any(parts)}))


def predicted_language(model: CompressionClassifier, text: str = "text") -> Column:
    """A column (lang, score) for a text column; "und" and 0 for a text that is null or has no letters."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.classify(t) for t in texts], columns=["lang", "score"])
    return predict(F.col(text))


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their doc_id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, fitted on those not held out.

    Rows without a doc_id are classified but never learnt from.
    """
    prepare_workers(docs.sparkSession)
    model = fit((docs if labelled is None else labelled).where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), predicted_language(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def with_known_language(docs: DataFrame, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``docs`` without texts that have no language: no letters, or two languages that fit alike.

    If no row names its language there is nothing to tell languages apart by, and all rows stay.
    """
    prepare_workers(docs.sparkSession)
    model = fit(docs)
    if not model.languages:
        return docs
    found = predicted_language(model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_margin))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table."""
    return identify_languages(read_table(spark, folder, "documents"))
