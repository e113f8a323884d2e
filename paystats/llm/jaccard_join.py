"""Near-duplicate documents: links by the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles share at least three quarters of their
union. The join works in three steps:

1. Every distinct set gets 32 block keys, each made of three minimum hashes. Sets that can link
   meet in a block: the chance that two sets at exactly 75 % share no key is 2.4e-8, and it falls
   quickly above that.
2. All sets of a block meet at its hub: the smallest set that any of them shares a block with. So
   the many blocks of similar sets have one hub or a few. A hub's group holds its sets in a prefix
   tree (``SetTree``) and finds all links among them. Large groups are split, and the hub joins
   each part. Sets that the parts leave unconnected are then compared with every part if they are
   few. If they are many, each block compares its own sets, two bounded parts at a time.
3. Links are merged into connected components.

Copies with the same set are one node, so their number costs nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.components import components
from paystats.llm.shingles import Shingler, mix
from paystats.llm.tables import prepare_workers, read_table, release_memory, sized_broadcast, stored

BLOCK_KEYS, MINIMA = 32, 3
# A part of a group holds about this many sets and shingles at most (or one set and its hub).
PART_SETS, PART_SHINGLES = 512, 400_000
_RANDOM = np.random.default_rng(7)
_SCALE = _RANDOM.integers(1, 1 << 32, BLOCK_KEYS * MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, BLOCK_KEYS * MINIMA, dtype=np.uint32)


def block_keys(sets: list[np.ndarray]) -> np.ndarray:
    """An array of ``BLOCK_KEYS`` keys for each set; no set may be empty."""
    if not sets:
        return np.zeros((0, BLOCK_KEYS), np.int64)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = np.concatenate(sets).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(_SCALE, _SHIFT)], axis=1)
    keys = np.broadcast_to(np.arange(BLOCK_KEYS, dtype=np.uint64), (len(sets), BLOCK_KEYS))
    for j in range(MINIMA):
        keys = mix(keys + least[:, j::MINIMA].astype(np.uint64) + np.uint64(1 << 33))
    return keys.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


class SetTree:
    """Sets as paths of a prefix tree, in one global order of their elements.

    Elements that many sets hold come first, so similar sets share long paths. An element of only
    one set can't be shared; it counts towards the set's size alone.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        order = np.argsort(-counts, kind="stable")
        order = order[:np.count_nonzero(counts > 1)]
        rank = np.full(len(values), -1)
        rank[order] = np.arange(len(order))
        paths = [np.sort(rank[np.searchsorted(values, s)]) for s in sets]
        self.paths = [p[np.searchsorted(p, 0):] for p in paths]
        self.held = np.zeros((len(sets), len(order)), bool)
        for row, path in zip(self.held, self.paths):
            row[path] = True
        self.order = sorted(range(len(sets)), key=lambda i: self.paths[i].tolist())

    def links(self, least: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """For each set i, the sets before it in the tree's order that link with it.

        One walk serves all sets: each node adds the part of its elements that every set still in
        play holds, and drops the sets that can't reach the similarity with what remains.
        """
        place = np.empty(len(self.order), int)
        place[self.order] = np.arange(len(self.order))
        everyone = np.arange(len(self.order))
        need, total = least.numerator, least.numerator + least.denominator
        stack = [(0, len(self.order), 0, everyone, np.zeros(len(everyone), int))]
        while stack:
            lo, hi, depth, alive, overlap = stack.pop()
            first, last = self.paths[self.order[lo]], self.paths[self.order[hi - 1]]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if len(differ) else n
            overlap = overlap + self.held[np.ix_(alive, first[depth:end])].sum(axis=1)
            below = self.order[lo:hi]
            remaining = max(len(self.paths[i]) for i in below) - end
            shortest = min(self.sizes[i] for i in below)
            # overlap / union >= need / denominator, where union = both sizes - overlap
            can = (overlap + remaining) * total >= need * (self.sizes[alive] + shortest)
            alive, overlap = alive[can], overlap[can]
            if not len(alive):
                continue
            while lo < hi and len(self.paths[self.order[lo]]) == end:
                i = self.order[lo]
                hit = (overlap * total >= need * (self.sizes[alive] + self.sizes[i])) & (place[alive] < place[i])
                if hit.any():
                    yield i, alive[hit]
                lo += 1
            while lo < hi:
                branch, nxt = self.paths[self.order[lo]][end], lo + 1
                while nxt < hi and self.paths[self.order[nxt]][end] == branch:
                    nxt += 1
                stack.append((lo, nxt, end, alive, overlap))
                lo = nxt


def linked_groups(sets: list[np.ndarray], least: Fraction) -> list[int]:
    """For each set, the index of one member of its connected group (the same for all members)."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, others in SetTree(sets).links(least):
        for j in others.tolist():
            parent[root(j)] = root(i)
    return [root(i) for i in range(len(sets))]


def _signatures(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.iloc[lo:lo + 1000]
                sets = list(shingler.sets(part["text"].tolist()))
                keys = iter(block_keys([s for s in sets if len(s)]))
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "text_key": part["text_key"].to_numpy(), "n_shingles": [len(s) for s in sets],
                                    "set_id": [set_id(s) for s in sets], "keys": [next(keys) if len(s) else [] for s in sets]})
        release_memory()
    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                sets = list(shingler.sets(batch["text"].iloc[lo:lo + 1000].tolist()))
                yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})
        release_memory()
    return run


def _group_links(least: Fraction):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        ids = group["set_id"].tolist()
        roots = linked_groups([np.frombuffer(s, np.uint64) for s in group["shingles"]], least)
        return pd.DataFrame([(ids[i], ids[r]) for i, r in enumerate(roots) if i != r], columns=["a", "b"], dtype="int64")
    return run


def _part_count(which: Column | bool = True) -> Column:
    """How many parts the sets of a group need, of those for which ``which`` holds."""
    n = F.when(F.lit(which) if isinstance(which, bool) else which, F.col("n"))
    return F.ceil(F.greatest(F.count(n) / PART_SETS, F.coalesce(F.sum(n), F.lit(0)) / PART_SHINGLES))


def _pairs_of_parts(rows: DataFrame) -> DataFrame:
    """(key, low, high, set_id): the sets of each block, so that every loose one meets all others.

    ``rows`` are (key, set_id, n, loose). The loose sets of a block and its other sets are cut into
    parts, and a group (key, low, high) holds two of them, never two without loose sets.
    """
    counts = rows.groupBy("key").agg(_part_count(F.col("loose")).alias("loose_sets"), _part_count(~F.col("loose")).alias("others"),
                                     F.count("*").alias("sets")).where("loose_sets > 0 and sets > 1")
    code, last = F.xxhash64("set_id"), F.col("loose_sets") + F.col("others") - 1
    own = F.when(F.col("loose"), F.pmod(code, "loose_sets")).otherwise(F.col("loose_sets") + F.pmod(code, F.greatest("others", F.lit(1))))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("loose"), last).otherwise(F.col("loose_sets") - 1)))
    return (rows.join(counts, "key").select("key", "set_id", own.alias("own"), last.alias("last"), met.alias("met"))
            .where("own <> met or last = 0").select("key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "set_id"))


def _linked_sets(docs: DataFrame, width: int, similarity: Fraction) -> tuple[DataFrame, DataFrame]:
    """The signature of every row, with a hash of its text as text_key, and (set_id, doc_id, root) of every set."""
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = stored(docs.mapInPandas(_signatures(width), "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"), "sets")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))

    keyed = signed.select("set_id", F.explode("keys").alias("key"))
    blocks = keyed.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    # Few keys are shared, so these go to the many rows
    lows = sized_broadcast(stored(blocks.select("key", "low"), "block-keys"))
    shared = stored(keyed.join(lows, "key").distinct(), "blocks")
    leaders = shared.groupBy("set_id").agg(F.min("low").alias("leader"))
    hubs = shared.join(leaders, "set_id").groupBy("key").agg(F.min("leader").alias("hub"))
    members = stored(shared.join(hubs, "key").where("set_id <> hub").select("hub", "set_id").distinct()
                     .join(sets.select("set_id", "n"), "set_id"), "members")
    parts = members.groupBy("hub").agg(_part_count().alias("parts"))
    placed = stored(members.join(parts, "hub").select(
        "hub", "parts", "set_id", "n", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part")), "parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    with_hubs = placed.select("hub", "part", "set_id").union(
        parts.select("hub", every_part, F.col("hub").alias("set_id")))

    active = stored(placed.select("set_id").union(placed.select(F.col("hub"))).distinct(), "active")
    some_doc = sized_broadcast(stored(active.join(sets, "set_id").select("doc_id").distinct(), "active-docs"))
    texts = docs.join(some_doc, docs["doc_id"].eqNullSafe(some_doc["doc_id"]), "left_semi")
    shingled = stored(texts.mapInPandas(_shingle_sets(width), "set_id long, shingles binary")
                      .join(active, "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles")), "shingles")

    def compare(rows: DataFrame, *group: str) -> DataFrame:
        # Rows are small beside the shingles, so few of them go to where these are
        return sized_broadcast(stored(rows, "compared")).join(shingled, "set_id").groupBy(*group).applyInPandas(_group_links(similarity), "a long, b long")

    links = stored(compare(with_hubs, "hub", "part"), "pairs")
    roots = components(links)
    split = placed.where("parts > 1")
    if not split.isEmpty():
        rooted = (split.join(roots, split["set_id"] == roots["node"], "left")
                  .select("hub", "parts", "part", "set_id", "n", F.coalesce("root", "set_id").alias("root")))
        main = rooted.groupBy("hub", "root").count().groupBy("hub").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
        marked = stored(rooted.join(main, "hub").withColumn("loose", F.col("root") != F.col("main")).drop("root", "main"), "marked")
        loose_parts = stored(marked.where("loose").groupBy("hub").agg(_part_count().alias("loose_parts")), "loose")
        few, many = (marked.join(loose_parts.where(f"loose_parts {size} 1"), "hub") for size in ("=", ">"))
        most = loose_parts.agg(F.max("loose_parts")).first()[0]
        if most:
            again = few.where("loose").select("hub", every_part, "set_id")
            links = links.union(compare(few.select("hub", "part", "set_id").union(again), "hub", "part"))
            if most > 1:
                keys = shared.join(hubs, "key").select("hub", "set_id", "key")
                links = links.union(compare(_pairs_of_parts(many.join(keys, ["hub", "set_id"])), "key", "low", "high"))
            roots = components(links)

    rooted = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    return signed, rooted


def jaccard_components(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(3, 4)) -> DataFrame:
    """Group documents (doc_id, text, other columns are ignored) by links of near-duplicate texts.

    Returns one row per input row: doc_id, n_shingles (distinct shingles) and component_id (the
    smallest doc_id that links reach, directly or through other documents). Repeated rows stay
    repeated. A null, empty or blank text has no shingles and links with nothing; its component is
    its own doc_id. Rows without a doc_id take part and get the component's smallest known id.
    """
    signed, rooted = _linked_sets(docs, width, similarity)
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.select("set_id", "root").join(smallest, "root").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return jaccard_components(read_table(spark, folder, "documents"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with the smallest doc_id.

    Documents are told apart by doc_id and text, so different texts with one doc_id, or without any,
    all stay. Of repeated rows a single one stays. Texts without words stay, unless a doc_id repeats them.
    """
    signed, rooted = _linked_sets(docs, 5, Fraction(3, 4))
    rows = stored(signed.where("n_shingles > 0").join(rooted.select("set_id", "root"), "set_id").select("root", "doc_id", "text_key").distinct(), "rows")
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = sized_broadcast(stored(rows.join(first, "root").where("not (doc_id <=> first.doc_id and text_key = first.text_key)")
                                   .select("doc_id", "text_key"), "extra"))

    def among(keys: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"])

    kept = docs.join(extra, among(extra), "left_anti")
    repeated = stored(signed.where("n_shingles > 0 or doc_id is not null").groupBy("doc_id", "text_key").count()
                      .where("count > 1").select("doc_id", "text_key"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = sized_broadcast(repeated)
    return kept.join(repeated, among(repeated), "left_anti").unionByName(
        kept.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
