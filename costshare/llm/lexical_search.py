"""Ranked word search over bit-sliced Bloom signatures, with exact scores.

The index holds one signature per document: for every word, and again for every
number of occurrences in ``LEVELS`` that the word reaches, a few bits are set.
Documents of similar size share a block, in which one bit of all their
signatures forms a slice. ANDing the slices of a word gives a bitmap of the
documents that may hold it that often, never missing one. Summed with the most
that each level can add to a score, the bitmaps give an upper bound per document.

The best documents by bound are scored exactly first. The k-th best of those
scores excludes every document with a lower bound; all others are scored
exactly too, so the ranking is that of all documents.

Words are runs of letters and digits; only A to Z are lower-cased, and every
non-ASCII sign counts as a letter. Null texts have no words, and documents or
items without words take no part. Repeated rows are ranked one by one; of equal
scores the smaller key comes first, a null key last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
FOLD = bytes.maketrans(BREAKS + bytes(range(65, 91)), b" " * len(BREAKS) + bytes(range(97, 123)))
LEVELS = np.array([1, 2, 3, 5, 9, 17])
HASHES = 6
BITS_PER_ENTRY = 16
MOST_BITS = 1 << 22  # of one signature; fuller ones only exclude less
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
ITEM_GROUP = 128  # items whose bounds a task holds at a time
ITEM_BATCH = 10_000  # items whose words every task knows; more are searched batch by batch
CACHED_WORDS = 500_000
INDEX = "keys array<long>, lengths array<long>, width long, slices binary, terms array<int>, documents array<long>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class WordHashes(dict):
    """64-bit hashes by word; a full table starts anew."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _entry(hashes: np.ndarray, level: int) -> np.ndarray:
    """Hashes of the entries 'this word occurs at least LEVELS[level] times'."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _bits(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits of each entry in a signature of ``width`` bits, a power of two."""
    step = entries >> np.uint64(32) | np.uint64(1)
    return np.stack([entries + np.uint64(i) * step & np.uint64(width - 1) for i in range(HASHES)]).astype(np.int64)


def most_of_one_term(occurrences, norm):
    """The part of a score that is multiplied by a term's weight; grows with the occurrences."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * norm)


class Ranking:
    """The words of some items with their weights over one collection of documents."""

    def __init__(self, items: list[tuple[int, str | None]]):
        split = [(item, set(words_of(text))) for item, text in items]
        self.terms = sorted({w for _, words in split for w in words})
        self.place = {w: i for i, w in enumerate(self.terms)}
        self.items = [(item, sorted(self.place[w] for w in words)) for item, words in split]

    def weigh(self, documents: int, length: int, holding: dict[int, int]) -> None:
        """Set the numbers of documents and of words in them, and by term the documents that hold it."""
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.terms))], np.int64)

    def norm(self, lengths):
        return 10 + 90 * lengths * self.documents // self.length

    def scores(self, text: str | None, asked: list[int]) -> Iterator[int]:
        """The exact score of one text for each position in ``items``."""
        found = words_of(text)
        counts, norm = Counter(found), self.norm(len(found))
        for item in asked:
            held = [(t, counts[self.terms[t]]) for t in self.items[item][1] if self.terms[t] in counts]
            yield sum(int(self.weights[t]) * most_of_one_term(n, norm) for t, n in held)

    def bounds(self, width: int, slices: bytes, lengths: np.ndarray, held: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Position of the first item and upper bounds (items by documents), some items at a time.

        Only the terms in ``held``, which some document of the block holds, are looked up.
        """
        table = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norm = self.norm(lengths)
        # A word below the next level occurs at most that often less one; a document's length bounds the last level.
        most = [most_of_one_term(np.minimum(top, lengths), norm) for top in [*(LEVELS[1:] - 1), np.iinfo(np.int32).max]]
        gains = np.diff([np.zeros_like(norm), *most], axis=0)
        hashes, in_block = WordHashes(), set(held.tolist())
        for first in range(0, len(self.items), ITEM_GROUP):
            group = [in_block.intersection(terms) for _, terms in self.items[first : first + ITEM_GROUP]]
            terms = sorted(set().union(*group))
            at = {t: i for i, t in enumerate(terms)}
            parts = np.zeros((len(terms), len(lengths)), np.int64)
            hashed = np.array([hashes[self.terms[t]] for t in terms], np.uint64)
            left = np.arange(len(terms))
            for level, gain in enumerate(gains):
                reached = np.bitwise_and.reduce([table[b] for b in _bits(_entry(hashed[left], level), width)])
                # Words that no document reaches at this level reach no higher one.
                some = reached.any(axis=1)
                left = left[some]
                parts[left] += np.unpackbits(reached[some], axis=1, count=len(lengths)) * gain
            parts *= self.weights[terms][:, None]
            yield first, np.array([parts[[at[t] for t in asked]].sum(axis=0) for asked in group])


def index_documents(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """Blocks of signatures of all documents with words, and how many of them hold each term of ``ranking``.

    ``documents`` has the columns key and text.
    """
    place = ranking.place

    def block(width: int, held: list[tuple]) -> dict:
        table = np.zeros((width, len(held)), np.uint8)
        counts: Counter = Counter()
        for n, (_, _, entries, terms) in enumerate(held):
            table[_bits(entries, width), n] = 1
            counts.update(terms)
        return {
            "keys": [h[0] for h in held], "lengths": [h[1] for h in held], "width": width,
            "slices": np.packbits(table, axis=1).tobytes(), "terms": list(counts), "documents": list(counts.values()),
        }

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, open_blocks = WordHashes(), {}
        for frame in frames:
            for key, text in zip(frame["key"], frame["text"]):
                found = words_of(text)
                if not found:
                    continue
                counts = Counter(found)
                often = np.fromiter(counts.values(), np.int64, len(counts))
                hashed = np.fromiter(map(hashes.__getitem__, counts), np.uint64, len(counts))
                entries = np.concatenate([_entry(hashed[often >= least], level) for level, least in enumerate(LEVELS)])
                width = min(1 << (BITS_PER_ENTRY * len(entries) - 1).bit_length(), MOST_BITS)
                held = open_blocks.setdefault(width, [])
                held.append((key, len(found), entries, [place[w] for w in counts.keys() & place.keys()]))
                if len(held) >= min(BLOCK_DOCUMENTS, BLOCK_BITS // width):
                    yield pd.DataFrame([block(width, open_blocks.pop(width))])
        for width, held in open_blocks.items():
            yield pd.DataFrame([block(width, held)])

    return documents.mapInPandas(build, INDEX)


def _best_by_bound(index: DataFrame, ranking: Ranking, k: int) -> DataFrame:
    """item and key: the ``k`` documents with the highest bounds per item."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bound = np.zeros((len(ranking.items), k), np.int64)
        keys = np.zeros_like(bound)
        for frame in frames:
            for r in frame.itertuples():
                for first, bounds in ranking.bounds(r.width, r.slices, r.lengths, r.terms):
                    rows = slice(first, first + len(bounds))
                    every = np.hstack([bound[rows], bounds])
                    top = np.argpartition(-every, k - 1, axis=1)[:, :k]
                    named = np.hstack([keys[rows], np.broadcast_to(r.keys, bounds.shape)])
                    bound[rows], keys[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(named, top, 1)
        item, _ = np.nonzero(bound)
        yield pd.DataFrame({"item": item, "key": keys[bound > 0], "bound": bound[bound > 0]})

    found = index.drop("documents").mapInPandas(search, "item int, key long, bound long")
    best = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("item", "key")


def _not_excluded(index: DataFrame, ranking: Ranking, least: np.ndarray) -> DataFrame:
    """item and key: all documents whose bound reaches the item's score in ``least``."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                for first, bounds in ranking.bounds(r.width, r.slices, r.lengths, r.terms):
                    item, document = np.nonzero(bounds >= least[first : first + len(bounds), None])
                    yield pd.DataFrame({"item": item + first, "key": r.keys[document]})

    return index.drop("documents").mapInPandas(search, "item int, key long")


def _score(documents: DataFrame, candidates: DataFrame, ranking: Ranking) -> DataFrame:
    """Place and id of the item, id and exact score of every candidate with a score above 0."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            asked = zip(frame["id"], frame["text"], frame["items"])
            rows = [(n, ranking.items[n][0], i, s) for i, text, items in asked for n, s in zip(items, ranking.scores(text, items)) if s > 0]
            yield pd.DataFrame(rows, columns=["item", "item_id", "id", "score"]).astype({"item_id": "Int64", "id": frame["id"].dtype})

    wanted = write_table(candidates.groupBy("key").agg(F.collect_set("item").alias("items")), new_run_dir(documents.sparkSession, "candidates"))
    asked = documents.join(wanted, "key").select("id", "text", "items")
    return asked.mapInPandas(score, f"item int, item_id long, id {documents.schema['id'].dataType.simpleString()}, score long")


def _top(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(documents: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame | None:
    spark = documents.sparkSession
    ranking = Ranking(items)
    index = write_table(index_documents(documents.select("key", "text"), ranking), new_run_dir(spark, "signatures"))
    total = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    if not total[0] or not ranking.terms:
        return None
    held = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).groupBy("t.terms").agg(F.sum("t.documents").alias("n"))
    # One row per word of the items.
    ranking.weigh(total[0], total[1], {r.terms: r.n for r in held.collect()})
    first = _top(_score(documents, _best_by_bound(index, ranking, k), ranking), k).groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    least = np.ones(len(items), np.int64)
    for r in first.where(F.col("n") == k).collect():
        least[r.item] = r.least
    return _top(_score(documents, _not_excluded(index, ranking, least), ranking), k).select("item_id", "rank", "id", "score")


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, the key column and score."""
    # Equal hashes of different documents only cause one more exact score.
    keyed = documents.select(F.xxhash64(key, text).alias("key"), F.col(key).alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    batches = -(-asked.count() // ITEM_BATCH)
    out = documents.sparkSession.createDataFrame([], f"item_id long, rank int, id {keyed.schema['id'].dataType.simpleString()}, score long")
    for n in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(batches)) == n)
        found = _search(keyed, [(r.item, r.text) for r in batch.collect()], k)
        out = out.unionByName(found) if found is not None else out
    return out.withColumnRenamed("id", key)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rank_documents(documents, read_table(spark, tables_dir, "benchmark"))
