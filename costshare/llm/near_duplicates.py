"""N-gram Jaccard join through a MinHash LSH forest.

Documents are sets of five-word shingles; two are linked when the Jaccard
similarity of their sets is 0.8 or more. Equal sets are folded into one
representative first, so thousands of copies cost as much as one.

Every representative has a signature in each of 16 trees. Candidates share a
node, which is a prefix of their signatures in one tree, short enough that a pair at
the threshold is found with probability 0.995. All members of a node are
compared with each other on their exact shingle sets, however many they are.
Nodes of up to 32 members give pairs to be joined with their sets. Larger ones are
dealt into blocks, and each two blocks are compared at once; only the number of
links of each member and the groups they form leave that step, not the pairs.

Words are runs of non-space characters in lower case. Texts under five words are one shingle of
all their words. Null and wordless texts are linked to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.components import connected_components
from costshare.llm.expressions import free_name
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.995
PAIRED_MEMBERS = 32
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 2_000_000
COLUMNS = 4096
BATCH = 500


def shortest_prefix(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which ``trees`` trees find a pair of ``similarity`` with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def shingle_sets(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text by text, and where each text's part starts."""
    filled = pa.array([t or "" for t in texts], pa.large_string())
    lists = pc.utf8_split_whitespace(pc.utf8_lower(filled))
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    coded, owner = words.filter(full).dictionary_encode(), owner[full.to_numpy(zero_copy_only=False)]
    if not len(owner):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, int)
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object))[coded.indices.to_numpy()]
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    at = np.arange(len(owner)) - first[owner]
    runs = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < counts[owner]
        runs[inside] = (runs[inside] ^ hashes[np.flatnonzero(inside) + k]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
    starts = at <= np.maximum(counts[owner] - SHINGLE_WORDS, 0)
    runs, owner = runs[starts] ^ (runs[starts] >> np.uint64(31)), owner[starts]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])]
    return runs[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(texts)))]


def _digests(sets: np.ndarray, starts: np.ndarray) -> list[str]:
    """Size, sum and exclusive-or of each set that is not empty."""
    total, mixed = np.add.reduceat(sets, starts), np.bitwise_xor.reduceat(sets * np.uint64(0xD6E8FEB86659FD93), starts)
    return [f"{n}:{a}:{b}" for n, a, b in zip(np.diff(np.r_[starts, len(sets)]), total, mixed)]


def signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values by set, tree and level, as 16-bit numbers; no set is empty."""
    factors = np.random.default_rng(8).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
    lowest = [np.minimum.reduceat(sets * f, starts) for f in factors]
    return (np.array(lowest).T >> np.uint64(20)).astype(np.uint16).reshape(len(starts), TREES, DEPTH)


def _signed(keyed: DataFrame) -> DataFrame:
    """Per row with words: id, the digest of its shingle set and its signature, two bytes a level."""
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                part = frame.iloc[at : at + BATCH]
                sets, ends = shingle_sets(part["text"])
                filled = np.flatnonzero(np.diff(ends))
                if len(filled):
                    starts = ends[filled]
                    yield pd.DataFrame({
                        "id": part["id"].to_numpy()[filled], "digest": _digests(sets, starts),
                        "signature": [s.astype(">u2").tobytes() for s in signatures(sets, starts)],
                    })

    return keyed.mapInPandas(sign, "id long, digest string, signature binary")


def _sets_of(texts: DataFrame) -> DataFrame:
    """The shingle sets of rows whose text has the digest in ``own``."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                part = frame.iloc[at : at + BATCH]
                sets, ends = shingle_sets(part["text"])
                filled = np.flatnonzero(np.diff(ends))
                if len(filled):
                    same = np.array(_digests(sets, ends[filled])) == part["own"].to_numpy()[filled]
                    rows = filled[same]
                    yield pd.DataFrame({"id": part["id"].to_numpy()[rows], "shingles": [sets[ends[i] : ends[i + 1]].view(np.int64) for i in rows]})

    return texts.select("id", "text", "own").mapInPandas(cut, "id long, shingles array<long>")


def _forest(representatives: DataFrame) -> DataFrame:
    """One row per representative and tree, with the path that its signature takes in that tree."""
    return representatives.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "id", "tree", F.substring("signature", 1 + F.col("tree") * 2 * DEPTH, F.lit(2 * DEPTH)).alias("path")
    )


def shared_nodes(forest: DataFrame) -> DataFrame:
    """Node, its size and the id of every member, for nodes of more than one member."""
    keyed = forest.select("id", F.xxhash64("tree", F.substring("path", 1, 2 * shortest_prefix())).alias("node"))
    return keyed.join(keyed.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")


def candidate_pairs(small: DataFrame) -> DataFrame:
    """Distinct pairs a < b of ids that share a node."""
    members = small.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return members.select(F.explode(F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b"))
    )))).alias("pair")).select("pair.*").distinct()


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each set of ``right``."""
    counts = np.zeros((len(left), len(right)), np.int64)
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), [len(x) for x in s])) for s in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    if not len(common):
        return counts
    placed = []
    for values, rows in sides:
        columns = np.minimum(np.searchsorted(common, values), len(common) - 1)
        known = common[columns] == values
        columns, rows = columns[known], rows[known]
        order = np.argsort(columns, kind="stable")
        placed.append((columns[order], rows[order]))
    for at in range(0, len(common), COLUMNS):
        width, tables = min(COLUMNS, len(common) - at), []
        for (columns, rows), size in zip(placed, counts.shape):
            low, high = np.searchsorted(columns, [at, at + width])
            table = np.zeros((size, width), np.float32)
            table[rows[low:high], columns[low:high] - at] = 1
            tables.append(table)
        counts += (tables[0] @ tables[1].T).astype(np.int64)
    return counts


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each member of a symmetric table of links, the first member that it is connected to."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        new = np.array([i]) if first[i] < 0 else np.zeros(0, int)
        while len(new):
            first[new] = i
            new = np.flatnonzero(linked[new].any(axis=0) & (first < 0))
    return first


def _compare_blocks(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks of a node, or within one, without pairs that also share a lower large node."""
    node, i, j = key
    frame = frame.sort_values("id")
    block, ids, shingles = frame["block"].to_numpy(), frame["id"].to_numpy(), frame["shingles"].to_numpy()
    lower = [n[n < node] for n in frame["nodes"]]
    a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
    linked = np.zeros((len(frame), len(frame)), bool)
    if len(a) and len(b):
        sizes = np.array([len(s) for s in shingles])
        shared = common_counts([shingles[k] for k in a], [shingles[k] for k in b])
        alike = shared >= SIMILARITY * (sizes[a][:, None] + sizes[b] - shared)
        linked[np.ix_(a, b)] = alike & (common_counts([lower[k] for k in a], [lower[k] for k in b]) == 0)
        linked |= linked.T
        np.fill_diagonal(linked, False)
    found = pd.DataFrame({"id": ids, "n_links": linked.sum(axis=1), "first": ids[_first_reached(linked)]})
    return found[found["n_links"] > 0]


def links_in_large_nodes(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Per member and two blocks: id, its number of links there and the least id that it is connected to.

    Every linked pair is counted once, in the lowest of the large nodes that it shares.
    """
    sized = large.select("node", "id").join(sets, "id")
    blocks = sized.groupBy("node").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_MEMBERS, F.sum(F.size("shingles")) / BLOCK_SHINGLES
    )).alias("blocks"))
    placed = sized.join(blocks, "node").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        dealt.select("node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "nodes", "shingles")
        .groupBy("node", "i", "j").applyInPandas(_compare_blocks, "id long, n_links long, first long")
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class and links of every document.

    Returns one row per distinct key: the key, ``class_id`` (the smallest key
    of its near-duplicate class) and ``n_links`` (verified links of its shingle
    set to other sets; copies are not counted). Rows of a repeated key count
    as one document with the greatest of their texts; null keys are left out.
    """
    spark = documents.sparkSession
    keep = lambda df: write_table(df, new_run_dir(spark, "near-duplicates"))
    keyed = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = keep(_signed(keyed))
    members = signed.groupBy("id").agg(F.max(F.struct("digest", "signature")).alias("own")).select("id", "own.*")
    folded = keep(members.groupBy("digest").agg(F.min(F.struct("id", "signature")).alias("first")).select("digest", "first.*"))

    nodes = keep(shared_nodes(_forest(folded)))
    large = nodes.where(F.col("size") > PAIRED_MEMBERS)
    pairs = keep(candidate_pairs(nodes.where(F.col("size") <= PAIRED_MEMBERS)))
    wanted = nodes.select("id").distinct()
    texts = keyed.join(folded.join(wanted, "id", "left_semi").select("id", F.col("digest").alias("own")), "id")
    in_large = large.groupBy("id").agg(F.collect_list("node").alias("nodes"))
    sets = keep(_sets_of(texts).dropDuplicates(["id"]).join(in_large, "id", "left"))
    shared = F.size(F.array_intersect("x", "y"))
    links = keep(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"), F.col("nodes").alias("in_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"), F.col("nodes").alias("in_b")), "b")
        .where(~F.coalesce(F.arrays_overlap("in_a", "in_b"), F.lit(False)))
        .where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )
    grouped = keep(links_in_large_nodes(large, sets.where("nodes is not null")))
    one = F.lit(1).cast("long").alias("n_links")
    ends = links.select(F.col("a").alias("set_id"), one).unionByName(links.select(F.col("b").alias("set_id"), one))
    counted = ends.unionByName(grouped.select(F.col("id").alias("set_id"), "n_links")).groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    edges = links.unionByName(grouped.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")))
    classes = (
        folded.select("digest", F.col("id").alias("set_id")).join(counted, "set_id", "left")
        .join(connected_components(edges).withColumnRenamed("id", "set_id"), "set_id", "left")
    )
    found = members.select("id", "digest").join(classes, "digest")
    return keyed.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("component", "set_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with only the first row of each near-duplicate class.

    Rows are compared one by one, whatever their other columns hold: repeated rows
    leave one, and different texts under one id are judged apart. Rows without words stay.
    """
    row = free_name(documents, "_row")
    # Stored, so that every later read sees the same numbers.
    numbered = write_table(documents.withColumn(row, F.monotonically_increasing_id()), new_run_dir(documents.sparkSession, "numbered"))
    extra = near_duplicates(numbered, row, text).where(F.col(row) != F.col("class_id")).select(row)
    return numbered.join(extra, row, "left_anti").drop(row)


def near_duplicate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
