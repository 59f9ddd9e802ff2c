"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE in a ``tokenizers`` file, tokenizer B a
``sentencepiece`` model that puts a space before the text; A is given the same
space. Each side becomes a sparse token-byte incidence matrix in compressed
rows. The product A.B^T, built row by row from the rows of B^T that A's bytes
select, links every two tokens that share bytes. Positions where tokens of both
sides end cut a text into groups; the product of the token-group incidences
links every two tokens of one group.

Texts that are null or empty, or whose tokens do not spell the text (for
example because it holds the mark that B writes for spaces), have no tokens and
no links. Repeated rows are aligned as often as they occur.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.byte_bpe import PATTERN
from costshare.llm.expressions import free_name
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARACTERS = 500_000
BLOCK_ENTRIES = 2_000_000  # matrix entries that a product looks at together
ALIGNMENT = "struct<n_a: int, n_b: int, n_groups: int, n_shared: long, groups: string, links: array<struct<a: int, b: int, n: int>>>"


class Rows(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row i has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        row = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), row[order])


def product_row_sizes(a: Rows, b: Rows) -> np.ndarray:
    """Entries that each row of the product a.b gathers, equal columns not merged."""
    sizes = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return np.diff(sizes[a.starts])


def row_product(a: Rows, b: Rows, block: int = BLOCK_ENTRIES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The product a.b as row, column and value of its entries, some rows at a time.

    Each row of ``a`` gathers the rows of ``b`` that its columns name and adds
    up equal columns. Only single rows can hold more than ``block`` entries.
    """
    gathered = np.cumsum(product_row_sizes(a, b))
    first = 0
    while first < len(gathered):
        done = gathered[first - 1] if first else 0
        last = max(int(np.searchsorted(gathered, done + block, "right")), first + 1)
        chosen = a.columns[a.starts[first] : a.starts[last]]
        sizes = np.diff(b.starts)[chosen]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[chosen] - ends + sizes, sizes)
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1])), sizes)
        key = row << 32 | b.columns[at]
        if (key[1:] < key[:-1]).any():
            key.sort()
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        yield key[new] >> 32, key[new] & 0xFFFFFFFF, np.diff(np.append(new, len(key)))
        first = last


def byte_incidence(lengths: np.ndarray) -> Rows:
    """Tokens by bytes: each token covers the next ``lengths[i]`` bytes."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(starts, np.arange(starts[-1], dtype=np.int32))


def group_incidence(ends: np.ndarray, group_ends: np.ndarray) -> Rows:
    """Tokens by groups: each token lies in the group that ends next."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(group_ends, ends))


def _byte_letters() -> dict[str, int]:
    """The byte that each printable letter of a byte-level vocabulary stands for."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Ids by token of a byte-level BPE file, special tokens left out.

    The ids must grow with the order of the merges, so that they can serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids, letters = spec["model"]["vocab"], _byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merged = [ids[a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} are not in the order of its merges")
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(letters.__getitem__, t)): i for t, i in ids.items() if t not in special}


class Aligner:
    """Aligns texts between the two vocabulary files."""

    def __init__(self, byte_path: str, piece_path: str):
        ranks = read_byte_vocabulary(byte_path)
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        by_id = {i: t for t, i in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = pa.array([piece(i) for i in range(self.b.get_piece_size())], pa.binary())
        # Every id as decimal text with each sign that can follow it.
        names = [[f"{i}{sign}" for i in range(n)] for n, signs in ((len(self.a_bytes), ",|"), (len(self.b_bytes), [",", ";", ""])) for sign in signs]
        self.id_texts = pa.array([t for part in names for t in part], pa.string())

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides by text; none where the tokens do not spell the text."""
        side_a = [np.array(self.a.encode_ordinary(f" {t}"), np.int32) for t in texts]
        side_b = [np.array(ids, np.int32) for ids in self.b.encode(texts, num_threads=1)]
        for n, text in enumerate(texts):
            data = pa.py_buffer(f" {text}".encode())
            if not text or not _spells(self.a_bytes, side_a[n], data) or not _spells(self.b_bytes, side_b[n], data):
                side_a[n] = side_b[n] = np.zeros(0, np.int32)
        return side_a, side_b

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """One struct of ``ALIGNMENT`` a text. All texts lie on one line of bytes, where no group crosses their ends."""
        side_a, side_b = self._tokens([t or "" for t in texts])
        first_a, first_b = (np.cumsum([0, *map(len, side)]) for side in (side_a, side_b))
        a, b = (np.concatenate([np.zeros(0, np.int32), *side]) for side in (side_a, side_b))
        by_byte_a, by_byte_b = (byte_incidence(_lengths(table)[ids]) for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        ends_a, ends_b = by_byte_a.starts[1:], by_byte_b.starts[1:]
        group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        by_group_a, by_group_b = group_incidence(ends_a, group_ends), group_incidence(ends_b, group_ends)

        text_of = np.repeat(np.arange(len(texts)), np.diff(first_a))
        keys = []
        for i, j, _ in row_product(by_byte_a, by_byte_b.transposed(len(by_byte_b.columns))):
            keys.append((text_of[i] * len(self.a_bytes) + a[i]) * len(self.b_bytes) + b[j])
        key, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
        text_and_a, link_b = np.divmod(key, len(self.b_bytes))
        link_text, link_a = np.divmod(text_and_a, len(self.a_bytes))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (link_a, link_b, n)], ["a", "b", "n"])

        shared = np.concatenate([[0], np.cumsum(product_row_sizes(by_group_a, by_group_b.transposed(len(group_ends))))])
        # The end of every text that has tokens is the end of a group.
        text_groups = np.searchsorted(group_ends, np.concatenate([[0], ends_a])[first_a], "right")
        columns = [np.diff(first_a), np.diff(first_b), np.diff(text_groups)]
        return pa.StructArray.from_arrays(
            [
                *[pa.array(c.astype(np.int32)) for c in columns], pa.array(np.diff(shared[first_a])),
                self._group_texts(a, b, by_group_a.columns, by_group_b.columns, first_a + first_b, text_groups),
                pa.ListArray.from_arrays(np.searchsorted(link_text, np.arange(len(texts) + 1)).astype(np.int32), links),
            ],
            ["n_a", "n_b", "n_groups", "n_shared", "groups", "links"],
        )

    def _group_texts(self, a, b, group_a, group_b, first: np.ndarray, text_groups: np.ndarray) -> pa.StringArray:
        """Each text's groups as ``a1,a2|b1;a3|b2``: decimal ids of A, a bar, those of B."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        closes_text = np.isin(group_b, text_groups[1:] - 1) & last_b
        size_a, size_b = len(self.a_bytes), len(self.b_bytes)
        named = np.empty(len(a) + len(b), np.int64)
        # A token comes after all tokens of earlier groups; those of B also after A's of the same group.
        named[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size_a * last_a
        named[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * size_a + b + size_b * (last_b + closes_text.astype(int))
        return _pieces(self.id_texts.take(pa.array(named)), first, pa.string())


def _lengths(table: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(table.buffers()[1], np.int32)[: len(table) + 1])


def _spells(table: pa.BinaryArray, ids: np.ndarray, data: pa.Buffer) -> bool:
    """Whether the tokens ``ids`` joined are ``data``."""
    found = table.take(pa.array(ids))
    size = np.frombuffer(found.buffers()[1], np.int32)[len(found)] if len(found) else 0
    return size == data.size and data.equals(found.buffers()[2].slice(0, size))


def _pieces(values: pa.Array, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Runs of ``values`` joined: run n goes from ``first[n]`` to ``first[n + 1]``."""
    if not len(values):
        return pa.array([""] * (len(first) - 1), kind)
    ends = np.frombuffer(values.buffers()[1], np.int32)[first]
    return pa.Array.from_buffers(kind, len(first) - 1, [None, pa.py_buffer(ends), values.buffers()[2]])


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, cut so that only single texts exceed a bounded number of characters."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text or "") > CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text or "")
    if chunk:
        yield chunk


def align_texts(
    documents: DataFrame, text: str = "text", into: str = "alignment", byte_path: str | None = None, piece_path: str | None = None
) -> DataFrame:
    """``documents`` with a struct per text in ``into``; an existing column of that name is replaced.

    Its fields: the tokens of both sides, the groups, the token pairs that
    share a group, the groups themselves as ``a1,a2|b1;a3|b2,b3``, and for each
    pair of ids how many overlapping tokens have them.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path, piece_path = byte_path or os.path.join(folder, BYTE_VOCABULARY), piece_path or os.path.join(folder, PIECE_VOCABULARY)

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(byte_path, piece_path)
        for texts in batches:
            for chunk in _chunks(texts.to_pylist()):
                yield aligner.align(chunk)

    return documents.withColumn(into, align(F.col(text)))


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """Per pair of ids a and b, how many links of all texts have it, and whether no other a has more with that b."""
    pairs = aligned.select(F.inline(links)).groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` with its id pairs replaced by how common they are over all rows.

    Adds n_links (links of the text), n_best (those that join an id of B with
    the id of A that it overlaps most often) and count_sum (how often the pairs
    of the links occur, summed). The counts are one row per pair of ids that
    occurs; being stored, their size decides how Spark joins them.
    """
    spark = aligned.sparkSession
    row = free_name(aligned, "_row")
    stored = write_table(aligned.withColumn(row, F.monotonically_increasing_id()), new_run_dir(spark, "alignment"))
    counts = write_table(count_links(stored, links), new_run_dir(spark, "link-counts"))
    scores = stored.select(F.col(row).alias("scored"), F.inline(links)).join(counts, ["a", "b"]).groupBy("scored").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    joined = stored.drop(links, "n_links", "n_best", "count_sum").join(scores, F.col(row) == F.col("scored"), "left")
    return joined.drop(row, "scored").fillna(0, ["n_links", "n_best", "count_sum"])


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its tokens of two tokenizers cover each other, with a digest of the groups."""
    aligned = align_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda name: F.col(f"alignment.{name}").cast("long").alias(name)
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    return score_links(
        aligned.select("doc_id", count("n_a"), count("n_b"), count("n_groups"), count("n_shared"), digest.alias("groups_sha256"), "alignment.links")
    )
