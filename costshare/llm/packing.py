"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces above a third of the capacity are matched first: longest first, each
with the longest other one that still fits, at most two to a sequence. Shorter
pieces then go, longest first, to the sequence they fill best. Pieces are dealt at random to
groups that fill a fixed number of sequences, so packing scales out; the sequences that a
group leaves part empty are opened again and packed together in fewer groups,
until one group is left or a round saves less than one sequence in a thousand.

Null and empty texts give one piece that holds only the end token.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.bpe import encoder, vocabulary_path
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

CAPACITY = 4096
END_TOKEN = 1
GROUP_SEQUENCES = 128
LEAST_SAVING = 0.001


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of ``lengths`` by sequence."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    large = [i for i in order if 3 * lengths[i] > capacity]
    bins: list[list[int]] = []
    waiting = [(lengths[i], i) for i in reversed(large)]  # shortest first
    while waiting:
        size, i = waiting.pop()
        at = bisect_right(waiting, capacity - size, key=lambda w: w[0])
        bins.append([i, waiting.pop(at - 1)[1]] if at else [i])

    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some sequence has r tokens of room

    def open_room(b: int, room: int) -> None:
        nonlocal rooms
        by_room.setdefault(room, []).append(b)
        rooms |= 1 << room

    for b, held in enumerate(bins):
        open_room(b, capacity - sum(lengths[i] for i in held))
    for i in order[len(large):]:
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        open_room(b, room - lengths[i])
    return bins


def token_pieces(documents: DataFrame, key: str, text: str, capacity: int, path: str) -> DataFrame:
    """Per piece: key, piece, start, length and the CRC-32 of its ids."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(path)
        for frame in frames:
            rows = []
            for k, t in zip(frame["key"], frame["text"]):
                ids = np.array([*coder.encode(t or ""), END_TOKEN], dtype="<u4")
                for n, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    rows.append((k, n, start, len(piece), zlib.crc32(piece.tobytes())))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"]).astype({"key": frame["key"].dtype})

    keyed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return keyed.mapInPandas(cut, schema)


def _pack_groups(pieces: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    def place(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].tolist()
        sequence, offset, room = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
        group = int(frame["group"].iloc[0])
        for n, held in enumerate(pack(lengths, capacity)):
            at = 0
            for i in held:
                sequence[i], offset[i] = (level << 56) + (group << 20) + n, at
                at += lengths[i]
            room[held] = capacity - at
        return frame.drop(columns="group").assign(sequence_id=sequence, offset=offset, room=room)

    columns = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset", "room")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    spread = F.pmod(F.xxhash64("key", "piece", "ids_crc32", F.lit(level), F.monotonically_increasing_id()), F.lit(groups))
    dealt = pieces.select(*[f.name for f in columns], spread.alias("group"))
    return dealt.groupBy("group").applyInPandas(place, f"{schema}, sequence_id long, offset long, room long")


def pack_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, path: str | None = None
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Returns the key column, piece, start, length, ids_crc32, sequence_id and
    offset. Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    keep = lambda df: write_table(df, new_run_dir(spark, "packing"))
    pieces = keep(token_pieces(documents, key, text, capacity, path or vocabulary_path()))
    sequences = F.count_if(F.col("offset") == 0)
    tokens, before, level, done = pieces.agg(F.sum("length")).first()[0] or 0, float("inf"), 0, []
    while True:
        groups = -(-tokens // (GROUP_SEQUENCES * capacity)) or 1
        packed = keep(_pack_groups(pieces, groups, level, capacity))
        loose = packed.where(F.col("room") * 50 > capacity)
        if groups == 1 or packed.agg(sequences).first()[0] > (1 - LEAST_SAVING) * before:
            done.append(packed)
            break
        done.append(packed.where(F.col("room") * 50 <= capacity))
        left = loose.agg(sequences.alias("n"), F.sum("length").alias("tokens")).first()
        if not left["n"]:
            break
        pieces, tokens, before, level = loose, left["tokens"], left["n"], level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
