"""Byte-level BPE on a sentencepiece model that is written straight from the vocabulary.

A rank file (``.tiktoken``: one base64 token and its rank a line) becomes a
sentencepiece model without training: every byte is mapped to one letter, every
token is a piece with its negative rank as score, and normalisation is the
identity. That model merges as the rank file asks: lowest rank first, leftmost
first. Texts are split by ``PATTERN`` and each piece of text is encoded alone.
Decoding looks the bytes of each id up, so every encoded text comes back exactly.

Null text is encoded as empty text, which has no ids; null ids decode to no
bytes. Repeated rows are encoded as often as they occur, other columns stay.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from costshare.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LETTERS = "".join(map(chr, range(256, 512)))  # one letter for each byte
CACHED_WORDS = 200_000
CHUNK = 200  # texts held as words at a time


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return tokens


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, data: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _integer(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value % (1 << 64))


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the positions in ``tokens``.

    Protocol buffer fields: the model holds pieces (1), trainer (2) and normaliser (3) settings.
    """
    score = lambda s: _varint(2 << 3 | 5) + struct.pack("<f", s)
    pieces = [_message(1, _message(1, _letters(t).encode()) + score(-float(rank))) for rank, t in enumerate(tokens)]
    unknown = _message(1, _message(1, b"<unk>") + score(0.0) + _integer(3, 2))
    # Model type BPE (3: 2); the unknown piece comes last (40), and there is none for begin, end or padding.
    trainer = _integer(3, 2) + _integer(40, len(tokens)) + b"".join(_integer(n, -1) for n in (41, 42, 43))
    # No added first space (3), no removed (4) and no replaced (5) spaces.
    normaliser = _message(1, b"identity") + b"".join(_integer(n, 0) for n in (3, 4, 5))
    return b"".join([*pieces, unknown, _message(2, trainer), _message(3, normaliser)])


@cache
def newest_letters() -> np.ndarray:
    """Code points that ``regex`` takes for letters or digits and slightly older Unicode tables don't know."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    return np.array([ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"], np.int32)


class PieceEncoder:
    """Encodes texts with one rank file; texts with ``newest`` letters are split by the tokenizer library's own tables."""

    def __init__(self, path: str, newest: np.ndarray):
        self.tokens = read_ranks(path)
        self.whole = {t: i for i, t in enumerate(self.tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.tokens))
        self.find_words = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        # The same pattern for ASCII text, where it is quicker.
        plain = PATTERN.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9").replace(" ?a-zA-Z+| ?0-9+", " ?[a-zA-Z]+| ?[0-9]+")
        white = r"\x09-\x0d\x20"
        self.find_plain_words = re.compile(plain.replace(r"[^\s", f"[^{white}").replace(r"\s", f"[{white}]").replace(r"\S", f"[^{white}]")).findall
        self.is_newest = np.zeros(0x110000, bool)
        self.is_newest[newest] = True
        self.splitter = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if text.isascii():
            return self.find_plain_words(text)
        if self.is_newest[np.frombuffer(text.encode("utf-32-le"), np.int32)].any():
            return [word for word, _ in self.splitter.pre_tokenize_str(text)]
        return self.find_words(text)

    def learn(self, words: set[str]) -> None:
        """Encode the words that the table of known words lacks; a full table starts anew."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {}
        new = list(words - self.known.keys())
        data = [w.encode() for w in new]
        found = self.model.encode([_letters(d) for d in data], num_threads=1)
        # A word that is a token is that token, even where no merges lead to it.
        self.known.update((w, array("i", [self.whole[d]] if d in self.whole else ids).tobytes()) for w, d, ids in zip(new, data, found))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        for at in range(0, len(texts), CHUNK):
            split = [self.split(t) if t else [] for t in texts[at : at + CHUNK]]
            self.learn(set(chain.from_iterable(split)))
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


def encode_texts(documents: DataFrame, text: str = "text", into: str = "ids", path: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each text in ``into``. An existing column of that name is replaced."""
    path, newest = path or vocabulary_path(), newest_letters()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = PieceEncoder(path, newest)
        for texts in batches:
            ids = list(coder.encode(texts.to_pylist()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    return documents.withColumn(into, encode(F.col(text)))


def decode_ids(encoded: DataFrame, ids: str = "ids", into: str = "decoded", path: str | None = None) -> DataFrame:
    """``encoded`` with the bytes that each list of ids stands for in ``into``."""
    path = path or vocabulary_path()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(read_ranks(path), pa.binary())
        for lists in batches:
            found = tokens.take(lists.flatten())
            # The bytes of all tokens already lie one after another; only the ends of the texts are new.
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)])
            token_ends = np.frombuffer(found.buffers()[1], np.int32) if len(found) else np.zeros(1, np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(token_ends[ends]), found.buffers()[2] or pa.py_buffer(b"")])

    return encoded.withColumn(into, decode(F.col(ids)))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the bytes decoded from them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents).drop("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
