"""Word-level BPE encoding and decoding with a precompiled lexicon.

Works on ``tokenizers`` files of the lower-casing, word-end kind (``</w>``) and
gives the same ids as that library. Frequent words of the corpus are compiled
with their ids into a transducer (see ``lexicon``) that every task maps into
memory; other words are merged exactly. Null text is encoded as empty text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from costshare.llm.lexicon import Lexicon, compile_lexicon
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 20_000
CACHED_WORDS = 200_000
CHUNK = 500  # texts held as tokens at a time
WORD_END = " "  # stands for </w> where words are merged, as no word holds white space
LAST_LETTER = 0x40000  # no letters, numbers or spaces are assigned above
RARE_SIGN = re.compile("[\U00010000-\U0010ffff]")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _as_class(signs: Iterable[int]) -> str:
    """Ascending code points as ranges of a character class."""
    runs = [[-2, -2]]
    for c in signs:
        if c == runs[-1][1] + 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in runs[1:])


@cache
def _members(kind: str) -> list[int]:
    """The code points that the ``tokenizers`` library counts as ``kind``; libraries differ in the newest letters."""
    signs = "".join(map(chr, chain(range(0xD800), range(0xE000, LAST_LETTER))))
    runs = Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(signs)
    return [ord(c) for run, _ in runs for c in run]


@cache
def _word_patterns(pattern: str) -> tuple[Callable, ...]:
    """``findall`` of the pattern for any text, for texts without rare signs and for lower-case ASCII, each quicker than the last.

    The fourth is the search for signs that are newer than Python's Unicode tables.
    """
    spell = lambda space, letters, numbers: re.compile(pattern.replace(r"\s", space).replace(r"\p{L}", letters).replace(r"\p{N}", numbers)).findall
    spaces, letters, numbers = map(_members, (r"\s", r"\p{L}", r"\p{N}"))
    common = lambda signs: _as_class(c for c in signs if c <= 0xFFFF)
    new = [c for c in range(LAST_LETTER) if unicodedata.category(chr(c)) == "Cn"]
    return (
        spell(_as_class(spaces), _as_class(letters), _as_class(numbers)), spell(_as_class(spaces), common(letters), common(numbers)),
        spell(r"\x09-\x0d\x20", "a-z", "0-9"), re.compile(f"[{_as_class(new)}]").search,
    )


def _merge_ranks(vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> tuple[tiktoken.Encoding, list[int]]:
    """The merges as ranks of byte strings, and the token id of each rank.

    Joining a word's last byte with its end comes first, as the vocabulary starts from such letters.
    """
    letters = _byte_letters()
    byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
    tokens = [f"{letter}</w>" for letter in letters] + letters + [a + b for a, b in merges]
    spelled = lambda t: b"".join(map(byte_of.__getitem__, t.removesuffix("</w>"))) + WORD_END.encode() * t.endswith("</w>")
    ranks = {spelled(t): rank for rank, t in enumerate(tokens)}
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}), [vocabulary[t] for t in tokens]


class KnownWords(dict):
    """Ids by word; a missing word is encoded once, and a full table starts anew."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(word)
        return ids


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str, lexicon=None):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary = spec["model"]["vocab"]
        self.merges, self.ids = _merge_ranks(self.vocabulary, spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words, self.find_common_words, self.find_plain_words, self.has_new_signs = _word_patterns(pattern)
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.lexicon = lexicon
        self.known = KnownWords(self.word_ids)

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word by applying the merges: best rank first, leftmost first."""
        return tuple([self.ids[rank] for rank in self.merges.encode_ordinary(word + WORD_END)])

    def word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of one word, from the lexicon where it has the word."""
        found = self.lexicon.get(word) if self.lexicon else None
        return tuple(found) if found is not None else self.merge(word)

    def words(self, text: str) -> list[tuple[int, ...]]:
        """Ids of a text, word by word."""
        out = []
        pieces = self.find_special.split(text) if "<|" in text else [text]
        for piece in pieces:
            if piece in self.special:
                out.append((self.special[piece],))
                continue
            if piece.isascii():
                found = self.find_plain_words(piece.lower())
            else:
                # Letters are lowered one by one, so a final sigma stays an ordinary one.
                if self.has_new_signs(piece):
                    piece = Lowercase().normalize_str(NFC().normalize_str(piece))
                else:
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                found = (self.find_words if RARE_SIGN.search(piece) else self.find_common_words)(piece)
            out += map(self.known.__getitem__, found)
        return out

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.words(text)))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as these vocabularies name no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encoder(path: str, lexicon_file: str | None = None) -> WordEncoder:
    """The encoder of one task, with the lexicon mapped from the file that its executor was sent."""
    return WordEncoder(path, Lexicon(SparkFiles.get(lexicon_file)) if lexicon_file else None)


def frequent_words(documents: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all documents; at most ``limit``, which bounds the lexicon."""
    words = documents.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    top = words.where("word != ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    # Stored first, so that the best of all partitions are found in a task and only ``limit`` words reach the driver.
    return [row["word"] for row in write_table(top.select("word"), new_run_dir(documents.sparkSession, "frequent-words")).collect()]


def ship_lexicon(spark: SparkSession, words: list[str], path: str) -> str:
    """Compile ``words``, store the file in the shared folder and hand it to every executor; returns its name."""
    merge = WordEncoder(path)
    entries = {}
    for word in words:
        ids = merge.words(word)
        if len(ids) == 1 and merge.find_words(word) == [word]:
            entries[word] = list(ids[0])
    folder = new_run_dir(spark, "lexicon")
    name = os.path.basename(folder)
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(compile_lexicon(entries)))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode_texts(documents: DataFrame, text: str = "text", into: str = "ids", path: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each text in ``into``. An existing column of that name is replaced."""
    path = path or vocabulary_path()
    lexicon = ship_lexicon(documents.sparkSession, frequent_words(documents, text), path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(path, lexicon)
        for texts in batches:
            for at in range(0, len(texts), CHUNK):
                part = texts.iloc[at : at + CHUNK]
                yield pd.Series([np.array(coder.encode(t or ""), dtype=np.int32) for t in part], dtype=object)

    return documents.withColumn(into, encode(F.col(text)))


def decode_ids(encoded: DataFrame, ids: str = "ids", into: str = "decoded", path: str | None = None) -> DataFrame:
    """``encoded`` with the text that each list of ids stands for in ``into``; null ids give an empty text."""
    path = path or vocabulary_path()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(path)
        for lists in batches:
            for at in range(0, len(lists), CHUNK):
                part = lists.iloc[at : at + CHUNK]
                yield pd.Series([coder.decode([] if x is None else x.tolist()) for x in part], dtype=object)

    return encoded.withColumn(into, decode(F.col(ids)))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents).drop("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
