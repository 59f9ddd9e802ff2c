"""Secrets in texts: fixed patterns, and strings that only a random source explains.

Three patterns find assigned secrets, access keys and long hex strings. Other
long tokens take a battery of randomness tests against the encoding that their
signs suggest: chi-squared uniformity over the encoding's sign classes, a runs
test and the serial correlation of sign values. The combined p-value is
uniform for random strings and near zero for ordinary words and names.

Per encoding and length class, counts of p-values over all documents tell how
many tokens above a p-value are not random: those beyond the share that a
uniform spread allows. The lowest p-value that keeps this false-discovery rate under
5% becomes the threshold of that class, so short tokens, on which the tests
are weak, need more evidence. Classes with few random tokens cannot tell their share:
there a p-value of 0.05 is enough, unless ordinary tokens of the class reach it as well.

Null and empty texts hold no secret. Positions are code points, end exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.expressions import free_name
from costshare.sources.tables import read_table

# (kind, pattern, group whose length counts, least length), in the order that breaks ties.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

# Encodings from narrow to wide: the signs they use, in classes, with each sign's value by position.
# Where only letters occur, the classes part letters that are common in words from rarer ones.
ENCODINGS = {
    "hex": ("0123456789", "abcdef"),
    "HEX": ("0123456789", "ABCDEF"),
    "letters": ("aeinorst", "cdghlmu", "bfjkpqvwxyz"),
    "LETTERS": ("AEINORST", "CDGHLMU", "BFJKPQVWXYZ"),
    "base32": ("ABCDEFGHIJKLM", "NOPQRSTUVWXYZ", "234567"),
    "base36": ("0123456789", "abcdefghijklm", "nopqrstuvwxyz"),
    "BASE36": ("0123456789", "ABCDEFGHIJKLM", "NOPQRSTUVWXYZ"),
    "Letters": ("AEINORST", "BCDFGHJKLMPQUVWXYZ", "aeinorst", "bcdfghjklmpquvwxyz"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/-_"),
}
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
LENGTHS = (20, 24, 32, 48, 64)  # lower ends of the length classes
BINS = 20
FALSE_DISCOVERIES = 0.05
FEW = 20  # tokens in the upper half of the p-values, below which their number is no estimate
SPANS = "array<struct<kind:string,start:int,end:int>>"


def randomness(token: str) -> tuple[str, float]:
    """The inferred encoding and the combined p-value of "this string is random"."""
    signs = set(token)
    name, classes = next(((n, c) for n, c in ENCODINGS.items() if signs <= set("".join(c))), ("base64", ENCODINGS["base64"]))
    order = {sign: i for i, sign in enumerate("".join(classes))}
    values = np.array([order[s] for s in token], dtype=float)
    n, size = len(token), len(order)

    edges = np.cumsum([0, *map(len, classes)])
    seen, expected = np.histogram(values, edges)[0], n * np.diff(edges) / size
    freedom = len(classes) - 1
    x = ((seen - expected) ** 2 / expected).sum()
    # Wilson and Hilferty's normal form of chi-squared.
    chi = ((x / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom))
    uniform = 0.5 * math.erfc(chi / math.sqrt(2))

    above = values >= size / 2
    high = int(above.sum())
    low = n - high
    mean = 2 * high * low / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + int((above[1:] != above[:-1]).sum())
    turns = math.erfc(abs(runs - mean) / math.sqrt(2 * spread)) if spread > 0 else 0.0

    centred = values - values.mean()
    total = (centred**2).sum()
    serial = math.erfc(abs((centred[1:] * centred[:-1]).sum() / total) * math.sqrt(n / 2)) if total else 0.0
    return name, min(1.0, 3 * min(uniform, turns, serial))


def length_class(n: int) -> int:
    return max(low for low in LENGTHS if low <= n)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns by start, then in the order of PATTERNS."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        # A run of hex signs is kept or dropped whole, so short runs need no match of their own.
        for m in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def random_tokens(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str, float]]:
    """Start, end, encoding and p-value of the long tokens that touch no span of ``taken``."""
    for m in TOKEN.finditer(text):
        if not any(start < m.end() and m.start() < end for _, start, end in taken):
            yield m.start(), m.end(), *randomness(m.group())


def threshold(seen: np.ndarray) -> float | None:
    """The least accepted p-value of a class with these counts by bin; none where it holds no random token."""
    upper = seen[BINS // 2 :].sum()
    # A few random tokens can all lie in the lower half by chance, so two more than seen are allowed for.
    per_bin = (upper + 2 if upper < FEW else upper) / (BINS - BINS // 2)
    for low in range(1 if upper < FEW else 0, BINS):
        accepted = seen[low:].sum()
        if accepted and accepted - per_bin * (BINS - low) <= FALSE_DISCOVERIES * accepted:
            return low / BINS or 0.001
    return None


def random_thresholds(documents: DataFrame, text: str = "text") -> dict[tuple[str, int], float]:
    """The least accepted p-value per encoding and length class.

    The counts come from all documents; at most one row per encoding, length
    class and bin reaches the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (encoding, length_class(end - start), min(int(p * BINS), BINS - 1))
                for t in frame["text"] if t
                for start, end, encoding, p in random_tokens(t, base_spans(t))
            ]
            yield pd.DataFrame(rows, columns=["encoding", "length", "bin"])

    bins = documents.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "encoding string, length int, bin int")
    counts: dict[tuple[str, int], np.ndarray] = {}
    for row in bins.groupBy("encoding", "length", "bin").count().collect():
        counts.setdefault((row["encoding"], row["length"]), np.zeros(BINS))[row["bin"]] = row["count"]
    thresholds = {stratum: threshold(seen) for stratum, seen in counts.items()}
    return {stratum: least for stratum, least in thresholds.items() if least is not None}


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``documents`` with the spans of each text in ``into``; an existing column of that name is replaced.

    Kinds are assign, access, hex and random.
    """
    thresholds = random_thresholds(documents, text)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for t in texts:
            spans = base_spans(t) if t else []
            more = [
                ("random", start, end) for start, end, encoding, p in random_tokens(t or "", spans)
                if p >= thresholds.get((encoding, length_class(end - start)), 2)
            ]
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in (sorted([*spans, *more], key=lambda s: s[1]) if more else spans)])
        return pd.Series(found, dtype=object)

    return documents.withColumn(into, scan(F.col(text).cast("string")))


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one."""
    spans = free_name(documents, "_spans")
    found = find_secrets(documents, text, spans)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done, span):
        fresh = span["start"] >= done["at"]
        before = F.substr(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["text"], before, F.lit(mask))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substr(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).drop(spans)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts by pattern and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written("secrets").alias("spans"),
    )
