"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores added until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators`` (a regular expression)."""
    pieces = F.split(F.coalesce(text, F.lit("")), separators)
    # Only the first and the last piece can be empty.
    inner = lambda p: F.slice(
        p, F.when(p[0] == "", 2).otherwise(1),
        F.greatest(F.size(p) - F.when(p[0] == "", 1).otherwise(0) - F.when(p[F.size(p) - 1] == "", 1).otherwise(0), F.lit(0)),
    )
    return bind(pieces, inner)


def word_runs(words: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words, in order; none where there are fewer words."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))
    return F.coalesce(runs, F.expr("cast(array() as array<bigint>)"))
