"""Quality rules whose limits follow the corpus.

Each document is measured on what junk drives up: symbols and capitals per
character, and word length. Per language and source a KLL sketch of every
measure gives quartiles, and a document is rejected when a measure lies far
above them. Sketches merge: a stratum with few documents is judged by the
merged sketch of its language, and a language with few by that of the whole
corpus. Short texts get the slack that counting noise needs. Too short or
repetitive texts fail a base rule first.

Null text counts as empty text; null language or source is a stratum of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.expressions import bind, free_name, split_words, word_runs
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table

WORD_SEPARATORS = r"[\x20\x09-\x0D]+"
NO_SYMBOLS = "[^#*$%&|<>]+"
PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Measures judged against their stratum: what is counted, and per what.
MEASURES = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"), "word_length": ("word_chars", "n_words")}


def repeated_words(words: Column) -> Column:
    """Number of words inside a five-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash: sorted by hash, equal windows are
    neighbours, so the cost is that of a sort, however repetitive the text is.
    """
    def covered(found: Column) -> Column:
        repeated = F.filter(
            found,
            lambda w, i: F.coalesce(F.get(found, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(found, i + 1)["h"] == w["h"], F.lit(False)),
        )
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["at"])),
            F.struct(F.lit(-PHRASE_WORDS).alias("last"), F.lit(0).alias("total")),
            lambda a, at: F.struct(at.alias("last"), (a["total"] + F.least(F.lit(PHRASE_WORDS), at - a["last"])).alias("total")),
            lambda a: a["total"],
        )

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bind(placed, covered)).otherwise(0)

    return bind(word_runs(words, PHRASE_WORDS), count)


def measure(text: Column, repeats: bool = True) -> Column:
    """Counts of one text as a struct; those of repeated lines and words only if ``repeats``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(text, WORD_SEPARATORS, "")),
            "n_symbols": F.length(F.regexp_replace(text, NO_SYMBOLS, "")),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        }
        if repeats:
            found |= {
                "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
                "n_repeat_words": repeated_words(words),
            }
        return F.struct(*[c.cast("long").alias(name) for name, c in found.items()])

    return bind(split_words(text, WORD_SEPARATORS), counts)


def stratum_limits(measured: DataFrame, strata: list[str], fence: float, min_documents: int) -> DataFrame:
    """One row per stratum with the upper limit of every measure.

    The limit is the third quartile plus ``fence`` times the distance from the
    first to the third. The sketches are stored in the shared folder, as every
    level reads them; they have one row per stratum, never per document.
    """
    sketches = measured.groupBy(*strata).agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    sketches = write_table(sketches, new_run_dir(measured.sparkSession, "quality-sketches"))
    for depth in range(len(strata) - 1, -1, -1):
        merged = sketches.groupBy(*strata[:depth]).agg(*[F.kll_merge_agg_double(m).alias(f"{m}_{depth}") for m in MEASURES])
        same = F.lit(True)
        wider = merged.select(*[F.col(s).alias(f"{s}_{depth}") for s in strata[:depth]], *[f"{m}_{depth}" for m in MEASURES])
        for s in strata[:depth]:
            same = same & F.col(s).eqNullSafe(F.col(f"{s}_{depth}"))
        sketches = sketches.join(wider, same, "left")
    limits = []
    for m in MEASURES:
        levels = [F.col(m), *[F.col(f"{m}_{d}") for d in range(len(strata) - 1, -1, -1)]]
        sketch = levels[-1]
        for level in reversed(levels[:-1]):
            sketch = F.when(F.kll_sketch_get_n_double(level) >= min_documents, level).otherwise(sketch)
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + fence * (high - low)).alias(m))
    return sketches.select(*strata, *limits)


def judge_quality(
    documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
    into: str = "quality", fence: float = 3.0, min_documents: int = 200,
) -> DataFrame:
    """``documents`` with a struct column ``into``: the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ten words or with over 20% repeated
    words. ``kept`` is false for those, and for documents above a limit of
    their stratum. An existing column ``into`` is replaced; every row stays.
    """
    m, lang, src, limit = (free_name(documents, x) for x in ("_counts", "_lang", "_source", "_limit"))
    measured = documents.drop(into).withColumns(
        {m: measure(F.col(text)), lang: F.coalesce(F.col(language).cast("string"), F.lit("")), src: F.coalesce(F.col(source).cast("string"), F.lit(""))}
    )
    base = (F.col(m)["n_words"] < MIN_WORDS) | (100 * F.col(m)["n_repeat_words"] > MAX_REPEATED_PERCENT * F.col(m)["n_words"])
    counted = measured.withColumn(m, measure(F.col(text), repeats=False))
    shares = counted.select(lang, src, *[F.try_divide(F.col(m)[count], F.col(m)[per]).alias(k) for k, (count, per) in MEASURES.items()])
    limits = stratum_limits(shares, [lang, src], fence, min_documents).select(lang, src, F.struct(*MEASURES).alias(limit))
    within = F.lit(True)
    for name, (count, per) in MEASURES.items():
        expected = F.col(limit)[name] * F.col(m)[per]
        within = within & F.coalesce(F.col(m)[count] <= expected + fence * F.sqrt(expected + 1), F.lit(True))
    verdict = F.struct(F.col(f"{m}.*"), base.alias("base_failed"), (~base & within).alias("kept"))
    return measured.join(limits, [lang, src], "left").withColumn(into, verdict).drop(m, lang, src, limit)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    q = F.col("quality")
    return judge_quality(documents).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")]
    )
