"""Ranked word search against scores of every document, on made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from costshare.llm import lexical_search

RNG = random.Random(12)
VOCABULARY = ["".join(RNG.choices("abcdeéñ0", k=RNG.randint(1, 5))) for _ in range(300)]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def text(n):
    words = RNG.choices(VOCABULARY, weights=[1 / (i + 1) for i in range(300)], k=n)
    return "".join(w.title() + RNG.choice([" ", "\n", "_", ", ", "\x00"]) for w in words)


def split(t):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))


def brute_force(documents, items, k):
    counts = [(i, Counter(split(t))) for i, t in documents]
    n_documents, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, asked in items:
        scores = []
        for i, c in counts:
            score = 0
            for w in set(split(asked)) & c.keys():
                holding = sum(w in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * (10 + 90 * sum(c.values()) * n_documents // length)))
            scores.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return out


@pytest.fixture(scope="module")
def documents():
    same = text(40)
    return [(i, text(RNG.choice([3, 50, 200]))) for i in range(300)] + [(900, same)] * 15 + [(i, same) for i in range(800, 820)] + [
        (None, same), (701, None), (702, ""), (703, " .\n"), (704, text(9000)), (705, "rare " * 40), (706, "É é"),
    ]


def test_ranking_equals_scores_of_all_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "ITEM_GROUP", 3)
    items = [(i, text(RNG.randint(1, 30))) for i in range(12)] + [(50, documents[300][1]), (51, "RARE nothing"), (52, None), (53, ""), (54, "absent"), (50, "é")]
    table = spark.createDataFrame([(i, t, "kept out") for i, t in documents], "doc_id long, text string, key string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(brute_force(documents, items, 10), key=str)
    for batch in (10_000, 7):
        monkeypatch.setattr(lexical_search, "ITEM_BATCH", batch)
        found = lexical_search.rank_documents(table, asked)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_most_documents_are_excluded_without_reading_them(spark):
    rows = [(i, text(150)) for i in range(2000)]
    ranking = lexical_search.Ranking([(0, rows[7][1][:200])])
    table = spark.createDataFrame(rows, "key long, text string")
    index = lexical_search.index_documents(table, ranking).cache()
    holding = Counter()
    for r in index.collect():
        holding.update(dict(zip(r.terms, r.documents)))
    assert holding == Counter(ranking.place[w.encode()] for _, t in rows for w in set(split(t)) if w.encode() in ranking.place)
    ranking.weigh(2000, 300_000, holding)
    scores = {i: next(ranking.scores(t, [0])) for i, t in rows}
    least = sorted(scores.values())[-10]
    left = {r.key for r in lexical_search._not_excluded(index, ranking, np.array([least])).collect()}
    assert {i for i, s in scores.items() if s >= least} <= left and len(left) < 200


def test_empty_tables_give_no_ranks(spark):
    nothing, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a")]))
    items = one.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(nothing, items).count() == 0
    assert lexical_search.rank_documents(one, items.limit(0)).count() == 0
