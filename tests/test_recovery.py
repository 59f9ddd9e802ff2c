"""State that survives failed writes, late files, and odd values in feeds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from costshare.functions.shares import decimal_number
from costshare.functions.tags import tag_value
from costshare.operators.history import totals_after_each_batch
from costshare.operators.latest import rank_versions

LEDGER = "servicePeriodEndDate date, resourceGroupName string, costInBillingCurrency double, latestDate date, source_file string"


def batch(spark, *rows):
    return spark.createDataFrame([(dt.date(2025, 1, day), group, cost, dt.date(2025, 2, version), f"{version}.csv") for day, group, cost, version in rows], LEDGER)


def totals(state):
    return {r[0]: r[1] for r in state.totals().collect()}


def test_only_decimal_numbers_are_shares(spark):
    texts = ["50", " 12.5 ", ".5", "-1", "1e1", "50d", "50f", "NaN", "Infinity", "0x1p3", "60%", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", decimal_number(F.col("t")).alias("n"))
    assert [r.n for r in got.orderBy("i").collect()] == [50.0, 12.5, 0.5, -1.0, 10.0] + [None] * 8


def test_malformed_tags_give_null(spark):
    texts = ['{"team": "x"}', "{'team': 'x'}", '{"team": "x"} junk', '{"team": "x"}, {"team": "y"}', "[]", "", None, '{"other": 1}', '{"team": "a, b ñ"}']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", tag_value("t", "team").alias("n"))
    assert [r.n for r in got.orderBy("i").collect()] == ["x"] + [None] * 7 + ["a, b ñ"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_shuffle_reuse(spark, reuse):
    rows = spark.range(4000).select((F.col("id") % 7).alias("k"), F.xxhash64("id").alias("v"), F.lit("x").alias("extra"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = rank_versions(rows, ["k"], ["v"], "n").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    seen = {}
    for r in sorted(ranked, key=lambda r: (r.k, -r.v)):
        seen[r.k] = seen.get(r.k, 0) + 1
        assert r.n == seen[r.k]
    assert len(ranked) == 4000


def test_running_totals_with_very_large_and_undefined_costs(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [
        (day(1), "g", 2e20, day(1), "a", day(1)), (day(2), "g", 1.0, day(1), "a", day(1)),
        (day(1), "g", 3.0, day(2), "b", day(2)), (day(1), "n", float("nan"), day(1), "a", day(1)), (day(1), "n", 5.0, day(2), "b", day(2)),
    ]
    schema = "servicePeriodEndDate date, resourceGroupName string, costInBillingCurrency double, latestDate date, source_file string, batch_date date"
    got = {(r[1], r[0].day): r[2] for r in totals_after_each_batch(spark.createDataFrame(rows, schema)).collect()}
    assert got["g", 1] == 2e20 and got["g", 2] == 4.0
    assert got["n", 1] != got["n", 1] and got["n", 2] == 5.0
