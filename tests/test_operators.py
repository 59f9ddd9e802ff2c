"""Edge cases of the building blocks and properties of latest-wins merging."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costshare.operators import allocation, ledger, rules, upsert
from costshare.operators.latest import upsert_latest
from costshare.schemas import LEDGER_SCHEMA
from costshare.sources.csv import read_or_empty

D = dt.date
BILL = "day date, grp string, cost double, source_file string"
RULE = "subscription_name string, resource_group string, resource_name string, value_stream string, projects string, allocation_pct string, source_file string"


def _bill(spark, rows):
    df = spark.createDataFrame(rows, BILL)
    return df.select(
        F.col("day").alias("servicePeriodEndDate"),
        F.col("grp").alias("resourceGroupName"),
        F.col("cost").alias("costInBillingCurrency"),
        "source_file",
    )


def _ledger(spark, rows):
    return {(r[0], r[1]): (r[2], r[3]) for r in ledger.ledger_from_billing(_bill(spark, rows)).collect()}


def test_newer_report_wins_whatever_the_arrival_order(spark):
    rows = [
        (D(2025, 1, 4), "g", 2.0, "20250410-Billing-Report-20250105.csv"),
        (D(2025, 1, 4), "g", 1.0, "20250402-Billing-Report-20250104.csv"),
    ]
    assert _ledger(spark, rows)[(D(2025, 1, 4), "g")] == (2.0, D(2025, 1, 5))


def test_dated_version_beats_null_and_lone_null_survives(spark):
    rows = [
        (D(2025, 1, 4), "g", 1.0, "Billing-Report-latest.csv"),
        (D(2025, 1, 4), "g", 2.0, "20250402-Billing-Report-20250104.csv"),
        (D(2025, 1, 5), "g", 3.0, "Billing-Report-latest.csv"),
    ]
    got = _ledger(spark, rows)
    assert got[(D(2025, 1, 4), "g")] == (2.0, D(2025, 1, 4))
    assert got[(D(2025, 1, 5), "g")] == (3.0, None)


def test_newer_null_cost_replaces_and_ties_keep_greatest_cost(spark):
    rows = [
        (D(2025, 1, 4), "g", 9.0, "20250402-Billing-Report-20250104.csv"),
        (D(2025, 1, 4), "g", None, "20250403-Billing-Report-20250105.csv"),
        (D(2025, 1, 5), "g", 5.0, "20250402-Billing-Report-20250104.csv"),
        (D(2025, 1, 5), "g", 7.0, "20250402-Billing-Report-20250104.csv"),
        (None, "g", 4.0, "20250402-Billing-Report-20250104.csv"),
        (D(2025, 1, 5), None, 4.0, "20250402-Billing-Report-20250104.csv"),
    ]
    got = _ledger(spark, rows)
    assert got[(D(2025, 1, 4), "g")] == (None, D(2025, 1, 5))
    assert got[(D(2025, 1, 5), "g")] == (7.0, D(2025, 1, 4))
    assert got[(None, "g")] == (4.0, D(2025, 1, 4))
    assert len(got) == 3


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULE)


def test_rule_resolution_edge_cases(spark):
    raw = _rules(
        spark,
        [
            ("s", "g1", None, "v", "A; B; C", "Equal", "20250402-Project-Allocation.csv"),
            ("s", "g2", None, "v", "A;B", "30", "20250402-Project-Allocation.csv"),
            ("s", "g3", None, "v", "A;B;", "Equal", "20250402-Project-Allocation.csv"),
            ("s", "g4", None, "v", "A", "equal", "20250402-Project-Allocation.csv"),
            ("s", "g5", None, "v", None, "100", "20250402-Project-Allocation.csv"),
            ("s", "g6", None, "v", "A;A", "Equal", "20250402-Project-Allocation.csv"),
            ("s", "g7", None, "v", "\tA ", "10", "20250402-Project-Allocation.csv"),
        ],
    )
    got = {(r.resource_group, r.projects): r.allocation_pct for r in rules.current_rules(raw).collect()}
    assert abs(got[("g1", "C")] - 100.0 / 3) < 1e-12 and ("g1", "B") in got
    assert got[("g2", "A")] == 30.0 and got[("g2", "B")] == 30.0
    assert abs(got[("g3", "")] - 100.0 / 3) < 1e-12
    assert got[("g4", "A")] is None
    assert not any(k[0] == "g5" for k in got)
    assert got[("g6", "A")] == 50.0
    assert ("g7", "\tA") in got


def test_project_left_out_of_newer_file_keeps_older_rule(spark):
    raw = _rules(
        spark,
        [
            ("s", "g", None, "v", "A;B", "50", "20250101-Project-Allocation.csv"),
            ("s", "g", None, "v", "A", "100", "20250201-Project-Allocation.csv"),
        ],
    )
    got = {r.projects: r.allocation_pct for r in rules.current_rules(raw).collect()}
    assert got == {"A": 100.0, "B": 50.0}


def test_upsert_coalesce(spark):
    base = spark.createDataFrame([("k", 1, 2), (None, 7, 7)], "key string, a int, b int")
    updates = spark.createDataFrame([("k", None, 5, 9), (None, 8, 8, 8)], "key string, a int, b int, c int")
    got = sorted(upsert.upsert_coalesce(base, updates, ["key"]).collect(), key=lambda r: (r.key is None, r.a))
    assert [tuple(r) for r in got] == [("k", 1, 5), (None, 7, 7), (None, 8, 8)]


def test_allocation_keeps_unbilled_rules_and_drops_unruled_groups(spark):
    current = rules.current_rules(
        _rules(spark, [("s", "ruled", None, "v", "A", "40", "20250101-Project-Allocation.csv"),
                       ("s", "unbilled", None, "v", "B", "100", "20250101-Project-Allocation.csv")])
    )
    totals = spark.createDataFrame([("ruled", 10.0), ("unruled", 5.0)], "resourceGroupName string, TotalBilling double")
    got = {r.resource_group: (r.TotalBilling, r.Allocation) for r in allocation.allocate(current, totals).collect()}
    assert got == {"ruled": (10.0, 4.0), "unbilled": (None, None)}


def test_read_or_empty(spark, tmp_dir):
    empty = read_or_empty(spark, f"{tmp_dir}/missing", LEDGER_SCHEMA)
    assert empty.count() == 0 and empty.schema == LEDGER_SCHEMA
    # Made-up corrupt file: a header that does not match the declared columns.
    with open(f"{tmp_dir}/bad.csv", "w") as h:
        h.write("a,b\n1,2\n")
    bad = read_or_empty(spark, f"{tmp_dir}/bad.csv", LEDGER_SCHEMA)
    try:
        bad.collect()
        raise AssertionError("a corrupt table must not read as empty")
    except Exception as e:
        assert not isinstance(e, AssertionError)


_row = st.tuples(
    st.sampled_from([D(2025, 1, 1), D(2025, 1, 2), None]),
    st.sampled_from(["g1", "g2", "G1", "g1 "]),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 7.0])),
    st.sampled_from([
        "20250101-Billing-Report-20250101.csv", "20250102-Billing-Report-20250101.csv",
        "20250103-Billing-Report-20250102.csv", "Billing-Report-latest.csv",
    ]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.floats(0, 10))), min_size=1, max_size=20))
def test_upsert_latest_is_idempotent(spark, rows):
    df = spark.createDataFrame([(k, None if v is None else D(2025, 1, 1) + dt.timedelta(days=v), c) for k, v, c in rows],
                               "k int, v date, c double")
    once = upsert_latest(df.limit(0), df, ["k"], ["v", "c"])
    twice = upsert_latest(once, df, ["k"], ["v", "c"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_shares_summing_to_100_conserve_the_total(spark):
    current = rules.current_rules(
        _rules(spark, [("s", "g", None, "v", "A;B;C", "Equal", "20250101-Project-Allocation.csv"),
                       ("s", "h", None, "v", "A", "70", "20250101-Project-Allocation.csv"),
                       ("s", "h", None, "v", "B", "30", "20250101-Project-Allocation.csv")])
    )
    totals = spark.createDataFrame([("g", 1234.56), ("h", 99.99)], "resourceGroupName string, TotalBilling double")
    per_group = allocation.allocate(current, totals).groupBy("resource_group").agg(F.sum("Allocation").alias("s"), F.max("TotalBilling").alias("t"))
    for r in per_group.collect():
        assert abs(r.s - r.t) < 1e-9


def test_rank_spreads_a_hot_key_of_identical_rows(spark):
    from costshare.operators.latest import rank_versions

    hot = [("hot", D(2025, 1, 1), 1.0)] * 3000 + [("hot", D(2025, 1, 2), float(i)) for i in range(500)]
    cold = [(f"k{i}", D(2025, 1, 1), 2.0) for i in range(50)] + [(None, None, None)] * 3
    df = spark.createDataFrame(hot + cold, "k string, v date, c double").repartition(6)
    ranked = rank_versions(df, ["k"], ["v", "c"], partitions=8)
    per_key = {}
    for r in ranked.collect():
        per_key.setdefault(r.k, []).append((r.rank, r.v, r.c))
    hot_rows = sorted(per_key["hot"])
    assert [x[0] for x in hot_rows] == list(range(1, 3501))
    # Newest version first, then the greatest cost.
    assert hot_rows[0][1:] == (D(2025, 1, 2), 499.0)
    assert hot_rows[499][1:] == (D(2025, 1, 2), 0.0)
    assert all(x[1:] == (D(2025, 1, 1), 1.0) for x in hot_rows[500:])
    assert sorted(x[0] for x in per_key[None]) == [1, 2, 3]
    # The hot key is split across several tasks.
    spread = ranked.filter(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1


def test_exact_copies_tell_nulls_and_empty_text_apart(spark):
    from costshare.operators.rows import exact_copies

    rows = [
        ("f", "a", None, 1.0), ("f", None, "a", 1.0),   # nulls in swapped places: different
        ("f", "", None, 2.0), ("f", None, None, 2.0),   # empty text is not null: different
        ("f", "x", None, None), ("f", "x", None, None), ("f", "x", None, None),  # three copies
        ("g", "x", None, None),                          # another file: different
    ]
    df = spark.createDataFrame(rows, "source_file string, a string, b string, cost double")
    got = [tuple(r) for r in exact_copies(df, ["source_file", "a", "cost"]).collect()]
    assert got == [("f", "x", None, 3)]
