"""Chargeback jobs on a few hand-worked rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from costshare.operators import in_force, outlook, postings, trace
from costshare.operators.allocation import allocate
from costshare.operators.ledger import versioned_billing
from costshare.operators.rules import current_rules
from costshare.schemas import LEDGER_SCHEMA, TOTALS_SCHEMA

RULES = "subscription_name string, resource_group string, resource_name string, value_stream string, projects string, allocation_pct string, source_file string"
LINES = "servicePeriodEndDate date, resourceGroupName string, costInBillingCurrency double, source_file string, quantity int, subscriptionName string, meterId string"


def rules(spark, *rows):
    return spark.createDataFrame([(None, group, None, None, projects, share, f"{day}-Project-Allocation.csv") for group, projects, share, day in rows], RULES)


def ledger(spark, *rows):
    return spark.createDataFrame([(day, group, cost, None) for day, group, cost in rows], LEDGER_SCHEMA)


def lines(spark, *rows):
    """day, group, cost, report date and, where wanted, quantity, subscription and meter."""
    full = [(*row, *[None] * (7 - len(row))) for row in rows]
    return spark.createDataFrame([(d, g, c, f"20250101-Billing-Report-{v}.csv", *rest) for d, g, c, v, *rest in full], LINES)


def day(month, d):
    return dt.date(2025, month, d)


def test_days_are_split_by_the_shares_that_held_on_them(spark):
    costs = ledger(spark, (day(1, 10), "g", 5.0), (day(1, 15), "g", 10.0), (day(1, 20), "g", 20.0), (day(2, 5), "g", 40.0), (day(2, 6), "g", None), (day(3, 1), "g", None), (None, "g", 7.0))
    # q is left out of the second file and keeps its share; r never had a valid one; h is not billed.
    split = rules(spark, ("g", "p;q;r", "50", "20250115"), ("g", "p", "80", "20250201"), ("g", "p", "70", "20250201"), ("g", "r", "60%", "20250115"), ("h", "p", "100", "20250101"), ("g", "s", "9", "undated"))
    split = split.where("projects != 'p;q;r'").unionByName(rules(spark, ("g", "p;q", "50", "20250115")))
    got = {(r.month, r.projects): r.Allocation for r in in_force.allocate_by_rules_in_force(costs, split).collect()}
    assert got == {
        (day(1, 1), "p"): 15.0, (day(1, 1), "q"): 15.0, (day(1, 1), "r"): None, (day(2, 1), "p"): 32.0, (day(2, 1), "q"): 20.0,
        (day(2, 1), "r"): None, (day(3, 1), "p"): None, (day(3, 1), "q"): None, (day(3, 1), "r"): None,
    }


def test_cents_add_up_to_each_bill(spark):
    totals = spark.createDataFrame([("third", 100.0), ("odd", 0.05), ("over", 10.0), ("free", 7.125), ("unpriced", None), ("refund", -0.07)], TOTALS_SCHEMA)
    shares = rules(spark, ("third", "a;b;c", "Equal", "20250101"), ("odd", "a;b", "50", "20250101"), ("over", "a;b", "80", "20250101"), ("unpriced", "a", "10", "20250101"), ("refund", "a;b;c", "Equal", "20250101"), ("unbilled", "a", "1", "20250101"))
    got = defaultdict(dict)
    for r in postings.whole_cents(totals, allocate(current_rules(shares), totals)).collect():
        got[r.resource_group][r.projects] = r.amount
    assert sorted(got["third"].values()) == [0, Decimal("33.33"), Decimal("33.33"), Decimal("33.34")] and got["third"][None] == 0
    assert sorted(got["odd"].values()) == [0, Decimal("0.02"), Decimal("0.03")]
    assert got["over"] == {"a": 8, "b": 8, None: -6}
    assert got["free"][None] in (Decimal("7.12"), Decimal("7.13")) and set(got) == {"third", "odd", "over", "free", "refund"}
    assert sorted(got["refund"].values()) == [Decimal("-0.03"), Decimal("-0.02"), Decimal("-0.02"), 0]


def test_no_amount_is_a_cent_off(spark):
    rng = random.Random(1)
    totals = spark.createDataFrame([(f"g{i}", rng.choice([rng.uniform(-5, 5), rng.uniform(0, 1e9), i / 8])) for i in range(200)], TOTALS_SCHEMA)
    shares = rules(spark, *[(f"g{i}", f"p{j}", repr(rng.choice([rng.uniform(0, 60), 25.0])), "20250101") for i in range(200) for j in range(rng.randint(0, 7))])
    by_group, total = defaultdict(list), {r[0]: r[1] for r in totals.collect()}
    for r in postings.whole_cents(totals, allocate(current_rules(shares), totals)).collect():
        by_group[r.resource_group].append(r)
    assert set(by_group) == set(total)
    for group, rows in by_group.items():
        owed = [r for r in rows if r.projects is not None]
        balance = total[group] - sum(r.Allocation for r in owed)
        assert len(rows) == len(owed) + 1
        assert all(abs(float(r.amount) - (balance if r.projects is None else r.Allocation)) < 0.01 + 1e-6 for r in rows)
        assert abs(float(sum(r.amount for r in rows)) - total[group]) <= 0.005 + 1e-6


def test_every_line_has_one_fate(spark):
    billing = lines(
        spark, (day(1, 1), "g", 1.0, "20250105"), (day(1, 1), "g", 1.0, "20250105"), (day(1, 1), "g", 2.0, "20250106"), (day(1, 1), "g", 3.0, "20250106"),
        (day(1, 2), None, 4.0, "20250106"), (day(1, 2), None, 4.0, "20250106"), (day(1, 2), "free", None, "20250106"), (None, "g", 5.0, "undated"), (None, "g", 6.0, "20250106"),
    )
    got = {(r.month, r.fate): (r.lines, r.cost) for r in trace.trace_costs(billing, rules(spark, ("g", "p", "1", "20250101"), ("free", None, "1", "20250101"))).collect()}
    january = day(1, 1)
    assert got == {
        (january, "repeat"): (2, 5.0), (january, "superseded"): (1, 1.0), (january, "passed_over"): (1, 2.0), (january, "ruled"): (1, 3.0),
        (january, "no_group"): (1, 4.0), (january, "no_rule"): (1, None), (None, "superseded"): (1, 5.0), (None, "ruled"): (1, 6.0),
    }


def test_forecast_follows_a_straight_line(spark):
    from pyspark.sql import functions as F

    last = dt.date(2025, 6, 30)
    ago = lambda n: last - dt.timedelta(days=n)
    costs = ledger(spark, *[(ago(n), "rising", 200.0 - 2 * n) for n in range(100)], *[(ago(n), "falling", 2.0 * n) for n in range(90)], (ago(90), "old", 9.0), (ago(1), "unpriced", None))
    owners = current_rules(rules(spark, ("rising", "up", "50", "20250101"), ("falling", "down", "100", "20250101"), ("old", "gone", "100", "20250101"), ("unpriced", "none", "100", "20250101")))
    got = {r.projects: (r.last_30, r.forecast_30) for r in outlook.project_forecast(costs, owners, F.lit(last)).collect()}
    assert set(got) == {"up", "down"}
    assert got["up"] == pytest.approx((sum(100 - n for n in range(30)), sum(100 + n for n in range(1, 31)))) and got["down"] == (870.0, 0.0)


def test_cost_changes_split_into_usage_and_price(spark):
    billing = lines(
        spark, (day(1, 5), "g", 10.0, "20250201", 5, "s", "m"), (day(2, 5), "g", 24.0, "20250301", 8, "s", "m"), (day(2, 6), "g", 3.0, "20250301", 0, "s", "new"),
        (day(4, 1), "g", 1.0, "20250501", 1, None, None), (day(4, 1), "g", None, "20250501", 9, "s", "m"), (day(4, 1), "g", 9.0, "20250501", None, "s", "m"),
    )
    got = {(r.month.month, r.subscriptionName, r.meterId): tuple(r)[3:] for r in outlook.change_drivers(billing).collect()}
    assert got == {
        (2, "s", "m"): (5, 8, 10.0, 24.0, 6.0, 8.0), (2, "s", "new"): (0, 0, 0.0, 3.0, 3.0, 0.0), (3, "s", "m"): (8, 0, 24.0, 0.0, -24.0, 0.0),
        (3, "s", "new"): (0, 0, 3.0, 0.0, -3.0, 0.0), (4, None, None): (0, 1, 0.0, 1.0, 1.0, 0.0),
    }


def test_later_reports_leave_earlier_postings_alone(spark):
    rows = [(day(1, 1), "g", 10.0, "20250105"), (day(1, 1), "g", 12.0, "20250203"), (day(1, 2), "g", 1.0, "20250105"), (day(1, 1), "g", None, "20250301")]
    journal = lambda n: {(r.posted_month.month, r.service_month.month): (r.versions, r.amount) for r in postings.monthly_adjustments(versioned_billing(lines(spark, *rows[:n]))).collect()}
    assert journal(3) == {(1, 1): (2, 11.0), (2, 1): (1, 2.0)}
    assert journal(4) == journal(3) | {(3, 1): (1, -12.0)}
