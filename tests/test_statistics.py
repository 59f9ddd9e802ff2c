"""Approximate statistics against exact answers computed the slow way."""

import math

import pytest

from costshare.plans import allocation, quality
from tests.helpers import duckdb_rows, tables_dir


def test_group_name_mismatch_pairs(spark):
    scale = tables_dir("odd")
    got = {tuple(r) for r in quality.group_name_mismatch(spark, scale).collect()}
    _, rules = duckdb_rows("SELECT DISTINCT resource_group FROM allocation_rules WHERE resource_group IS NOT NULL", scale)
    _, bills = duckdb_rows("SELECT DISTINCT resourceGroupName FROM billing_lines WHERE resourceGroupName IS NOT NULL", scale)
    billed = {b for (b,) in bills}
    expected = {
        (r, b)
        for (r,) in rules
        if r not in billed
        for b in billed
        if r != b and r.strip().lower() == b.strip().lower()
    }
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_allocation_change_against_both_reports(spark, name):
    scale = tables_dir(name)
    old = {(r.resource_group, r.projects): r for r in allocation.allocation_as_of(spark, scale).collect()}
    new = {(r.resource_group, r.projects): r for r in allocation.allocation_report(spark, scale).collect()}
    got = {(r.resource_group, r.projects): r for r in allocation.allocation_change(spark, scale).collect()}
    assert set(got) == set(old) | set(new)
    for k, r in got.items():
        o, n = old.get(k), new.get(k)
        assert r.old_share == (o.allocation_pct if o else None)
        assert r.new_share == (n.allocation_pct if n else None)
        want = (n.Allocation or 0.0 if n else 0.0) - (o.Allocation or 0.0 if o else 0.0)
        assert math.isclose(r.delta, want, rel_tol=1e-12, abs_tol=1e-9)
