"""Distributed algorithms against brute-force versions on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from costshare.operators.history import totals_after_each_batch
from costshare.operators.latest import rank_versions

D = dt.date


def _desc_nulls_last(v):
    return (v is None, None if v is None else -v.toordinal() if isinstance(v, dt.date) else -v)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.one_of(st.none(), st.integers(0, 3)),
            st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.5])),
        ),
        min_size=1,
        max_size=40,
    ),
    st.integers(min_value=1, max_value=6),
)
def test_rank_matches_sorting_each_key(spark, rows, partitions):
    data = [(k, None if v is None else D(2025, 1, 1) + dt.timedelta(days=v), c) for k, v, c in rows]
    df = spark.createDataFrame(data, "k string, v date, c double")
    got = {}
    for r in rank_versions(df, ["k"], ["v", "c"], partitions=partitions).collect():
        got.setdefault(r.k, []).append((r.rank, r.v, r.c))
    for key in {k for k, _, _ in data}:
        expected = sorted(((v, c) for k, v, c in data if k == key), key=lambda t: (_desc_nulls_last(t[0]), _desc_nulls_last(t[1])))
        ranked = sorted(got[key])
        assert [r for r, _, _ in ranked] == list(range(1, len(expected) + 1))
        assert [(v, c) for _, v, c in ranked] == expected


def _brute_force_totals(data):
    out = {}
    batches = sorted({b for _, _, _, _, _, b in data if b is not None})
    for b in batches:
        touched = {g for _, g, _, _, _, bb in data if bb == b and g is not None}
        for g in touched:
            keys = {}
            for day, grp, cost, ver, name, bb in data:
                if grp != g or bb is None or bb > b:
                    continue
                rank = (ver is not None, ver or D.min, name is not None, name or "", cost is not None, cost or 0.0)
                if (day not in keys) or rank > keys[day][0]:
                    keys[day] = (rank, cost)
            costs = [c for _, c in keys.values() if c is not None]
            out[(b, g)] = sum(costs) if costs else None
    return out


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([D(2025, 1, 1), D(2025, 1, 2), None]),
            st.sampled_from(["g1", "g2", None]),
            st.one_of(st.none(), st.sampled_from([1.25, 2.5, 10.0])),
            st.one_of(st.none(), st.integers(0, 3)),
            st.sampled_from(["f1", "f2", "f3"]),
            st.one_of(st.none(), st.integers(0, 3)),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_totals_after_each_batch_match_replaying_every_batch(spark, rows):
    base = D(2025, 2, 1)
    data = [
        (day, g, c, None if v is None else base + dt.timedelta(days=v), n, None if b is None else base + dt.timedelta(days=b))
        for day, g, c, v, n, b in rows
    ]
    df = spark.createDataFrame(
        data,
        "servicePeriodEndDate date, resourceGroupName string, costInBillingCurrency double, "
        "latestDate date, source_file string, batch_date date",
    )
    got = {(r.batch_date, r.resourceGroupName): r.TotalBilling for r in totals_after_each_batch(df).collect()}
    expected = _brute_force_totals(data)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-9, k


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(alphabet="ab É\t;", max_size=12)),
            st.sampled_from(["Equal", "equal", " Equal", "10", "12.5", "60%", None]),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_project_lists_and_shares_match_plain_string_rules(spark, rows):
    from costshare.operators.rules import explode_projects, resolve_share

    df = spark.createDataFrame([("g", p, s) for p, s in rows], "resource_group string, projects string, allocation_pct string")
    exploded = sorted((r.project_list, r.position, r.projects) for r in explode_projects(df).collect())
    expected = sorted(
        (p, i, piece.strip(" ")) for p, _ in rows if p is not None for i, piece in enumerate(p.split(";"), start=1)
    )
    assert exploded == expected
    shares = sorted(((r.projects, r.allocation_pct, r.pieces, r.share) for r in resolve_share(df).collect()), key=repr)

    def share(p, s):
        n = len(p.split(";"))
        if s == "Equal":
            return 100.0 / n
        try:
            return float(s) if s is not None and s.strip() == s and not s.endswith("%") else None
        except ValueError:
            return None

    want = sorted(((p, s, len(p.split(";")), share(p, s)) for p, s in rows if p is not None), key=repr)
    assert shares == want
