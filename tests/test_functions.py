import datetime as dt

from costshare.functions import (
    billing_version,
    ingest_date,
    resolved_share,
    rule_version,
    tag_value,
)
from costshare.functions.shares import project_pieces


def test_versions_from_file_names(spark):
    names = [
        ("20250402-Billing-Report-20250104.csv",),
        ("20250402-Billing-Report-20250230.csv",),
        ("20250402-billing-report-20250104.csv",),
        ("Billing-Report-latest.csv",),
        ("20250409-Project-Allocation.csv",),
        ("Project-Allocation-final.csv",),
        (None,),
    ]
    df = spark.createDataFrame(names, "n string")
    rows = df.select(billing_version("n").alias("b"), rule_version("n").alias("r"), ingest_date("n").alias("i")).collect()
    assert rows[0].b == dt.date(2025, 1, 4) and rows[0].i == dt.date(2025, 4, 2)
    assert rows[1].b is None
    assert rows[2].b is None
    assert rows[3].b is None and rows[3].i is None
    assert rows[4].r == dt.date(2025, 4, 9) and rows[4].b is None
    assert rows[5].r is None
    assert rows[6].b is None and rows[6].r is None


def test_shares(spark):
    cases = [
        ("A; B; C", "Equal", 100.0 / 3),
        ("A;B", "30", 30.0),
        ("A;B;", "Equal", 100.0 / 3),
        ("A", "equal", None),
        ("A", "60%", None),
        ("A", " Equal", None),
        ("A", None, None),
        ("A;A", "Equal", 50.0),
        ("A", "12.5", 12.5),
    ]
    df = spark.createDataFrame([(p, s) for p, s, _ in cases], "p string, s string")
    got = [r[0] for r in df.select(resolved_share("s", project_pieces("p"))).collect()]
    for (p, s, want), g in zip(cases, got):
        assert (g is None and want is None) or abs(g - want) < 1e-12, (p, s, g)


def test_team_tag(spark):
    # Made-up tag texts, including malformed ones.
    texts = [
        ('{"team":"Data, Ops","app":" 07"}', "Data, Ops"),
        ('{"team":"Équipe Données"}', "Équipe Données"),
        ('{"app":"x"}', None),
        ("[1, 2]", None),
        ('{"team": "broken"', None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(tag_value("t", "team")).collect()]
    assert got == [w for _, w in texts]
