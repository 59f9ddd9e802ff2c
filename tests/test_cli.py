"""The command line runs the jobs and stores their results."""

from costshare.__main__ import main
from tests import fixtures as fx


def test_allocate_from_feed_folders(spark, tmp_dir):
    for b in (0, 1):
        fx.write_billing_batch(f"{tmp_dir}/billing", b)
        fx.write_rule_batch(f"{tmp_dir}/rules", b)
    main(["allocate-files", "--billing", f"{tmp_dir}/billing", "--rules", f"{tmp_dir}/rules", "--out", f"{tmp_dir}/out"])
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert len(rows) == len(fx.EXPECTED_ALLOCATION)


def test_report_as_csv_with_a_header(spark, tmp_dir):
    for b in (0, 1):
        fx.write_billing_batch(f"{tmp_dir}/billing", b)
        fx.write_rule_batch(f"{tmp_dir}/rules", b)
    folders = ["--billing", f"{tmp_dir}/billing", "--rules", f"{tmp_dir}/rules"]
    main(["allocate-files", *folders, "--out", f"{tmp_dir}/out", "--csv"])
    main(["stream", *folders, "--state", f"{tmp_dir}/state", "--buckets", "2", "--seconds", "20", "--csv"])
    for path in (f"{tmp_dir}/out", f"{tmp_dir}/state/report-csv"):
        rows = spark.read.csv(path, header=True)
        assert rows.columns[-2:] == ["TotalBilling", "Allocation"] and rows.count() == len(fx.EXPECTED_ALLOCATION)
