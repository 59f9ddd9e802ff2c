"""Command line: run the allocation jobs.

    python -m costshare allocate   --tables DIR --out DIR [--csv]
    python -m costshare allocate-files --billing DIR --rules DIR --out DIR [--csv]
    python -m costshare stream     --billing DIR --rules DIR --state DIR [--files-per-batch N] [--buckets N]
                                   [--max-file-age 3650d] [--seconds N] [--csv]
    python -m costshare workbooks  --uploads DIR --out DIR
    python -m costshare uploads    --uploads DIR --state DIR [--buckets N]
    python -m costshare report NAME --tables DIR --out DIR

``--csv`` stores the allocation report as CSV files with a header instead of
Parquet; ``stream`` stores both. With ``--seconds`` the streams wait for new
files until that time is over.

Under ``spark-submit`` the session comes from the submit settings; otherwise
a local session is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from costshare.operators.allocation import cost_allocation
from costshare.plans import allocation, billing, chargeback, quality, reports, rules, workbooks
from costshare.session import build_session
from costshare.sources.csv import read_billing_files, read_rule_files, write_csv
from costshare.sources.tables import write_table

REPORTS = {
    "allocation_as_of": allocation.allocation_as_of,
    "allocation_change": allocation.allocation_change,
    "project_cost_totals": allocation.project_cost_totals,
    "project_cost_by_value_stream": allocation.project_cost_by_value_stream,
    "monthly_project_cost": allocation.monthly_project_cost,
    "monthly_value_stream_cost": allocation.monthly_value_stream_cost,
    "rule_coverage_gaps": allocation.rule_coverage_gaps,
    "allocation_by_rules_in_force": chargeback.allocation_by_rules_in_force,
    "chargeback_in_cents": chargeback.chargeback_in_cents,
    "billing_cost_trace": chargeback.billing_cost_trace,
    "project_cost_forecast": chargeback.project_cost_forecast,
    "cost_change_drivers": chargeback.cost_change_drivers,
    "monthly_cost_adjustments": chargeback.monthly_cost_adjustments,
    "outdated_rules": chargeback.outdated_rules,
    "cost_conservation_check": allocation.cost_conservation_check,
    "unallocated_cost": allocation.unallocated_cost,
    "unbilled_rules": allocation.unbilled_rules,
    "ledger": billing.latest_per_key,
    "batch_by_batch_totals": billing.batch_by_batch_totals,
    "latest_report_costs": billing.latest_report_costs,
    "current_rules": rules.current_rules,
    "rules_history": rules.rules_history_scd2,
    "share_sum_check": rules.share_sum_check,
    "billing_quarantine": quality.billing_quarantine,
    "rules_validation": quality.rules_validation,
    "exact_duplicate_lines": quality.exact_duplicate_lines,
    "late_restatements": quality.late_restatements,
    "version_ties": quality.version_ties,
    "group_name_mismatch": quality.group_name_mismatch,
    "currency_mix": quality.currency_mix,
    "cost_by_service_family": reports.cost_by_service_family,
    "cost_by_tag_team": reports.cost_by_tag_team,
    "top_groups_by_cost": reports.top_groups_by_cost,
    "rolling_7day_group_cost": reports.rolling_7day_group_cost,
    "cost_anomaly_days": reports.cost_anomaly_days,
    "restatement_drift": reports.restatement_drift,
    "ledger_history": reports.ledger_history_scd2,
    "approx_distinct_resources": reports.approx_distinct_resources,
    "approx_cost_percentiles": reports.approx_cost_percentiles,
}


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def _store_report(report: DataFrame, path: str, as_csv: bool) -> None:
    if as_csv:
        write_csv(report, path)
    else:
        write_table(report, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="costshare", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("allocate", help="allocation report from Parquet tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("allocate-files", help="allocation report from CSV feed folders")
    p.add_argument("--billing", required=True)
    p.add_argument("--rules", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("stream", help="run both feeds as streams until consumed, then report")
    p.add_argument("--billing", required=True)
    p.add_argument("--rules", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--files-per-batch", type=int, default=None)
    p.add_argument("--buckets", type=int, default=64)
    p.add_argument("--max-file-age", default=None, help='admit old files, e.g. "3650d" for a backfill')
    p.add_argument("--seconds", type=float, default=None, help="run for this long instead of until the present files are consumed")
    p = sub.add_parser("workbooks", help="route and land the sheets of a folder of .xlsx uploads")
    p.add_argument("--uploads", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("uploads", help="new .xlsx uploads to the allocation report, all as streams")
    p.add_argument("--uploads", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--buckets", type=int, default=64)
    p = sub.add_parser("report", help="one named report from Parquet tables")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    for name in ("allocate", "allocate-files", "stream"):
        sub.choices[name].add_argument("--csv", action="store_true", help="store the report as CSV with a header")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "allocate":
        _store_report(allocation.allocation_report(spark, args.tables), args.out, args.csv)
    elif args.command == "allocate-files":
        report = cost_allocation(read_billing_files(spark, args.billing), read_rule_files(spark, args.rules))
        _store_report(report, args.out, args.csv)
    elif args.command == "stream":
        from costshare.streaming.jobs import stream_cost_allocation, timed_stream_allocation

        folders = (spark, args.billing, args.rules, args.state)
        limits = (args.files_per_batch, args.buckets, args.max_file_age)
        if args.seconds is None:
            report = stream_cost_allocation(*folders, *limits)
        else:
            report = timed_stream_allocation(*folders, args.seconds, *limits).report
        if args.csv:
            write_csv(report, f"{args.state}/report-csv")
    elif args.command == "workbooks":
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(args.uploads)
        workbooks.ingest_uploads(files, args.out)
    elif args.command == "uploads":
        from costshare.streaming.workbooks import uploads_to_allocation

        uploads_to_allocation(spark, args.uploads, args.state, buckets=args.buckets)
    elif args.command == "report":
        write_table(REPORTS[args.name](spark, args.tables), args.out)


if __name__ == "__main__":
    main()
