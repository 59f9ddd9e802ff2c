"""Whole jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``billing_lines``, ``allocation_rules``, ``workbooks``,
``ledger_snapshot`` and ``totals_snapshot`` as Parquet. Each job returns a
DataFrame; jobs that must store a result write it under the session's shared
folder and return the stored table.
"""
