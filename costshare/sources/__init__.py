"""Readers and writers: Parquet tables, CSV feeds, partitioned state, workbooks."""
