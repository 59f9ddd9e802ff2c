"""Structured Streaming jobs that keep the ledger, totals and rules current.

Restated billing rows retract older values of the same key however late
they come, which no streaming aggregate or watermark expresses. So each
micro-batch is merged into Parquet state tables in ``foreachBatch``: the
version decides, not arrival, and merging a batch twice changes nothing.
"""
