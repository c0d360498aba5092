"""Streaming jobs that incrementally update tables as Parquet files arrive in a landing directory.

Each job processes the files that arrived since its last run with the same ``output_dir``, then
stops and returns its table. If ``TriggerOptions.interval`` is set, it keeps running instead. No job
uses a watermark: history data can arrive arbitrarily late, and late rows are never dropped.
"""
