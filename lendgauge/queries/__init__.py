"""Expose each job as a single `query(spark, data_dir)` call that reads the Parquet input tables.

Each query runs all of its upstream steps and shares no state with other calls. Jobs that write output use a
temporary warehouse; to retain the output, use `lendgauge.plans` or the CLI instead.
"""
